"""Query vectors over labelled metric samples.

Samples are ``(metric, labels map, ts, value)`` rows.  A query grid is a
start, an end and a step; step ``k`` is ``start + k * step``.  The operators
turn samples into vectors ``(metric, series, labels, eval_ts, value)`` where
``series`` is the canonical label text that identifies a series.

Spark has no as-of or range join, and an inequality join would become a
nested loop.  Instead every sample is copied to exactly the grid steps whose
window covers it (``explode`` of a bounded integer ``sequence``) and then
aggregated per (series, step).  The copy count is ``window / step`` per sample
at most, the aggregation key is (series, step), so one busy series is spread
over as many tasks as it has steps, and partial aggregation runs before the
shuffle.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.maps import label_or_empty, series_text
from tidewater.functions.timefn import epoch_micros, micros

LOOKBACK = dt.timedelta(minutes=5)
NO_LABELS = "{}"


@dataclass(frozen=True)
class Grid:
    """Evaluation steps ``start + k * step`` up to and including ``end``."""

    start: dt.datetime
    end: dt.datetime
    step: dt.timedelta = dt.timedelta(minutes=5)

    @classmethod
    def instant(cls, at: dt.datetime) -> "Grid":
        return cls(at, at, dt.timedelta(minutes=1))

    @property
    def start_us(self) -> int:
        return epoch_micros(self.start)

    @property
    def step_us(self) -> int:
        return micros(self.step)

    @property
    def n_steps(self) -> int:
        span = epoch_micros(self.end) - self.start_us
        if span < 0:
            return 0
        return span // self.step_us + 1

    def eval_ts(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_us))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per step: ``k, eval_ts``.  Its size is fixed by the grid
        parameters, not by the data."""
        return spark.range(0, self.n_steps, 1, 1).select(
            F.col("id").alias("k"), self.eval_ts(F.col("id")).alias("eval_ts")
        )


def with_series(samples: DataFrame) -> DataFrame:
    """Add the canonical ``series`` text of each sample's labels."""
    return samples.withColumn("series", series_text(F.col("labels")))


def match(labels: Column, label: str, op: str, value) -> Column:
    """One label matcher; a missing label equals ''.  ``=~`` and ``!~`` match
    the whole value.  A list value is a multi-select: any of them."""
    v = label_or_empty(labels, label)
    if op in ("=", "!="):
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        hit = v.isin(*values)
        return hit if op == "=" else ~hit
    if op in ("=~", "!~"):
        pattern = "|".join(value) if isinstance(value, (list, tuple, set)) else value
        hit = v.rlike(f"^(?:{pattern})$")
        return hit if op == "=~" else ~hit
    raise ValueError(f"unknown matcher {op}")


def select_series(samples: DataFrame, metric: str | list[str], matchers=()) -> DataFrame:
    """Samples of ``metric`` whose labels satisfy every ``(label, op, value)``
    matcher.  A matcher whose value is ``None`` is an "All" selection and
    matches everything."""
    names = [metric] if isinstance(metric, str) else list(metric)
    out = samples.where(F.col("metric").isin(*names))
    for label, op, value in matchers:
        if value is None:
            continue
        out = out.where(match(F.col("labels"), label, op, value))
    return out


def _steps_covering(ts_us: Column, grid: Grid, window: dt.timedelta) -> tuple[Column, Column]:
    """First and last step ``k`` whose window ``(t - window, t]`` holds ``ts``."""
    start, step, w = grid.start_us, grid.step_us, micros(window)
    first = F.ceil((ts_us - F.lit(start)) / F.lit(step)).cast("long")
    last = F.floor((ts_us + F.lit(w - 1) - F.lit(start)) / F.lit(step)).cast("long")
    first = F.greatest(first, F.lit(0).cast("long"))
    last = F.least(last, F.lit(grid.n_steps - 1).cast("long"))
    return first, last


def in_reach(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Drop samples no step can see.  The bounds are literals, so the filter
    reaches the Parquet scan."""
    lo = F.timestamp_micros(F.lit(grid.start_us - micros(window)))
    hi = F.timestamp_micros(F.lit(grid.start_us + (grid.n_steps - 1) * grid.step_us))
    return samples.where((F.col("ts") > lo) & (F.col("ts") <= hi))


def range_samples(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Each sample copied to every step ``k`` with ``ts`` in ``(t - window, t]``."""
    s = in_reach(samples, grid, window)
    if "series" not in s.columns:
        s = with_series(s)
    ts_us = F.unix_micros(F.col("ts"))
    first, last = _steps_covering(ts_us, grid, window)
    return (
        s.withColumn("ts_us", ts_us)
        .withColumn("k_first", first)
        .withColumn("k_last", last)
        .where(F.col("k_first") <= F.col("k_last"))
        .withColumn("k", F.explode(F.sequence("k_first", "k_last")))
        .drop("k_first", "k_last")
    )


def range_vector(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """The samples of each series in ``(t - window, t]`` at every step:
    ``metric, series, labels, eval_ts, ts, value``; NULL values are skipped."""
    copies = range_samples(samples.where(F.col("value").isNotNull()), grid, window)
    return copies.select(
        "metric", "series", "labels", grid.eval_ts(F.col("k")).alias("eval_ts"), "ts", "value"
    )


def instant_vector(samples: DataFrame, grid: Grid, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Each series' latest sample in ``(t - lookback, t]`` at every step.

    A series without one, or whose latest sample is NULL (ended), is absent.
    """
    copies = range_samples(samples, grid, lookback)
    latest = copies.groupBy("metric", "series", "k").agg(
        F.max_by("value", "ts_us").alias("value"), F.any_value("labels").alias("labels")
    )
    return latest.where(F.col("value").isNotNull()).select(
        "metric", "series", "labels", grid.eval_ts(F.col("k")).alias("eval_ts"), "value"
    )


def _window_points(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Per (series, step) the sorted, de-duplicated non-NULL points of the window."""
    copies = range_samples(samples.where(F.col("value").isNotNull()), grid, window)
    return copies.groupBy("metric", "series", "k").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("ts_us", "value")))).alias("pts"),
        F.any_value("labels").alias("labels"),
    )


def extrapolated_increase(pts: Column, t_us: Column, window: dt.timedelta) -> Column:
    """Counter increase over ``(t - window, t]`` from the window's sorted points.

    Resets add the value before each drop; the growth is extrapolated towards
    the window edges, by at most half a sample gap past a missing edge and
    never below the counter's zero.  NULL when fewer than two points.
    """
    n = F.size(pts)
    first, last = F.element_at(pts, 1), F.element_at(pts, -1)
    pairs = F.zip_with(
        F.slice(pts, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(pts, 2, F.greatest(n - 1, F.lit(0))),
        lambda p, c: F.when(
            ~F.isnan(p["value"]) & ~F.isnan(c["value"]) & (c["value"] < p["value"]), p["value"]
        ).otherwise(F.lit(0.0)),
    )
    drops = F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x)
    delta = last["value"] - first["value"] + drops
    span = (last["ts_us"] - first["ts_us"]) / 1e6
    gap = span / (n - 1)
    head = (first["ts_us"] - (t_us - F.lit(micros(window)))) / 1e6
    tail = (t_us - last["ts_us"]) / 1e6
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    head = F.when(
        (delta > 0) & (first["value"] >= 0), F.least(head, span * first["value"] / delta)
    ).otherwise(head)
    return F.when((n >= 2) & (span > 0), delta * (span + head + tail) / span)


def counter_increase(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """Per series and step, the extrapolated increase over the trailing window."""
    pts = _window_points(samples, grid, window)
    t_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    return (
        pts.select(
            "metric",
            "series",
            "labels",
            grid.eval_ts(F.col("k")).alias("eval_ts"),
            extrapolated_increase(F.col("pts"), t_us, window).alias("value"),
        ).where(F.col("value").isNotNull())
    )


def counter_rate(samples: DataFrame, grid: Grid, window: dt.timedelta) -> DataFrame:
    """The increase per second of the window."""
    inc = counter_increase(samples, grid, window)
    return inc.withColumn("value", F.col("value") / F.lit(window.total_seconds()))


def sum_by(vector: DataFrame, labels: list[str] = ()) -> DataFrame:
    """Sum of values per step, by the given labels or overall.

    The output labels hold only the ``by`` labels, so an overall sum is the
    unlabelled series ``{}``.
    """
    keys = [label_or_empty(F.col("labels"), k).alias(k) for k in labels]
    out = vector.groupBy("eval_ts", *keys).agg(F.sum("value").alias("value"))
    return _relabel(out, list(labels))


def count_by(vector: DataFrame, labels: list[str] = ()) -> DataFrame:
    """Number of series per step, whatever their values."""
    keys = [label_or_empty(F.col("labels"), k).alias(k) for k in labels]
    out = vector.groupBy("eval_ts", *keys).agg(F.count(F.lit(1)).cast("double").alias("value"))
    return _relabel(out, list(labels))


def _relabel(df: DataFrame, labels: list[str]) -> DataFrame:
    if labels:
        m = F.map_from_arrays(F.array(*[F.lit(k) for k in labels]), F.array(*labels))
    else:
        m = F.create_map().cast("map<string,string>")
    return df.withColumn("labels", m).withColumn("series", series_text(F.col("labels")))


def safe_divide(a: Column, b: Column) -> Column:
    """IEEE division: x/0 is an infinity with the sign of x, 0/0 and NaN/0 are NaN."""
    return (
        F.when(b != 0, a / b)
        .when(a > 0, F.lit(float("inf")))
        .when(a < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def vector_arithmetic(left: DataFrame, op: str, right: DataFrame) -> DataFrame:
    """``left op right`` between series with identical labels (metric name
    aside) at the same step; unmatched series drop out."""
    l = left.select("series", "labels", "eval_ts", F.col("value").alias("lv"))
    r = right.select("series", "eval_ts", F.col("value").alias("rv"))
    j = l.join(r, ["series", "eval_ts"])
    ops = {
        "-": F.col("lv") - F.col("rv"),
        "+": F.col("lv") + F.col("rv"),
        "*": F.col("lv") * F.col("rv"),
        "/": safe_divide(F.col("lv"), F.col("rv")),
    }
    return j.select("series", "labels", "eval_ts", ops[op].alias("value"))


def scalar_arithmetic(vector: DataFrame, op: str, scalar: float, scalar_left: bool = False) -> DataFrame:
    v, s = F.col("value"), F.lit(float(scalar))
    a, b = (s, v) if scalar_left else (v, s)
    ops = {"-": a - b, "+": a + b, "*": a * b, "/": safe_divide(a, b)}
    return vector.withColumn("value", ops[op])


def fill_missing(vector: DataFrame, filler: DataFrame, keys: list[str]) -> DataFrame:
    """``vector`` plus the ``filler`` rows whose ``keys`` it lacks.

    One union and one aggregation on ``keys`` that prefers the vector's row:
    the vector is evaluated once, so its upstream shuffle is read once,
    instead of once to find the gaps and again for the union.
    """
    values = [c for c in vector.columns if c not in keys]
    both = vector.withColumn("_real", F.lit(1)).unionByName(
        filler.withColumn("_real", F.lit(0)), allowMissingColumns=True
    )
    picked = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_real").alias("_v"))
    return picked.select(*[F.col(f"_v.{c}").alias(c) if c in values else F.col(c) for c in vector.columns])


def or_default(vector: DataFrame, grid: Grid, value: float = 0.0) -> DataFrame:
    """``vector or vector(value)``: at each step without an unlabelled row, add
    one.  Labelled rows never stop the default from being added."""
    filler = grid.frame(vector.sparkSession).select(
        F.lit(NO_LABELS).alias("series"),
        F.create_map().cast("map<string,string>").alias("labels"),
        "eval_ts",
        F.lit(float(value)).alias("value"),
    )
    return fill_missing(vector, filler, ["eval_ts", "series"])


def quantile_of_buckets(buckets: Column, q: float) -> Column:
    """Linear interpolation of quantile ``q`` within sorted cumulative buckets
    ``array<struct<le double, c double>>``.

    Counts are made non-decreasing first.  NaN without a ``+Inf`` bucket, with
    fewer than two buckets, or with a zero total.
    """
    n = F.size(buckets)
    mono = F.transform(
        buckets,
        lambda b, i: F.struct(
            b["le"].alias("le"),
            F.array_max(F.transform(F.slice(buckets, 1, i + 1), lambda y: y["c"])).alias("c"),
        ),
    )
    total = F.element_at(mono, -1)["c"]
    rank = total * F.lit(q)
    idx = F.array_position(F.transform(mono, lambda b: b["c"] >= rank), True).cast("int")
    prev = F.element_at(mono, F.greatest(idx - 1, F.lit(1)))
    cur = F.element_at(mono, F.greatest(idx, F.lit(1)))
    lower = F.when(idx > 1, prev["le"]).otherwise(F.lit(0.0))
    below = F.when(idx > 1, prev["c"]).otherwise(F.lit(0.0))
    count = cur["c"] - below
    interp = lower + (cur["le"] - lower) * safe_divide(rank - below, count)
    nan = F.lit(float("nan"))
    return (
        F.when(n < 2, nan)
        .when(F.element_at(mono, -1)["le"] != F.lit(float("inf")), nan)
        .when((total == 0) | F.isnan(total), nan)
        .when(idx == 0, nan)
        .when(idx == n, F.element_at(mono, -2)["le"])
        .when((idx == 1) & (cur["le"] <= 0), cur["le"])
        .otherwise(interp)
    )


def histogram_quantile(bucket_vector: DataFrame, quantiles: list[float]) -> DataFrame:
    """Quantiles per step from a vector of cumulative buckets labelled ``le``.

    Buckets are first summed per numeric bound, then one sorted array per step
    (bounded by the bucket count) is interpolated.  Output:
    ``eval_ts, quantile, value``.
    """
    le = label_or_empty(F.col("labels"), "le").try_cast("double")
    per_bound = (
        bucket_vector.withColumn("le_num", le)
        .where(F.col("le_num").isNotNull())
        .groupBy("eval_ts", "le_num")
        .agg(F.sum("value").alias("c"))
    )
    arrays = per_bound.groupBy("eval_ts").agg(
        F.array_sort(F.collect_list(F.struct(F.col("le_num").alias("le"), "c"))).alias("b")
    )
    per_q = F.explode(
        F.array(*[
            F.struct(
                F.lit(float(x)).alias("quantile"),
                quantile_of_buckets(F.col("b"), x).alias("value"),
            )
            for x in quantiles
        ])
    )
    return arrays.select("eval_ts", per_q.alias("r")).select("eval_ts", "r.quantile", "r.value")


def with_series_name(vector: DataFrame, template: str, name: str = "name") -> DataFrame:
    """Add a display name built from labels, e.g. ``"{namespace}/{persistentvolumeclaim}"``;
    a missing label reads as ''."""
    parts, pos = [], 0
    for m in re.finditer(r"\{([A-Za-z_][A-Za-z0-9_]*)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(label_or_empty(F.col("labels"), m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return vector.withColumn(name, F.concat(*parts) if parts else F.lit(""))


def threshold_band(value: Column, steps: list[tuple[float, str]], base: str = "green") -> Column:
    """The name of the highest step ``value`` reaches (``>=``), else ``base``.

    Comparisons follow IEEE rules: NaN reaches no step (Spark itself would
    order NaN above every number)."""
    out = F.lit(base)
    for bound, name in sorted(steps):
        out = F.when(~F.isnan(value) & (value >= F.lit(float(bound))), F.lit(name)).otherwise(out)
    return out


def reduce_series(vector: DataFrame, keys: list[str]) -> DataFrame:
    """Per series (``keys``): mean, maximum and last non-NULL value over its
    steps, attached to each of its rows."""
    stats = vector.where(F.col("value").isNotNull()).groupBy(*keys).agg(
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", "eval_ts").alias("last_value"),
    )
    return vector.join(stats, keys, "left")


def label_values(samples: DataFrame, metric: str, label: str) -> DataFrame:
    """Sorted distinct non-empty values of one label of one metric."""
    v = F.col("labels")[label]
    return (
        samples.where(F.col("metric") == metric)
        .select(v.alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
        .orderBy("value")
    )


def apply_retention(df: DataFrame, now: dt.datetime, ttl: dt.timedelta, ts: str = "ts") -> DataFrame:
    """Rows with ``ts > now - ttl``; nothing is deleted from the source."""
    return df.where(F.col(ts) > F.timestamp_micros(F.lit(epoch_micros(now - ttl))))
