"""Hourly statistics of metric series, kept longer than the samples themselves.

The history is a folder to which every run adds only what it doesn't hold yet:
hours that are new, and hours of which more samples are known now.  Hours whose
samples have expired stay as they are.  What is stored of an hour can be put
together with its neighbours, so a counter's growth across hours is worked out
when the history is read and stays right when hours arrive in several runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.maps import series_text
from tidewater.functions.timefn import floor_to_interval
from tidewater.session import run_folder, use_utc
from tidewater.sources.tables import read_metric_samples
from tidewater.sources.versions import matching_paths

HOUR = dt.timedelta(hours=1)
KEYS = ["hour_start", "metric", "series"]
STORED = (
    "hour_start timestamp, metric string, series string, sample_count long, min_value double, max_value double, "
    "mean_value double, first_value double, last_value double, growth double, day date"
)


def _growth(before: Column, now: Column) -> Column:
    """How much a counter grew between two samples; a lower value means that it restarted at 0."""
    return F.when(before.isNull(), 0.0).when(now >= before, now - before).otherwise(now)


def hourly_statistics(samples: DataFrame) -> DataFrame:
    """Statistics of each series' finite samples per UTC hour; ``growth`` is that inside the hour.

    A series is spread over its hours, so a long or busy one needs no task of its own.
    """
    value, ts = F.col("value"), F.struct("ts", "value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    series = F.coalesce(series_text(F.col("labels")), F.lit("{}"))
    rows = samples.where(finite).select(floor_to_interval(F.col("ts"), HOUR).alias("hour_start"), "metric", series.alias("series"), "ts", "value")
    of_hour = Window.partitionBy(*KEYS).orderBy("ts", "value")
    rows = rows.withColumn("growth", _growth(F.lag("value").over(of_hour), value))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.min_by("value", ts).alias("first_value"),
        F.max_by("value", ts).alias("last_value"),
        F.sum("growth").alias("growth"),
    )


def with_increase(hours: DataFrame) -> DataFrame:
    """The hours with ``increase``: their growth and that since the series' previous hour."""
    of_series = Window.partitionBy("metric", "series").orderBy("hour_start")
    since = _growth(F.lag("last_value").over(of_series), F.col("first_value"))
    return hours.select(*KEYS, "sample_count", "min_value", "max_value", "mean_value", "last_value", (F.col("growth") + since).alias("increase"))


def _stored_hours(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored hour: the one that knows most samples."""
    if not matching_paths(spark, path):
        return spark.createDataFrame([], STORED)
    rows = spark.read.schema(STORED).parquet(path)
    fields = [c for c in rows.columns if c not in KEYS]
    best = F.max(F.struct("sample_count", *[c for c in fields if c != "sample_count"])).alias("best")
    return rows.groupBy(*KEYS).agg(best).select(*KEYS, "best.*")


def read_metric_history(spark: SparkSession, path: str) -> DataFrame:
    """All hours of the history at ``path``."""
    return with_increase(_stored_hours(spark, path))


def metric_rollup(spark: SparkSession, samples: DataFrame, path: str) -> DataFrame:
    """Bring the history at ``path`` up to date with ``samples`` and return it.

    The first hour that retention has cut into has fewer samples than its stored
    row, which therefore stays.
    """
    known = _stored_hours(spark, path).select(*KEYS, F.col("sample_count").alias("known"))
    fresh = hourly_statistics(samples).join(known, KEYS, "left").where(F.col("sample_count") > F.coalesce("known", F.lit(0)))
    fresh = fresh.drop("known").withColumn("day", F.to_date("hour_start")).hint("rebalance", "day")
    fresh.write.mode("append").partitionBy("day").parquet(path)
    return read_metric_history(spark, path)


def metric_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a history of all samples in a new folder under the shared root."""
    use_utc(spark)
    return metric_rollup(spark, read_metric_samples(spark, tables_dir), run_folder(spark, "metric_history"))
