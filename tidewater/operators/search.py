"""Searches, time slices and term counts over stored log records.

Log records carry the pod identity in a ``kubernetes`` struct; these helpers
lift the searched fields to top-level columns, filter, count and rank.
Counting always aggregates before ranking, so the ranking windows see one row
per (bucket, term), never raw records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import floor_to_interval, ts_literal

AUTO_INTERVALS = [
    dt.timedelta(seconds=1),
    dt.timedelta(seconds=5),
    dt.timedelta(seconds=10),
    dt.timedelta(seconds=30),
    dt.timedelta(minutes=1),
    dt.timedelta(minutes=5),
    dt.timedelta(minutes=10),
    dt.timedelta(minutes=30),
    dt.timedelta(hours=1),
    dt.timedelta(hours=3),
    dt.timedelta(hours=12),
    dt.timedelta(days=1),
]


def auto_interval(span: dt.timedelta, max_buckets: int = 100) -> dt.timedelta:
    """Smallest standard interval giving at most ``max_buckets`` buckets over ``span``."""
    for interval in AUTO_INTERVALS:
        if span / interval <= max_buckets:
            return interval
    return AUTO_INTERVALS[-1]


def namespace() -> Column:
    return F.col("kubernetes.namespace_name")


def pod() -> Column:
    return F.col("kubernetes.pod_name")


def container() -> Column:
    return F.col("kubernetes.container_name")


def spark_role() -> Column:
    return F.col("kubernetes.labels").getItem("spark-role")


FIELDS = {
    "namespace": namespace,
    "pod": pod,
    "container": container,
    "role": spark_role,
}


def search_logs(logs: DataFrame, where: Column | None, columns: list[str]) -> DataFrame:
    """Filter records and project ``record_id, ts``, the named pod fields,
    ``level`` and ``log``.  Matches are exact and case-sensitive; a NULL
    field never matches."""
    hits = logs if where is None else logs.where(where)
    return hits.select(
        "record_id", "ts", *[FIELDS[c]().alias(c) for c in columns], "level", "log"
    )


def newest_first(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Newest records first; ``record_id`` breaks ties so the order is total."""
    ordered = records.orderBy(F.col("ts").desc(), F.col("record_id").asc())
    return ordered if limit is None else ordered.limit(limit)


def field_exists(logs: DataFrame, field: str, negate: bool = False) -> DataFrame:
    present = F.col(field).isNotNull()
    return logs.where(~present if negate else present)


def time_range(
    df: DataFrame, now: dt.datetime, lookback: dt.timedelta, ts: str = "ts"
) -> DataFrame:
    """Rows with ``now - lookback <= ts <= now``; the bounds are literals, so
    the filter reaches the Parquet scan."""
    return df.where(F.col(ts).between(ts_literal(now - lookback), ts_literal(now)))


def _ranked(counts: DataFrame, partition: list[str], term: str, size: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col("doc_count").desc(), F.col(term).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)


def top_terms(df: DataFrame, term: Column, name: str, size: int = 10, share: str | None = None) -> DataFrame:
    """The ``size`` most frequent non-NULL values of ``term``, ties to the
    smaller value.  Spark turns the rank filter into a per-partition limit
    before the single ranking partition.  ``share`` names a column for each
    value's share of all non-NULL ones; it is worked out from the counts."""
    counts = (
        df.select(term.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    if share:
        counts = counts.withColumn(share, F.col("doc_count") / F.sum("doc_count").over(Window.partitionBy()))
    return _ranked(counts, [], name, size)


def top_terms_per_bucket(
    df: DataFrame, interval: dt.timedelta, term: Column, name: str, size: int = 10
) -> DataFrame:
    """Per time bucket ``[start, start + interval)``, the ``size`` most frequent
    values of ``term``.  Empty buckets are absent."""
    counts = (
        df.select(floor_to_interval(F.col("ts"), interval).alias("bucket_start"), term.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy("bucket_start", name)
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    return _ranked(counts, ["bucket_start"], name, size)


def date_histogram(df: DataFrame, interval: dt.timedelta) -> DataFrame:
    """Record counts per time bucket; empty buckets are absent."""
    return (
        df.select(floor_to_interval(F.col("ts"), interval).alias("bucket_start"))
        .groupBy("bucket_start")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def nested_top_terms(
    df: DataFrame,
    outer: Column,
    inner: Column,
    names: tuple[str, str],
    sizes: tuple[int, int] = (5, 10),
) -> DataFrame:
    """Top ``sizes[0]`` outer values by total count, then the top ``sizes[1]``
    inner values within each.

    One aggregation on (outer, inner) feeds both levels, so the records are read
    and shuffled once.  Only the top inner values of each outer one reach the
    ranking of the outer ones.
    """
    o, i = names
    pairs = (
        df.select(outer.alias(o), inner.alias(i))
        .where(F.col(o).isNotNull())
        .groupBy(o, i)
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    # NULL inner values count for the total and come last, so that an outer value
    # without any other keeps a row, and with it its rank.
    of_outer = Window.partitionBy(o)
    by_count = of_outer.orderBy(F.col(i).isNull(), F.col("doc_count").desc(), F.col(i).asc())
    top_inner = pairs.withColumn(f"{o}_count", F.sum("doc_count").over(of_outer)).withColumn(f"{i}_rank", F.row_number().over(by_count))
    by_total = Window.orderBy(F.col(f"{o}_count").desc(), F.col(o).asc())
    top_outer = top_inner.where(F.col(f"{i}_rank") <= sizes[1]).withColumn(f"{o}_rank", F.dense_rank().over(by_total))
    return top_outer.where((F.col(f"{o}_rank") <= sizes[0]) & F.col(i).isNotNull()).select(
        o, f"{o}_count", f"{o}_rank", i, "doc_count", f"{i}_rank"
    )
