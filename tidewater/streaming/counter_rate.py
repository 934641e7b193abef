"""Sliding counter rates kept current as samples arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tidewater.functions.maps import json_object_map, series_text
from tidewater.operators.vectors import extrapolated_increase
from tidewater.session import run_folder, use_utc
from tidewater.streaming.common import (
    changelog_sink,
    interval_text,
    read_changelog,
    start,
    table_stream,
)

SCHEMA = StructType([
    StructField("window_end", TimestampType()),
    StructField("series", StringType()),
    StructField("value", DoubleType()),
])
KEYS = ["window_end", "series"]


def counter_rates(
    samples: DataFrame,
    metric: str = "node_cpu_seconds_total",
    window: dt.timedelta = dt.timedelta(minutes=5),
    slide: dt.timedelta = dt.timedelta(seconds=30),
    lateness: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Per-second rate of each series of ``metric`` over ``(t - window, t]``
    for every window end ``t`` on the ``slide`` grid.

    Spark's windows are ``[start, end)``; shifting event time back one
    microsecond makes them ``(start, end]``.  Each window keeps the sorted
    points of a series, bounded by window length over scrape interval, and the
    rate is the same extrapolated increase the batch panels use.
    """
    pts = (
        samples.where((F.col("metric") == metric) & F.col("value").isNotNull())
        .select(
            series_text(json_object_map(F.col("labels"))).alias("series"),
            F.unix_micros("ts").alias("ts_us"),
            "value",
            (F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")).alias("ets"),
        )
        .withWatermark("ets", interval_text(lateness))
        .groupBy(F.window("ets", interval_text(window), interval_text(slide)).alias("w"), "series")
        .agg(F.collect_list(F.struct("ts_us", "value")).alias("pts"))
    )
    rate = extrapolated_increase(
        F.array_sort(F.array_distinct(F.col("pts"))), F.unix_micros(F.col("w.end")), window
    ) / F.lit(window.total_seconds())
    return pts.select(F.col("w.end").alias("window_end"), "series", rate.alias("value")).where(
        F.col("value").isNotNull()
    )


def run_counter_rates(samples: DataFrame, out: str, checkpoint: str, metric: str = "node_cpu_seconds_total",
                      trigger: str | None = "30 seconds", available_now: bool = False, **params):
    rates = counter_rates(samples, metric, **params)
    writer = rates.writeStream.outputMode("update").foreachBatch(changelog_sink(out))
    return start(writer, checkpoint, trigger, available_now)


def read_counter_rates(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, SCHEMA, KEYS)


def stream_counter_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all samples once and return the final CPU counter rates."""
    use_utc(spark)
    root = run_folder(spark, "stream_counter_rate")
    samples = table_stream(spark, tables_dir, "metric_samples")
    run_counter_rates(samples, f"{root}/rates", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_counter_rates(spark, f"{root}/rates")
