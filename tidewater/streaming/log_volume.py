"""Per-namespace log counts in tumbling buckets, kept current as records arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.session import run_folder, use_utc
from tidewater.streaming.common import (
    changelog_sink,
    interval_text,
    read_changelog,
    start,
    table_stream,
)

SCHEMA = StructType([
    StructField("bucket_start", TimestampType()),
    StructField("bucket_end", TimestampType()),
    StructField("namespace", StringType()),
    StructField("doc_count", LongType()),
])
KEYS = ["bucket_start", "namespace"]


def log_volume_counts(
    logs: DataFrame,
    interval: dt.timedelta = dt.timedelta(minutes=5),
    lateness: dt.timedelta = dt.timedelta(minutes=10),
    field: str = "namespace_name",
) -> DataFrame:
    """Streaming counts per (bucket, value of a pod field) of stored log
    records, by default the namespace.

    Buckets are ``[start, start + interval)`` aligned to the epoch; records
    without the field are left out.  The watermark bounds the state: a
    bucket's counter is dropped once event time passes its end by ``lateness``.
    """
    name = term_column(field)
    value = F.from_json(F.col("kubernetes"), f"struct<{field}:string>")[field]
    return (
        logs.select("ts", value.alias(name))
        .where(F.col(name).isNotNull())
        .withWatermark("ts", interval_text(lateness))
        .groupBy(F.window("ts", interval_text(interval)).alias("w"), name)
        .agg(F.count(F.lit(1)).alias("doc_count"))
        .select(
            F.col("w.start").alias("bucket_start"),
            F.col("w.end").alias("bucket_end"),
            name,
            "doc_count",
        )
    )


def term_column(field: str) -> str:
    """Output column of a pod field: ``namespace_name`` is ``namespace``,
    ``pod_name`` is ``pod`` and ``container_name`` is ``container``."""
    return field[: -len("_name")] if field.endswith("_name") else field


def run_log_volume(
    logs: DataFrame,
    out: str,
    checkpoint: str,
    interval: dt.timedelta = dt.timedelta(minutes=5),
    lateness: dt.timedelta = dt.timedelta(minutes=10),
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    field: str = "namespace_name",
):
    """Start the counting stream, writing a changelog to ``out``."""
    counts = log_volume_counts(logs, interval, lateness, field)
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_sink(out))
    return start(writer, checkpoint, trigger, available_now)


def read_log_volume(spark: SparkSession, out: str, field: str = "namespace_name") -> DataFrame:
    """Current counts: the latest version of each (bucket, term)."""
    name = term_column(field)
    schema = StructType([
        StructField(name, StringType()) if f.name == "namespace" else f for f in SCHEMA.fields
    ])
    keys = ["bucket_start", name]
    return read_changelog(spark, out, schema, keys).select(*[f.name for f in schema.fields])


def stream_log_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all stored records once through the counter and return the
    final counts."""
    use_utc(spark)
    root = run_folder(spark, "stream_log_volume")
    logs = table_stream(spark, tables_dir, "log_records")
    run_log_volume(logs, f"{root}/counts", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_log_volume(spark, f"{root}/counts")


# DuckDB statement over the raw ``log_records`` table for the final counts
# with 5-minute buckets; tests compare the stream's final result with it.
STREAM_LOG_VOLUME_SQL = """
SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 300000000)) AS bucket_start,
       make_timestamp(epoch_us(ts) - (epoch_us(ts) % 300000000) + 300000000) AS bucket_end,
       json_extract_string(kubernetes, '$.namespace_name') AS namespace,
       COUNT(*) AS doc_count
FROM log_records WHERE json_extract_string(kubernetes, '$.namespace_name') IS NOT NULL
GROUP BY 1, 2, 3
"""
