"""Container log ingest: raw lines in, enriched and levelled records out.

``log_pipeline`` chains the ingest steps; ``log_ingest`` runs it and appends
the records to daily event-date partitions.  The ``*_job`` functions expose
each step over a table folder with ``container_lines`` and ``pod_meta``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest as I
from tidewater.session import run_folder, use_utc
from tidewater.sources.logs import read_logs, write_daily_logs
from tidewater.sources.tables import read_pod_meta, read_table


def log_pipeline(
    lines: DataFrame, pods: DataFrame, parsers: dict[str, str] = I.DEFAULT_PARSERS
) -> DataFrame:
    """Raw ``container_lines`` rows and a pod lookup to log records shaped
    like the stored ones: ``record_id, ts, stream, log, level, kubernetes,
    fields``."""
    decoded = I.decode_container_lines(lines)
    return records_pipeline(I.join_partial_lines(decoded), pods, parsers)


def records_pipeline(
    joined: DataFrame, pods: DataFrame, parsers: dict[str, str] = I.DEFAULT_PARSERS
) -> DataFrame:
    """The steps after partial-line joining: pod metadata, message parsing,
    level, and the stored record shape."""
    # The id covers the message as it came, before its fields are lifted out.
    identity = F.concat_ws("\u0001", "path", F.coalesce("time_text", F.lit("")), F.coalesce("message", F.lit("")))
    joined = joined.withColumn("record_id", F.substring(F.sha2(identity, 256), 1, 20))
    records = I.with_pod_identity(joined)
    enriched = I.enrich_with_pods(records, pods)
    parsed = I.apply_pod_parser(enriched, parsers)
    merged = I.merge_json_payload(parsed).withColumn(
        "fields", F.coalesce(F.col("parsed"), F.col("fields"))
    )
    levelled = I.with_log_level(merged)
    kubernetes = F.when(
        F.col("pod_name").isNotNull(),
        F.struct(
            "namespace_name",
            "pod_name",
            "container_name",
            I.replace_key_dots(F.col("labels")).alias("labels"),
            I.replace_key_dots(F.col("annotations")).alias("annotations"),
        ),
    )
    return levelled.select(
        "record_id",
        "ts",
        "stream",
        F.col("message").alias("log"),
        "level",
        kubernetes.alias("kubernetes"),
        I.replace_key_dots(F.col("fields")).alias("fields"),
    )


def log_ingest(spark: SparkSession, lines: DataFrame, pods: DataFrame, path: str) -> DataFrame:
    """Run the pipeline, append to ``path`` by event date, return the records written."""
    return read_logs(spark, path, run=write_daily_logs(log_pipeline(lines, pods), path))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "container_lines")


def skip_long_lines_job(spark, tables_dir):
    return I.skip_long_lines(_lines(spark, tables_dir))


def decode_container_lines_job(spark, tables_dir):
    return I.decode_container_lines(_lines(spark, tables_dir)).select(
        "path", "namespace_name", "pod_name", "container_name",
        "ts", "time_text", "stream", "partial", "message",
    )


def join_partial_lines_job(spark, tables_dir):
    return I.join_partial_lines(I.decode_container_lines(_lines(spark, tables_dir)))


def enrich_with_pods_job(spark, tables_dir):
    lines = I.with_pod_identity(_lines(spark, tables_dir))
    return I.enrich_with_pods(lines, read_pod_meta(spark, tables_dir)).select(
        "path", "line", "namespace_name", "pod_name", "container_name", "labels", "annotations"
    )


def merge_json_payload_job(spark, tables_dir):
    decoded = I.decode_container_lines(_lines(spark, tables_dir))
    return I.merge_json_payload(decoded).select("path", "line", "message", "fields")


def apply_pod_parser_job(spark, tables_dir):
    """Lines of pods whose annotation selects a known pattern, parsed by it."""
    decoded = I.decode_container_lines(_lines(spark, tables_dir))
    enriched = I.enrich_with_pods(decoded, read_pod_meta(spark, tables_dir))
    return I.apply_pod_parser(enriched).select(
        "path", "line", F.col("annotations")[I.PARSER_ANNOTATION].alias("parser"), "message", "parsed"
    )


def log_level_job(spark, tables_dir):
    decoded = I.decode_container_lines(_lines(spark, tables_dir))
    return I.with_log_level(I.merge_json_payload(decoded)).select("path", "line", "level")


def replace_key_dots_job(spark, tables_dir):
    use_utc(spark)
    pods = read_pod_meta(spark, tables_dir)
    return pods.select(
        "namespace_name",
        "pod_name",
        I.replace_key_dots(F.col("labels")).alias("labels"),
        I.replace_key_dots(F.col("annotations")).alias("annotations"),
    )


def log_ingest_health_job(spark, tables_dir):
    return I.log_ingest_health(_lines(spark, tables_dir))


def log_ingest_job(spark, tables_dir):
    """Ingest all container lines into a new daily-partitioned folder under
    the shared root and return the records written."""
    return log_ingest(
        spark, _lines(spark, tables_dir), read_pod_meta(spark, tables_dir), run_folder(spark, "log_ingest")
    )
