"""Upkeep of the stored log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_root, use_utc
from tidewater.sources.logs import with_log_date
from tidewater.sources.tables import read_log_records
from tidewater.sources.versions import replace_table


def _entries(m: Column) -> Column:
    """A map's entries in the order of their keys, so that equal maps give equal arrays."""
    return F.array_sort(F.map_entries(m))


def event_key() -> Column:
    """A digest that only records of one event share: it covers the message,
    stream, level, fields and pod metadata, maps in any order."""
    k8s = F.col("kubernetes")
    pod = F.when(
        k8s.isNotNull(),
        F.struct(
            k8s["namespace_name"].alias("namespace"),
            k8s["pod_name"].alias("pod"),
            k8s["container_name"].alias("container"),
            _entries(k8s["labels"]).alias("labels"),
            _entries(k8s["annotations"]).alias("annotations"),
        ),
    )
    event = F.struct("stream", "log", "level", pod.alias("kubernetes"), _entries(F.col("fields")).alias("fields"))
    # JSON text keeps apart what a hash over the columns would mix up, such as a
    # null followed by a word and the word followed by a null.
    return F.unhex(F.sha2(F.to_json(event), 256))


def one_record_per_event(logs: DataFrame) -> DataFrame:
    """The earliest-indexed record of every event, all columns kept, with its number of ``copies``.

    The shipper retries without limit, so an event can have any number of
    copies.  Only digests and ids are grouped, and each task combines its own
    before they are shuffled; whole records move once, to meet their id.
    """
    first = F.min(F.struct("index_date", "record_id")).alias("first")
    events = logs.select("ts", event_key().alias("event"), "index_date", "record_id").groupBy("ts", "event").agg(first, F.count(F.lit(1)).alias("copies"))
    return logs.join(events.select(F.col("first.record_id").alias("record_id"), "copies"), "record_id").select(*logs.columns, "copies")


def deduplicate_log_records(logs: DataFrame, path: str) -> DataFrame:
    """Replace the daily partitions at ``path`` by one record per event and return them."""
    kept = with_log_date(one_record_per_event(logs)).hint("rebalance", "log_date")
    return replace_table(kept, path, ["log_date"]).drop("log_date")


def deduplicate_log_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the log records to their folder under the shared root."""
    use_utc(spark)
    return deduplicate_log_records(read_log_records(spark, tables_dir), f"{shared_root(spark)}/unique_log_records")
