"""Continuous container log ingest with checkpointed, exactly-once output.

Each micro-batch runs the batch pipeline.  A message whose fragments straddle
two micro-batches must not be cut in two, so the decoded fragments of a run
that is still open (no final fragment yet) are parked in a pending folder
keyed by batch id and joined with the next batch's fragments, however late they
come.  Output goes to folders partitioned by
``log_date`` and ``batch_id`` with dynamic partition overwrite, so a replayed
batch replaces exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest as I
from tidewater.plans.log_pipeline import records_pipeline
from tidewater.session import run_folder, use_utc
from tidewater.sources.logs import with_log_date
from tidewater.sources.tables import read_pod_meta
from tidewater.streaming.common import start, table_stream

RUN_KEYS = ["path", "stream", "record"]


def _write_records(joined: DataFrame, pods: DataFrame, dst: str, batch_id: int) -> None:
    records = with_log_date(records_pipeline(joined, pods)).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    )
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "batch_id")
        .parquet(dst)
    )


def open_runs(numbered: DataFrame) -> DataFrame:
    """``path, stream, record`` of runs still waiting for their final
    fragment: a (path, stream) whose newest piece has none.  Its record
    number is the count of final fragments before it.  One partial aggregate
    per file and stream."""
    order = F.struct("minute", "piece")
    tails = numbered.groupBy("path", "stream").agg(
        F.sum("closed").alias("record"), F.max_by("closed", order).alias("tail_closed")
    )
    return tails.where(F.col("tail_closed") == 0).select(*RUN_KEYS)


def ingest_batch_writer(
    spark: SparkSession, pods: DataFrame, dst: str, pending: str
):
    """The ``foreachBatch`` function of the ingest stream."""
    def write(batch: DataFrame, batch_id: int) -> None:
        frags = I.fragments(I.decode_container_lines(batch.select("path", "modified_at", "line")))
        if batch_id > 0:
            parked = spark.read.schema(I.FRAGMENT_DDL).parquet(f"{pending}/batch_id={batch_id - 1}")
            frags = frags.unionByName(parked)
        numbered = I.number_pieces(frags).persist()
        try:
            keep = open_runs(numbered)
            held = numbered.join(keep, RUN_KEYS, "left_semi").select(
                "path", "stream", F.explode("parts").alias("f")
            )
            held.select(
                "path", "stream", "f.ts", "f.time_text", "f.partial", "f.message", "f.tie"
            ).write.mode("overwrite").parquet(f"{pending}/batch_id={batch_id}")
            done = numbered.join(keep, RUN_KEYS, "left_anti")
            _write_records(I.assemble_pieces(done), pods, dst, batch_id)
        finally:
            numbered.unpersist()

    return write


def run_log_ingest(
    spark: SparkSession,
    lines: DataFrame,
    pods: DataFrame,
    dst: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    available_now: bool = False,
):
    """Start ingesting a stream of raw lines (``path, modified_at, line``),
    flushing every ``trigger`` and resuming from ``checkpoint``."""
    pending = f"{checkpoint.rstrip('/')}-pending"
    writer = lines.writeStream.foreachBatch(
        ingest_batch_writer(spark, pods, dst, pending)
    )
    return start(writer, checkpoint, trigger, available_now)


def flush_open_runs(spark: SparkSession, query, pods: DataFrame, dst: str, checkpoint: str) -> None:
    """At the end of a finite input, emit the runs still parked, each as a
    record of its own, and leave none parked.  Their batch number is negative,
    so a resumed stream does not replace them.  A run without new data has
    nothing to emit."""
    batches = [p["batchId"] for p in query.recentProgress if p["numInputRows"]]
    if not batches:
        return
    last = int(batches[-1])
    pending = f"{checkpoint.rstrip('/')}-pending"
    parked = spark.read.schema(I.FRAGMENT_DDL).parquet(f"{pending}/batch_id={last}")
    _write_records(I.assemble_pieces(I.number_pieces(parked)), pods, dst, -1 - last)
    none = spark.createDataFrame([], I.FRAGMENT_DDL)
    none.write.mode("overwrite").parquet(f"{pending}/batch_id={last}")


def read_ingested(spark: SparkSession, dst: str) -> DataFrame:
    return spark.read.parquet(dst).drop("batch_id")


def stream_log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the container line table once through ingest and return the
    records written."""
    use_utc(spark)
    root = run_folder(spark, "stream_log_ingest")
    pods = read_pod_meta(spark, tables_dir)
    lines = table_stream(spark, tables_dir, "container_lines")
    dst, ck = f"{root}/logs", f"{root}/checkpoint"
    query = run_log_ingest(spark, lines, pods, dst, ck, available_now=True)
    query.awaitTermination()
    flush_open_runs(spark, query, pods, dst, ck)
    return read_ingested(spark, dst)
