"""Daily-partitioned log storage and raw container log files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timefn import epoch_micros, ts_literal


def _utc_date(when: dt.datetime) -> dt.date:
    """The UTC day of an instant; like the instant itself, a zone-less value is read as UTC."""
    return dt.date(1970, 1, 1) + dt.timedelta(days=epoch_micros(when) // 86_400_000_000)


def with_log_date(logs: DataFrame) -> DataFrame:
    """Add ``log_date``: the UTC calendar date of the event time ``ts``.

    Partitioning by event date, not by arrival, is what lets a time-range
    read prune partitions correctly.
    """
    return logs.withColumn("log_date", F.to_date(F.col("ts")))


def write_daily_logs(logs: DataFrame, path: str) -> str:
    """Append records to ``path``, one partition per UTC event date, and return
    the mark of this run, by which ``read_logs`` finds exactly these records.

    Records are dealt to the writing tasks by date, so a date gets a few large
    files; busy dates are split.
    """
    run = f"r{uuid.uuid4().hex}"
    rows = with_log_date(logs).withColumn("run", F.lit(run)).hint("rebalance", "log_date")
    rows.write.mode("append").partitionBy("log_date", "run").parquet(path)
    return run


def read_logs(
    spark: SparkSession,
    path: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    run: str | None = None,
) -> DataFrame:
    """Read daily-partitioned records, optionally those with ``start <= ts <= end``
    or those that one ``run`` has appended.

    The ``log_date`` bounds are derived from the ``ts`` bounds, so only the
    partitions that overlap the range are listed and scanned.
    """
    logs = spark.read.parquet(path)
    if run is not None:
        logs = logs.where(F.col("run") == run)
    if start is not None:
        logs = logs.where(
            (F.col("log_date") >= F.lit(_utc_date(start)))
            & (F.col("ts") >= ts_literal(start))
        )
    if end is not None:
        logs = logs.where(
            (F.col("log_date") <= F.lit(_utc_date(end)))
            & (F.col("ts") <= ts_literal(end))
        )
    return logs.drop("run")


def read_container_logs(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read ``*.log`` files line by line, keeping each line's file path and
    modification time, in the shape of the ``container_lines`` table."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.option("pathGlobFilter", "*.log").option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("line"),
    )
