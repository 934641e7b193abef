"""Stream sources, triggers and the changelog sink shared by the stream jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions.timefn import micros


def interval_text(delta: dt.timedelta) -> str:
    """A duration as Spark interval text, exact to the microsecond."""
    us = micros(delta)
    if us % 1_000_000 == 0:
        return f"{us // 1_000_000} seconds"
    return f"{us} microseconds"


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one table in a table folder as they
    arrive: ``<name>.parquet`` as one file, or as a folder to which files are added."""
    folder = tables_dir.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{folder}/{name}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that only this table matches works for a file and for a folder.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def start(
    writer, checkpoint: str, trigger: str | None = None, available_now: bool = False
):
    """Start a query with its checkpoint; ``available_now`` processes what is
    there and stops, otherwise a processing-time trigger such as ``"5 seconds"``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def changelog_sink(path: str):
    """A ``foreachBatch`` function writing each batch's rows under
    ``<path>/batch_id=<id>``; a replayed batch replaces its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_changelog(
    spark: SparkSession, path: str, schema: StructType, keys: list[str]
) -> DataFrame:
    """The latest version of every key in a changelog folder."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    log = spark.read.schema(full).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
