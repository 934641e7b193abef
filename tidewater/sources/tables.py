"""Typed readers for the raw tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns holding JSON object text (labels, annotations, the ``kubernetes``
record, merged fields) are parsed into maps and structs here, once, so the
operators work on typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.maps import json_object_map
from tidewater.session import run_folder

KUBERNETES_SCHEMA = (
    "struct<namespace_name:string,pod_name:string,container_name:string,"
    "labels:map<string,string>,annotations:map<string,string>>"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored_once(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a new shared folder and read from there, for jobs that
    read them several times; each reader scans only the columns it needs."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parse_kubernetes(col: Column) -> Column:
    """The stored ``kubernetes`` JSON text as a struct with map labels."""
    return F.from_json(col, KUBERNETES_SCHEMA)


def typed_log_records(raw: DataFrame) -> DataFrame:
    """Stored log documents with ``kubernetes`` as a struct and ``fields`` as a map."""
    return raw.select(
        "record_id",
        "ts",
        "stream",
        "log",
        "level",
        parse_kubernetes(F.col("kubernetes")).alias("kubernetes"),
        json_object_map(F.col("fields")).alias("fields"),
        "index_date",
    )


def read_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_log_records(read_table(spark, tables_dir, "log_records"))


def read_pod_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pod lookup with labels and annotations as maps."""
    return read_table(spark, tables_dir, "pod_meta").select(
        "namespace_name",
        "pod_name",
        json_object_map(F.col("labels")).alias("labels"),
        json_object_map(F.col("annotations")).alias("annotations"),
    )


def typed_metric_samples(raw: DataFrame) -> DataFrame:
    return raw.select(
        "metric",
        json_object_map(F.col("labels")).alias("labels"),
        "ts",
        "value",
    )


def read_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All samples, labels as a map.  Prefer ``read_metric_samples_of`` when
    the metric names are known: the name filter then reaches the scan."""
    return typed_metric_samples(read_table(spark, tables_dir, "metric_samples"))


def read_metric_samples_of(
    spark: SparkSession, tables_dir: str, metrics: list[str]
) -> DataFrame:
    """Samples of the given metrics only; the filter is pushed to Parquet
    before any label JSON is parsed."""
    raw = read_table(spark, tables_dir, "metric_samples").where(
        F.col("metric").isin(*metrics)
    )
    return typed_metric_samples(raw)
