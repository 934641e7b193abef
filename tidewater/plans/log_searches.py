"""Saved log searches, log dashboards and the daily log partition writer.

Every search runs over all stored records: values compare exactly and
case-sensitively, a record stored twice appears twice, and results come
newest first with ``record_id`` as the tie-breaker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timefn import utc
from tidewater.operators import search as S
from tidewater.session import run_folder, use_utc
from tidewater.sources.logs import read_logs, write_daily_logs
from tidewater.sources.tables import read_log_records, stored_once

DEFAULT_NOW = utc("2026-03-09T00:00:00Z")


def error_or_warn():
    return F.col("level").isin("ERROR", "WARN")
HOUR = dt.timedelta(hours=1)


def spark_job_logs(logs: DataFrame) -> DataFrame:
    return S.newest_first(
        S.search_logs(logs, S.namespace() == "spark", ["namespace", "pod", "role"])
    )


def spark_errors(logs: DataFrame) -> DataFrame:
    return S.newest_first(
        S.search_logs(logs, (S.namespace() == "spark") & error_or_warn(), ["pod", "role"])
    )


def airflow_task_logs(logs: DataFrame) -> DataFrame:
    return S.newest_first(S.search_logs(logs, S.namespace() == "airflow", ["pod", "container"]))


def airflow_errors(logs: DataFrame) -> DataFrame:
    return S.newest_first(
        S.search_logs(logs, (S.namespace() == "airflow") & error_or_warn(), ["pod", "container"])
    )


def platform_errors(logs: DataFrame) -> DataFrame:
    """ERROR and WARN records of every namespace, records without pod data included."""
    return S.newest_first(S.search_logs(logs, error_or_warn(), ["namespace", "pod"]))


def recent_errors(logs: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """ERROR records; with ``now``, only those of the hour up to ``now``."""
    hits = logs if now is None else S.time_range(logs, now, HOUR)
    return S.newest_first(S.search_logs(hits, F.col("level") == "ERROR", ["namespace", "pod"]))


def deploy_sync_logs(logs: DataFrame) -> DataFrame:
    return S.newest_first(S.search_logs(logs, S.namespace() == "argocd", ["pod", "container"]))


def monitoring_logs(logs: DataFrame) -> DataFrame:
    """Records of the ``monitoring`` namespace; tracing runs elsewhere and is not included."""
    return S.newest_first(S.search_logs(logs, S.namespace() == "monitoring", ["pod", "container"]))


def unlevelled_logs(logs: DataFrame) -> DataFrame:
    """Records with no level at all (an empty level counts as present), to see
    which sources the level extraction misses."""
    return S.newest_first(S.search_logs(logs, F.col("level").isNull(), ["namespace", "pod"]))


def log_time_slice(
    logs: DataFrame, now: dt.datetime = DEFAULT_NOW, lookback: dt.timedelta = dt.timedelta(hours=6)
) -> DataFrame:
    """Records with ``now - lookback <= ts <= now``, whatever day they were indexed."""
    return S.time_range(logs, now, lookback)


def log_volume_by_namespace(logs: DataFrame, interval: dt.timedelta = HOUR) -> DataFrame:
    return S.top_terms_per_bucket(logs, interval, S.namespace(), "namespace").select(
        "bucket_start", "namespace", "doc_count", "rank"
    )


def log_level_distribution(logs: DataFrame, as_written: bool = False) -> DataFrame:
    """Count and share of the ten most frequent levels among records that have one.

    ``as_written=True`` keeps the saved chart's literal filter, records
    *without* a level grouped by level, which is always empty.
    """
    have = S.field_exists(logs, "level", negate=as_written)
    return S.top_terms(have, F.col("level"), "level", 10, share="share").select("level", "doc_count", "share", "rank")


def top_error_pods(logs: DataFrame) -> DataFrame:
    errors = logs.where(F.col("level") == "ERROR")
    return S.nested_top_terms(errors, S.namespace(), S.pod(), ("namespace", "pod"), (5, 10))


def spark_level_breakdown(logs: DataFrame, interval: dt.timedelta = HOUR) -> DataFrame:
    spark_ns = logs.where(S.namespace() == "spark")
    return S.top_terms_per_bucket(spark_ns, interval, F.col("level"), "level").select(
        "bucket_start", "level", "doc_count", "rank"
    )


def airflow_volume_by_component(logs: DataFrame, interval: dt.timedelta = HOUR) -> DataFrame:
    airflow = logs.where(S.namespace() == "airflow")
    return S.top_terms_per_bucket(airflow, interval, S.container(), "container").select(
        "bucket_start", "container", "doc_count", "rank"
    )


def log_report(
    logs: DataFrame,
    name: str | None = None,
    now: dt.datetime = DEFAULT_NOW,
    lookback: dt.timedelta = dt.timedelta(hours=6),
    interval: dt.timedelta | str = "auto",
    materialize: bool = True,
) -> dict[str, dict[str, DataFrame]]:
    """The overview, Spark and pipeline dashboards over one time slice.

    One slice filter feeds every panel; ``interval="auto"`` picks at most 100
    buckets over the look-back (5 minutes for 6 hours).  ``name`` picks one
    dashboard; by default all three are returned.
    """
    if interval == "auto":
        interval = S.auto_interval(lookback)
    window = log_time_slice(logs, now, lookback)
    if materialize:
        # Every panel reads the one slice, so the stored records are scanned and
        # parsed once.  The slice is bounded by the look-back, not by the table.
        window = stored_once(window, "log_report")
    boards = {
        "overview": {
            "log_volume_by_namespace": lambda: log_volume_by_namespace(window, interval),
            "log_level_distribution": lambda: log_level_distribution(window),
            "top_error_pods": lambda: top_error_pods(window),
        },
        "spark": {
            "spark_level_breakdown": lambda: spark_level_breakdown(window, interval),
            "spark_job_logs": lambda: spark_job_logs(window),
            "spark_errors": lambda: spark_errors(window),
        },
        "pipeline": {
            "airflow_volume_by_component": lambda: airflow_volume_by_component(window, interval),
            "airflow_task_logs": lambda: airflow_task_logs(window),
            "airflow_errors": lambda: airflow_errors(window),
        },
    }
    chosen = boards if name is None else {name: boards[name]}
    return {board: {p: build() for p, build in panels.items()} for board, panels in chosen.items()}


def report_rows(report: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """All panels of a log report as one table of ``(dashboard, panel, row)``,
    each panel row as JSON text."""
    parts = [
        df.select(
            F.lit(board).alias("dashboard"),
            F.lit(panel).alias("panel"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        for board, panels in report.items()
        for panel, df in panels.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def log_arrival_lag(logs: DataFrame) -> DataFrame:
    """How late stored records arrive: per namespace and lag in whole days
    (index day minus UTC event day), the record count.  A lag above zero is
    a record indexed on a later day than it happened; the spread tells how
    large a streaming lateness allowance must be to keep such records."""
    lag = F.datediff(F.col("index_date"), F.to_date(F.col("ts")))
    return (
        logs.select(S.namespace().alias("namespace"), lag.alias("lag_days"))
        .groupBy("namespace", "lag_days")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def daily_log_partitions(spark: SparkSession, logs: DataFrame, path: str) -> DataFrame:
    """Append records to ``path`` partitioned by UTC event date and return the
    rows written."""
    return read_logs(spark, path, run=write_daily_logs(logs, path))


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log_records(spark, tables_dir)


def spark_job_logs_job(spark, tables_dir):
    return spark_job_logs(_logs(spark, tables_dir))


def spark_errors_job(spark, tables_dir):
    return spark_errors(_logs(spark, tables_dir))


def airflow_task_logs_job(spark, tables_dir):
    return airflow_task_logs(_logs(spark, tables_dir))


def airflow_errors_job(spark, tables_dir):
    return airflow_errors(_logs(spark, tables_dir))


def platform_errors_job(spark, tables_dir):
    return platform_errors(_logs(spark, tables_dir))


def recent_errors_job(spark, tables_dir):
    return recent_errors(_logs(spark, tables_dir))


def deploy_sync_logs_job(spark, tables_dir):
    return deploy_sync_logs(_logs(spark, tables_dir))


def monitoring_logs_job(spark, tables_dir):
    return monitoring_logs(_logs(spark, tables_dir))


def unlevelled_logs_job(spark, tables_dir):
    return unlevelled_logs(_logs(spark, tables_dir))


def log_time_slice_job(spark, tables_dir):
    return log_time_slice(_logs(spark, tables_dir))


def log_volume_by_namespace_job(spark, tables_dir):
    return log_volume_by_namespace(_logs(spark, tables_dir))


def log_level_distribution_job(spark, tables_dir):
    return log_level_distribution(_logs(spark, tables_dir))


def top_error_pods_job(spark, tables_dir):
    return top_error_pods(_logs(spark, tables_dir))


def spark_level_breakdown_job(spark, tables_dir):
    return spark_level_breakdown(_logs(spark, tables_dir))


def airflow_volume_by_component_job(spark, tables_dir):
    return airflow_volume_by_component(_logs(spark, tables_dir))


def log_arrival_lag_job(spark, tables_dir):
    return log_arrival_lag(_logs(spark, tables_dir))


def log_report_job(spark, tables_dir):
    return report_rows(log_report(_logs(spark, tables_dir)))


def daily_log_partitions_job(spark, tables_dir):
    """Write all stored records to a new partitioned folder under the shared
    root and return the rows written."""
    return daily_log_partitions(
        spark, _logs(spark, tables_dir), run_folder(spark, "daily_log_partitions")
    )


def read_log_range(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime):
    """Records of a partitioned log folder with ``start <= ts <= end``."""
    return read_logs(spark, path, start, end)


# DuckDB statements over the raw ``log_records`` table that state what each
# search and dashboard returns; tests compare the jobs with them.
_K8S = {
    "namespace": "json_extract_string(kubernetes, '$.namespace_name')",
    "pod": "json_extract_string(kubernetes, '$.pod_name')",
    "container": "json_extract_string(kubernetes, '$.container_name')",
    "role": "json_extract_string(kubernetes, '$.labels.\"spark-role\"')",
}


def _search_sql(where: str, columns: list[str]) -> str:
    cols = ", ".join(f"{_K8S[c]} AS {c}" for c in columns)
    return (
        f"SELECT record_id, ts, {cols}, level, log FROM log_records WHERE {where} "
        "ORDER BY ts DESC, record_id ASC"
    )


SPARK_JOB_LOGS_SQL = _search_sql(f"{_K8S['namespace']} = 'spark'", ["namespace", "pod", "role"])
SPARK_ERRORS_SQL = _search_sql(
    f"{_K8S['namespace']} = 'spark' AND level IN ('ERROR', 'WARN')", ["pod", "role"]
)
AIRFLOW_TASK_LOGS_SQL = _search_sql(f"{_K8S['namespace']} = 'airflow'", ["pod", "container"])
AIRFLOW_ERRORS_SQL = _search_sql(
    f"{_K8S['namespace']} = 'airflow' AND level IN ('ERROR', 'WARN')", ["pod", "container"]
)
PLATFORM_ERRORS_SQL = _search_sql("level IN ('ERROR', 'WARN')", ["namespace", "pod"])
RECENT_ERRORS_SQL = _search_sql("level = 'ERROR'", ["namespace", "pod"])
DEPLOY_SYNC_LOGS_SQL = _search_sql(f"{_K8S['namespace']} = 'argocd'", ["pod", "container"])
MONITORING_LOGS_SQL = _search_sql(f"{_K8S['namespace']} = 'monitoring'", ["pod", "container"])
UNLEVELLED_LOGS_SQL = _search_sql("level IS NULL", ["namespace", "pod"])


def _per_bucket_sql(term: str, name: str, where: str = "TRUE") -> str:
    return f"""
WITH c AS (
  SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 3600000000)) AS bucket_start,
         {term} AS {name}, COUNT(*) AS doc_count
  FROM log_records WHERE {where} AND {term} IS NOT NULL GROUP BY 1, 2)
SELECT bucket_start, {name}, doc_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket_start
                 ORDER BY doc_count DESC, {name} ASC) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""


LOG_VOLUME_BY_NAMESPACE_SQL = _per_bucket_sql(_K8S["namespace"], "namespace")
SPARK_LEVEL_BREAKDOWN_SQL = _per_bucket_sql("level", "level", f"{_K8S['namespace']} = 'spark'")
AIRFLOW_VOLUME_BY_COMPONENT_SQL = _per_bucket_sql(
    _K8S["container"], "container", f"{_K8S['namespace']} = 'airflow'"
)

LOG_LEVEL_DISTRIBUTION_SQL = """
WITH c AS (SELECT level, COUNT(*) AS doc_count FROM log_records
           WHERE level IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY doc_count DESC, level ASC) AS INTEGER) AS rank,
             doc_count / SUM(doc_count) OVER () AS share FROM c)
SELECT level, doc_count, share, rank FROM r WHERE rank <= 10
"""

LOG_ARRIVAL_LAG_SQL = f"""
SELECT {_K8S['namespace']} AS namespace,
       CAST(date_diff('day', CAST(ts AS DATE), index_date) AS INTEGER) AS lag_days,
       COUNT(*) AS doc_count
FROM log_records GROUP BY 1, 2
"""

TOP_ERROR_PODS_SQL = f"""
WITH e AS (SELECT {_K8S['namespace']} AS namespace, {_K8S['pod']} AS pod
           FROM log_records WHERE level = 'ERROR'),
n AS (SELECT namespace, COUNT(*) AS namespace_count FROM e WHERE namespace IS NOT NULL
      GROUP BY 1),
nr AS (SELECT *, CAST(row_number() OVER (ORDER BY namespace_count DESC, namespace ASC)
                      AS INTEGER) AS namespace_rank FROM n),
p AS (SELECT namespace, pod, COUNT(*) AS doc_count FROM e
      WHERE namespace IS NOT NULL AND pod IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT *, CAST(row_number() OVER (PARTITION BY namespace
                      ORDER BY doc_count DESC, pod ASC) AS INTEGER) AS pod_rank FROM p)
SELECT nr.namespace, namespace_count, namespace_rank, pod, doc_count, pod_rank
FROM pr JOIN nr USING (namespace) WHERE namespace_rank <= 5 AND pod_rank <= 10
"""
