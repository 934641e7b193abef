import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.functions.timefn import utc
from tidewater.plans import log_searches as L
from tidewater.sources.tables import read_log_records

CASES = [
    (L.spark_job_logs_job, L.SPARK_JOB_LOGS_SQL, True),
    (L.spark_errors_job, L.SPARK_ERRORS_SQL, True),
    (L.airflow_task_logs_job, L.AIRFLOW_TASK_LOGS_SQL, True),
    (L.airflow_errors_job, L.AIRFLOW_ERRORS_SQL, True),
    (L.platform_errors_job, L.PLATFORM_ERRORS_SQL, True),
    (L.recent_errors_job, L.RECENT_ERRORS_SQL, True),
    (L.deploy_sync_logs_job, L.DEPLOY_SYNC_LOGS_SQL, True),
    (L.monitoring_logs_job, L.MONITORING_LOGS_SQL, True),
    (L.unlevelled_logs_job, L.UNLEVELLED_LOGS_SQL, True),
    (L.log_volume_by_namespace_job, L.LOG_VOLUME_BY_NAMESPACE_SQL, False),
    (L.spark_level_breakdown_job, L.SPARK_LEVEL_BREAKDOWN_SQL, False),
    (L.airflow_volume_by_component_job, L.AIRFLOW_VOLUME_BY_COMPONENT_SQL, False),
    (L.log_level_distribution_job, L.LOG_LEVEL_DISTRIBUTION_SQL, False),
    (L.top_error_pods_job, L.TOP_ERROR_PODS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, odd, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)


def test_time_slice_bounds(spark, sf001):
    logs = read_log_records(spark, sf001)
    now = utc("2026-03-05T12:00:00Z")
    short = L.log_time_slice(logs, now, dt.timedelta(hours=3))
    long = L.log_time_slice(logs, now, dt.timedelta(hours=24))
    assert short.join(long, "record_id", "left_anti").count() == 0
    assert short.where(F.col("ts") > F.lit(now)).count() == 0
    bounds = short.agg(F.min("ts"), F.max("ts")).first()
    assert bounds[0] >= (now - dt.timedelta(hours=3)).replace(tzinfo=None)


def test_recent_errors_hour(spark, sf001):
    logs = read_log_records(spark, sf001)
    now = utc("2026-03-05T12:00:00Z")
    got = L.recent_errors(logs, now).collect()
    assert all(r.level == "ERROR" for r in got)
    assert all(
        now.replace(tzinfo=None) - dt.timedelta(hours=1) <= r.ts <= now.replace(tzinfo=None)
        for r in got
    )


def test_literal_level_chart_is_empty(spark, sf001):
    logs = read_log_records(spark, sf001)
    assert L.log_level_distribution(logs, as_written=True).where("level IS NOT NULL").count() == 0


def test_report_has_every_panel(spark, sf001):
    logs = read_log_records(spark, sf001)
    report = L.log_report(logs, now=utc("2026-03-06T00:00:00Z"), lookback=dt.timedelta(days=2))
    assert set(report) == {"overview", "spark", "pipeline"}
    rows = L.report_rows(report).groupBy("panel").count().collect()
    logs = L.log_time_slice(logs, utc("2026-03-06T00:00:00Z"), dt.timedelta(days=2))
    hours = L.S.auto_interval(dt.timedelta(days=2))
    assert {r.panel: r["count"] for r in rows} == {
        "log_volume_by_namespace": L.log_volume_by_namespace(logs, hours).count(),
        "log_level_distribution": L.log_level_distribution(logs).count(),
        "top_error_pods": L.top_error_pods(logs).count(),
        "spark_level_breakdown": L.spark_level_breakdown(logs, hours).count(),
        "spark_job_logs": L.spark_job_logs(logs).count(),
        "spark_errors": L.spark_errors(logs).count(),
        "airflow_volume_by_component": L.airflow_volume_by_component(logs, hours).count(),
        "airflow_task_logs": L.airflow_task_logs(logs).count(),
        "airflow_errors": L.airflow_errors(logs).count(),
    }


def test_records_are_read_once_for_nested_terms_and_shares(spark, sf001):
    for job in (L.top_error_pods_job, L.log_level_distribution_job):
        assert job(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_namespaces_without_pods_keep_their_rank(spark):
    terms = [("a", None)] * 3 + [("b", "x")] * 2 + [("b", None), ("c", "y")]
    found = L.S.nested_top_terms(spark.createDataFrame(terms, "o string, i string"), F.col("o"), F.col("i"), ("o", "i"), (2, 10))
    assert [tuple(r) for r in found.collect()] == [("b", 3, 2, "x", 2, 1)]


def test_daily_partitions_prune(spark, sf001, tmp_path):
    logs = read_log_records(spark, sf001)
    out = str(tmp_path / "daily")
    written = L.daily_log_partitions(spark, logs, out)
    assert written.count() == logs.count()
    again = L.daily_log_partitions(spark, logs.limit(7), out)
    assert again.count() == 7 and again.columns == [*logs.columns, "log_date"]
    out = str(tmp_path / "other")
    L.daily_log_partitions(spark, logs, out)
    start, end = utc("2026-03-04T06:00:00Z"), utc("2026-03-05T06:00:00Z")
    back = L.read_log_range(spark, out, start, end)
    want = logs.where(F.col("ts").between(F.lit(start), F.lit(end)))
    assert back.count() == want.count()
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan


def test_arrival_lag_matches_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(L.log_arrival_lag_job(spark, folder), duck(folder), L.LOG_ARRIVAL_LAG_SQL)


def test_namespace_match_is_exact(spark):
    # Records made up for the test.
    k8s = "struct<namespace_name:string,pod_name:string,container_name:string,labels:map<string,string>,annotations:map<string,string>>"
    rows = [
        ("a", "spark", "ERROR"),
        ("b", "spark-operator", "ERROR"),
        ("c", "Spark", "WARN"),
        ("d", None, "ERROR"),
    ]
    logs = spark.createDataFrame(
        [(rid, dt.datetime(2026, 3, 2), "stdout", "x", lvl, (ns, "p", "c", {"spark-role": "driver"}, {}), None)
         for rid, ns, lvl in rows],
        f"record_id string, ts timestamp, stream string, log string, level string, kubernetes {k8s}, fields map<string,string>",
    )
    assert [r.record_id for r in L.spark_job_logs(logs).collect()] == ["a"]
    assert [r.record_id for r in L.spark_errors(logs).collect()] == ["a"]
    assert sorted(r.record_id for r in L.platform_errors(logs).collect()) == ["a", "b", "c", "d"]


def test_partitioned_read_with_one_bound(spark, sf001, tmp_path):
    logs = read_log_records(spark, sf001)
    out = str(tmp_path / "daily")
    L.daily_log_partitions(spark, logs, out)
    cut = utc("2026-03-05T12:00:00Z")
    after = L.read_logs(spark, out, start=cut)
    before = L.read_logs(spark, out, end=cut)
    assert after.count() == logs.where(F.col("ts") >= F.lit(cut)).count()
    assert before.count() == logs.where(F.col("ts") <= F.lit(cut)).count()
    assert L.read_logs(spark, out).count() == logs.count()


def test_report_picks_one_dashboard(spark, sf001):
    logs = read_log_records(spark, sf001)
    now, span = utc("2026-03-06T00:00:00Z"), dt.timedelta(days=1)
    report = L.log_report(logs, "spark", now=now, lookback=span, materialize=False)
    assert list(report) == ["spark"]
    assert set(report["spark"]) == {"spark_level_breakdown", "spark_job_logs", "spark_errors"}
    want = L.spark_errors(L.log_time_slice(logs, now, span)).count()
    assert report["spark"]["spark_errors"].count() == want
