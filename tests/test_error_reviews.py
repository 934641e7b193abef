import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.plans import error_reviews as P

CHANGES = "alert_id string, alertname string, namespace string, ts timestamp, status string"


@pytest.mark.parametrize("job, sql", [(P.error_signatures_job, P.ERROR_SIGNATURES_SQL), (P.alert_incidents_job, P.ALERT_INCIDENTS_SQL)])
def test_same_as_duckdb(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), duck(folder), sql)


def test_signatures(spark):
    messages = {
        "Lost executor 36 on 10.0.2.9": "Lost executor # on #.#.#.#",
        "pod e5b1-hzw": "pod #-hzw",
        "plain text, ": "plain text, ",
        "été2 x٣ A1b2C": "été# x٣ #",
        "": "",
        "a" * 50_000: "a" * 50_000,
    }
    rows = spark.createDataFrame([(m,) for m in messages], "m string").select("m", P.signature(F.col("m")).alias("s")).collect()
    assert {r.m: r.s for r in rows} == messages


def at(minute):
    return dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_episodes_and_their_errors(spark):
    changes = [
        ("a", "Down", "web", at(0), "resolved"),
        ("a", "Down", "web", at(10), "firing"),
        ("a", "Down", "web", at(12), "firing"),
        ("a", "Down", "web", at(200), "resolved"),
        ("a", "Down", "web", at(200), "firing"),
        ("a", "Down", "web", at(205), "firing"),
        ("b", "Full", None, at(60), "firing"),
    ]
    logs = [("web", 4), ("web", 5), ("web", 70), ("web", 70), ("web", 130), ("web", 200), ("web", 201), ("db", 61), (None, 400)]
    logs = spark.createDataFrame([(ns, at(m), "ERROR") for ns, m in logs], "ns string, ts timestamp, level string")
    logs = logs.select("ts", "level", F.when(F.col("ns").isNotNull(), F.struct(F.col("ns").alias("namespace_name"))).alias("kubernetes"))
    found = P.alert_incidents(spark.createDataFrame(changes, CHANGES), logs)
    minute = lambda ts: None if ts is None else round((ts.replace(tzinfo=dt.timezone.utc) - at(0)).total_seconds() / 60)
    rows = sorted((r.alert_id, *map(minute, (r.started_at, r.ended_at)), r.error_count, *map(minute, (r.first_error_ts, r.last_error_ts))) for r in found.collect())
    # at minute 200 the repeated notification still belongs to the first episode
    assert rows == [("a", 10, 200, 5, 5, 200), ("a", 205, None, 2, 200, 201), ("b", 60, None, 7, 61, 400)]


def test_no_errors_at_all(spark):
    logs = spark.sql("SELECT ts, level, named_struct('namespace_name', 'x') AS kubernetes FROM VALUES (TIMESTAMP '2026-03-02', 'INFO') AS t(ts, level)")
    row = P.alert_incidents(spark.createDataFrame([("a", "Down", "web", at(0), "firing")], CHANGES), logs).first()
    assert (row.error_count, row.first_error_ts, row.ended_at) == (0, None, None)


def test_ranges_are_matched_by_equality(spark, sf001):
    plan = P.alert_incidents_job(spark, sf001)._jdf.queryExecution().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
