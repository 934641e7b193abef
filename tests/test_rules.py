import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same, duck
from tidewater.operators import rules as R
from tidewater.plans import rule_checks as C

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "job,sql",
    [
        (C.budget_alerts_job, C.BUDGET_ALERTS_SQL),
        (C.lifecycle_plan_job, C.LIFECYCLE_PLAN_SQL),
        (C.match_instance_events_job, C.MATCH_INSTANCE_EVENTS_SQL),
    ],
)
def test_matches_duckdb(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), duck(folder), sql)


def test_budget_example(spark):
    rows = [(dt.datetime(2026, 4, d, 12, tzinfo=UTC), Decimal("10.000000")) for d in range(1, 21)]
    costs = spark.createDataFrame(rows, "usage_start timestamp, cost_usd decimal(18,6)")
    as_of = dt.datetime(2026, 4, 21, tzinfo=UTC)
    out = {r.rule: r for r in R.budget_alerts(costs, as_of, 250).collect()}
    assert not out["actual_80"].triggered and not out["actual_100"].triggered
    assert out["forecast_100"].triggered
    assert out["forecast_100"].forecast_cost == pytest.approx(300.0)


def test_lifecycle_cases(spark):
    as_of = dt.datetime(2026, 3, 9, tzinfo=UTC)
    def ago(d):
        return as_of - dt.timedelta(days=d)

    rows = [
        ("airflow-logs/a", ago(30), True, "STANDARD"),
        ("eventlogs/b", ago(30), True, "STANDARD"),
        ("eventlogs/c", ago(90), True, "STANDARD"),
        ("raw/c", ago(29), True, "STANDARD"),
        ("Airflow-Logs/d", ago(40), True, "STANDARD_IA"),
        ("tmp/e", ago(8), False, None),
        ("tmp/f", ago(6.9), False, None),
    ]
    df = spark.createDataFrame(rows, "key string, created_at timestamp, upload_complete boolean, storage_class string")
    got = {r.key: r.action for r in R.lifecycle_plan(df, as_of).collect()}
    assert got == {
        "airflow-logs/a": "expire",
        "eventlogs/b": "transition_ia",
        "eventlogs/c": "expire",
        "raw/c": "keep",
        "Airflow-Logs/d": "keep",
        "tmp/e": "abort_upload",
        "tmp/f": "keep",
    }


def test_event_rules_are_exact(spark):
    # Events made up for the test, including near misses.
    rows = [
        ("1", "aws.ec2", "EC2 Spot Instance Interruption Warning", '{"instance-id": "i-1"}'),
        ("2", "aws.ec2", "EC2 Spot Instance Interruption Warning ", '{"instance-id": "i-2"}'),
        ("3", "custom.ec2", "EC2 Instance Rebalance Recommendation", None),
        ("4", "aws.ec2", "ec2 instance rebalance recommendation", None),
        ("5", "aws.ec2", "EC2 Instance State-change Notification", "[1]"),
        ("5", "aws.ec2", "EC2 Instance State-change Notification", "[1]"),
    ]
    df = spark.createDataFrame(
        [(e, dt.datetime(2026, 3, 2, tzinfo=UTC), s, t, d) for e, s, t, d in rows],
        "event_id string, ts timestamp, source string, detail_type string, detail string",
    )
    got = sorted((r.event_id, r.rule, r.instance_id) for r in R.match_instance_events(df).collect())
    assert got == [
        ("1", "spot_interruption", "i-1"),
        ("5", "instance_state_change", None),
        ("5", "instance_state_change", None),
    ]
