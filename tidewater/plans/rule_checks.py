"""Budget, storage lifecycle and instance event jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.timefn import utc
from tidewater.operators import rules as R
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

AS_OF = utc("2026-03-09T00:00:00Z")


def budget_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 250 USD monthly budget as of 2026-03-09."""
    use_utc(spark)
    return R.budget_alerts(read_table(spark, tables_dir, "cost_lines"), AS_OF, 250)


def lifecycle_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return R.lifecycle_plan(read_table(spark, tables_dir, "stored_objects"), AS_OF)


def match_instance_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return R.match_instance_events(read_table(spark, tables_dir, "instance_events"))


# DuckDB statements over the raw tables stating what each job returns; tests
# compare the jobs with them.
BUDGET_ALERTS_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', usage_start) AS DATE) AS month,
         CAST(SUM(cost_usd) AS DECIMAL(28, 6)) AS actual_cost
  FROM cost_lines WHERE usage_start < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY 1),
f AS (
  SELECT *, date_diff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE)) AS dim,
         least(epoch(TIMESTAMPTZ '2026-03-09 00:00:00+00' - CAST(month AS TIMESTAMPTZ)) / 86400.0,
               date_diff('day', month, CAST(month + INTERVAL 1 MONTH AS DATE))) AS elapsed
  FROM m)
SELECT month, r.rule, actual_cost,
       CAST(actual_cost AS DOUBLE) / elapsed * dim AS forecast_cost,
       coalesce(CASE r.rule WHEN 'actual_80' THEN actual_cost > 200
                            WHEN 'actual_100' THEN actual_cost > 250
                            ELSE CAST(actual_cost AS DOUBLE) / elapsed * dim > 250 END, FALSE)
         AS triggered
FROM f, (VALUES ('actual_80'), ('actual_100'), ('forecast_100')) r(rule)
"""

LIFECYCLE_PLAN_SQL = """
WITH a AS (
  SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(created_at))
                       / 86400000000) AS INTEGER) AS age_days
  FROM stored_objects)
SELECT key, age_days,
  CASE WHEN NOT upload_complete THEN CASE WHEN age_days >= 7 THEN 'abort_upload' ELSE 'keep' END
       WHEN (starts_with(key, 'airflow-logs/') AND age_days >= 30)
         OR (starts_with(key, 'eventlogs/') AND age_days >= 90) THEN 'expire'
       WHEN age_days >= 30 AND coalesce(storage_class, '') <> 'STANDARD_IA' THEN 'transition_ia'
       ELSE 'keep' END AS action
FROM a
"""

MATCH_INSTANCE_EVENTS_SQL = """
SELECT event_id, ts,
  CASE detail_type WHEN 'EC2 Spot Instance Interruption Warning' THEN 'spot_interruption'
                   WHEN 'EC2 Instance Rebalance Recommendation' THEN 'rebalance'
                   ELSE 'instance_state_change' END AS rule,
  CASE WHEN json_type(try_cast(detail AS JSON)) = 'OBJECT'
       THEN json_extract_string(try_cast(detail AS JSON), '$."instance-id"') END AS instance_id
FROM instance_events
WHERE source = 'aws.ec2' AND detail_type IN ('EC2 Spot Instance Interruption Warning',
  'EC2 Instance Rebalance Recommendation', 'EC2 Instance State-change Notification')
"""
