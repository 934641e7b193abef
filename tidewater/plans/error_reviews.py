"""Reviews of what went wrong: error signatures and alert incidents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import micros
from tidewater.session import use_utc
from tidewater.sources.tables import read_log_records, read_table

#: A whole run of ASCII letters and digits with at least one digit.
NUMBERED = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
LEAD = dt.timedelta(minutes=5)
#: Errors are summed up for each of these; only an incident's first and last one are read singly.
SLOT = dt.timedelta(hours=1)


def signature(message: Column) -> Column:
    """``message`` with every number and id replaced by ``#``."""
    return F.regexp_replace(message, NUMBERED, "#")


def error_signatures(logs: DataFrame) -> DataFrame:
    """Distinct errors per namespace: how often, on how many pods, since when.

    Errors are counted for each pod first, so the distinct pods of a frequent
    error are never gathered.
    """
    message = F.coalesce("log", F.col("fields")["log"], F.col("fields")["msg"])
    errors = logs.where(F.col("level") == "ERROR").where(message.isNotNull())
    errors = errors.select(
        F.col("kubernetes.namespace_name").alias("namespace"), signature(message).alias("signature"), F.col("kubernetes.pod_name").alias("pod"), "ts", "record_id"
    )
    of_pod = errors.groupBy("namespace", "signature", "pod").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.struct("ts", "record_id")).alias("first"), F.max("ts").alias("last_ts")
    )
    found = of_pod.groupBy("namespace", "signature").agg(
        F.sum("records").alias("record_count"), F.count("pod").alias("pod_count"), F.min("first").alias("first"), F.max("last_ts").alias("last_ts")
    )
    return found.select("namespace", "signature", "record_count", "pod_count", F.col("first.ts").alias("first_ts"), "last_ts", F.col("first.record_id").alias("sample_record_id"))


def firing_episodes(changes: DataFrame) -> DataFrame:
    """``started_at`` and ``ended_at`` (null while it lasts) of every time an alert fired.

    Repeated notifications of one state change nothing; of changes at the same
    time the resolution counts last.
    """
    of_alert = Window.partitionBy("alert_id", "alertname", "namespace").orderBy("ts", F.col("status") == "resolved")
    known = changes.where(F.col("status").isin("firing", "resolved")).withColumn("before", F.lag("status").over(of_alert))
    turns = known.where(F.col("status") != F.coalesce("before", F.lit("resolved"))).withColumn("ended_at", F.lead("ts").over(of_alert))
    return turns.where(F.col("status") == "firing").select("alert_id", "alertname", "namespace", F.col("ts").alias("started_at"), "ended_at")


def alert_incidents(changes: DataFrame, logs: DataFrame, lead: dt.timedelta = LEAD, slot: dt.timedelta = SLOT) -> DataFrame:
    """Every firing episode with the errors its namespace logged from ``lead``
    before it to its end; a cluster-wide alert (no namespace) counts all errors.

    Time ranges are matched by equality: errors are summed up per namespace and
    slot, an episode takes the sums of the slots that it covers, and compares
    single errors only in its first and last slot.
    """
    slot_of = lambda ts: F.floor(F.unix_micros(ts) / micros(slot))
    # Every error counts for its namespace and, under a null one, for the cluster.
    scopes = F.array_distinct(F.array(F.lit(None).cast("string"), F.col("kubernetes.namespace_name")))
    errors = logs.where(F.col("level") == "ERROR").select("ts", F.explode(scopes).alias("scope")).withColumn("at", slot_of("ts"))
    totals = errors.groupBy("scope", "at").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))

    incident = ["alert_id", "alertname", "namespace", "started_at", "ended_at"]
    begin = F.timestamp_micros(F.unix_micros("started_at") - micros(lead))
    newest = totals.agg(F.max("at")).scalar()
    episodes = firing_episodes(changes).withColumns(
        {"begin": begin, "from": slot_of(begin), "to": F.coalesce(slot_of("ended_at"), newest + 1)}
    )
    covered = episodes.where("`from` + 1 < `to`").withColumn("slot", F.explode(F.sequence(F.col("from") + 1, F.col("to") - 1)))
    covered = covered.join(totals, F.col("namespace").eqNullSafe(F.col("scope")) & (F.col("slot") == F.col("at")))
    edges = episodes.withColumn("slot", F.explode(F.array_distinct(F.array("from", "to"))))
    inside = (F.col("ts") >= F.col("begin")) & (F.col("ended_at").isNull() | (F.col("ts") <= F.col("ended_at")))
    edges = edges.join(errors, F.col("namespace").eqNullSafe(F.col("scope")) & (F.col("slot") == F.col("at")) & inside)
    none = F.lit(None).cast("timestamp")
    parts = (
        episodes.select(*incident, F.lit(0).cast("long").alias("n"), none.alias("first"), none.alias("last"))
        .union(covered.select(*incident, "n", "first", "last"))
        .union(edges.select(*incident, F.lit(1).cast("long"), "ts", "ts"))
    )
    return parts.groupBy(*incident).agg(F.sum("n").alias("error_count"), F.min("first").alias("first_error_ts"), F.max("last").alias("last_error_ts"))


def error_signatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return error_signatures(read_log_records(spark, tables_dir))


def alert_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return alert_incidents(read_table(spark, tables_dir, "alert_changes"), read_log_records(spark, tables_dir))


# DuckDB statements over the raw tables that state what the reviews return.
ERROR_SIGNATURES_SQL = r"""
WITH e AS (
  SELECT json_extract_string(kubernetes, '$.namespace_name') AS namespace,
         json_extract_string(kubernetes, '$.pod_name') AS pod, ts, record_id,
         COALESCE(log, json_extract_string(fields, '$.log'), json_extract_string(fields, '$.msg')) AS message
  FROM log_records WHERE level = 'ERROR')
SELECT namespace, regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS signature,
       COUNT(*) AS record_count, COUNT(DISTINCT pod) AS pod_count, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       arg_min(record_id, (ts, record_id)) AS sample_record_id
FROM e WHERE message IS NOT NULL GROUP BY 1, 2
"""

ALERT_INCIDENTS_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id, alertname, namespace ORDER BY ts, status = 'resolved') AS i
  FROM alert_changes),
i AS (
  SELECT alert_id, alertname, namespace, ts AS started_at,
         (SELECT MIN(r.ts) FROM c r WHERE r.status = 'resolved' AND r.i > c.i AND r.alert_id = c.alert_id
            AND r.alertname = c.alertname AND r.namespace IS NOT DISTINCT FROM c.namespace) AS ended_at
  FROM c WHERE status = 'firing' AND COALESCE((
    SELECT p.status FROM c p WHERE p.i = c.i - 1 AND p.alert_id = c.alert_id
       AND p.alertname = c.alertname AND p.namespace IS NOT DISTINCT FROM c.namespace), 'resolved') = 'resolved'),
e AS (SELECT ts, json_extract_string(kubernetes, '$.namespace_name') AS namespace FROM log_records WHERE level = 'ERROR')
SELECT i.*, COUNT(e.ts) AS error_count, MIN(e.ts) AS first_error_ts, MAX(e.ts) AS last_error_ts
FROM i LEFT JOIN e ON (i.namespace IS NULL OR i.namespace = e.namespace)
  AND e.ts >= i.started_at - INTERVAL 5 MINUTE AND (i.ended_at IS NULL OR e.ts <= i.ended_at)
GROUP BY ALL
"""
