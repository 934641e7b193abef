"""Rule checks over records: budget thresholds, storage lifecycle, event rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timefn import epoch_micros, ts_literal

DAY_US = 86_400_000_000


def whole_days_between(start: Column, end: dt.datetime) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor((F.lit(epoch_micros(end)) - F.unix_micros(start)) / F.lit(DAY_US)).cast("int")


# Budget --------------------------------------------------------------------------

BUDGET_RULES = [
    # (rule, measure, share of the limit that must be exceeded)
    ("actual_80", "actual", Decimal("0.8")),
    ("actual_100", "actual", Decimal("1")),
    ("forecast_100", "forecast", Decimal("1")),
]


def monthly_costs(costs: DataFrame, as_of: dt.datetime, ts: str = "usage_start") -> DataFrame:
    """Month-to-date cost per UTC calendar month of rows before ``as_of``,
    with a linear forecast: cost per elapsed day times days in the month."""
    before = costs.where(F.col(ts) < ts_literal(as_of))
    per_month = before.groupBy(F.to_date(F.date_trunc("month", F.col(ts))).alias("month")).agg(
        F.sum("cost_usd").alias("actual_cost")
    )
    days_in_month = F.datediff(F.add_months("month", 1), F.col("month"))
    month_start_us = F.unix_micros(F.to_timestamp(F.col("month")))
    elapsed = F.least(
        (F.lit(epoch_micros(as_of)) - month_start_us) / F.lit(DAY_US), days_in_month.cast("double")
    )
    return per_month.withColumn(
        "forecast_cost", F.col("actual_cost").cast("double") / elapsed * days_in_month
    )


def budget_alerts(costs: DataFrame, as_of: dt.datetime, limit: float = 250) -> DataFrame:
    """One row per (month, rule): whether actual spend exceeds 80% or 100% of
    ``limit``, or forecast spend exceeds it (strictly)."""
    limit_dec = Decimal(str(limit))
    rules = F.explode(
        F.array(*[
            F.struct(
                F.lit(name).alias("rule"),
                F.lit(measure).alias("measure"),
                F.lit(limit_dec * share).cast("decimal(28,6)").alias("bound"),
            )
            for name, measure, share in BUDGET_RULES
        ])
    )
    months = monthly_costs(costs, as_of).select("*", rules.alias("r"))
    hit = F.when(
        F.col("r.measure") == "actual", F.col("actual_cost") > F.col("r.bound")
    ).otherwise(F.col("forecast_cost") > F.col("r.bound").cast("double"))
    return months.select(
        "month",
        F.col("r.rule").alias("rule"),
        F.col("actual_cost").cast("decimal(28,6)").alias("actual_cost"),
        "forecast_cost",
        F.coalesce(hit, F.lit(False)).alias("triggered"),
    )


# Storage lifecycle -----------------------------------------------------------------


@dataclass(frozen=True)
class Lifecycle:
    """A bucket's lifecycle rules: expiry by key prefix, a cold tier for the
    rest, and aborting unfinished uploads."""

    expire_after_days: tuple[tuple[str, int], ...] = (("airflow-logs/", 30), ("eventlogs/", 90))
    transition_after_days: int = 30
    transition_class: str = "STANDARD_IA"
    abort_upload_after_days: int = 7


def lifecycle_plan(objects: DataFrame, as_of: dt.datetime, rules: Lifecycle = Lifecycle()) -> DataFrame:
    """Each object's due action; nothing is deleted.  Expiry beats tiering,
    and unfinished uploads can only be aborted."""
    age = F.col("age_days")
    expire = F.lit(False)
    for prefix, days in rules.expire_after_days:
        expire = expire | (F.col("key").startswith(prefix) & (age >= days))
    complete = (
        F.when(expire, "expire")
        .when(
            (age >= rules.transition_after_days)
            & (F.coalesce(F.col("storage_class"), F.lit("")) != rules.transition_class),
            "transition_ia",
        )
        .otherwise("keep")
    )
    action = F.when(
        ~F.col("upload_complete"),
        F.when(age >= rules.abort_upload_after_days, "abort_upload").otherwise("keep"),
    ).otherwise(complete)
    return objects.withColumn("age_days", whole_days_between(F.col("created_at"), as_of)).select(
        "key", "age_days", action.alias("action")
    )


# Instance events -------------------------------------------------------------------

# Event rules of the node autoscaler: source and exact detail type per rule.
INSTANCE_EVENT_RULES = {
    "EC2 Spot Instance Interruption Warning": "spot_interruption",
    "EC2 Instance Rebalance Recommendation": "rebalance",
    "EC2 Instance State-change Notification": "instance_state_change",
}
INSTANCE_EVENT_SOURCE = "aws.ec2"


def match_instance_events(
    events: DataFrame,
    rules: dict[str, str] = INSTANCE_EVENT_RULES,
    source: str = INSTANCE_EVENT_SOURCE,
) -> DataFrame:
    """Events the rules forward, tagged with the rule; matching is exact
    (case and trailing spaces count).  The rule table is a literal map, so no
    join or shuffle is needed."""
    rule_of = F.create_map(*[F.lit(x) for kv in rules.items() for x in kv])
    hits = events.where((F.col("source") == source) & F.col("detail_type").isin(*rules))
    detail = F.from_json(F.col("detail"), "map<string,string>")
    return hits.select(
        "event_id",
        "ts",
        F.element_at(rule_of, F.col("detail_type")).alias("rule"),
        detail["instance-id"].alias("instance_id"),
    )
