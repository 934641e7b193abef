"""The published trip table: every trip once, implausible ones set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import trips as T
from tidewater.session import shared_root, use_utc
from tidewater.sources.tables import table_path
from tidewater.sources.trips import read_trips
from tidewater.sources.versions import replace_table


def reject_reason(lo: float = 1, hi: float = 180) -> Column:
    """Why a trip is implausible: the first of ``time``, ``order``, ``distance``
    and ``duration`` that applies, else NULL."""
    pickup, dropoff, distance = F.col(T.PICKUP), F.col(T.DROPOFF), F.col("trip_distance")
    return (
        F.when(pickup.isNull() | dropoff.isNull(), "time")
        .when(dropoff <= pickup, "order")
        .when(distance.isNull() | F.isnan(distance) | (distance <= 0), "distance")
        .when(~T.duration_minutes().between(lo, hi), "duration")
    )


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each trip once, with ``pickup_date`` (wall clock) and ``reason``.

    Trips have no id, so rows equal in every column are one trip.
    """
    return trips.distinct().withColumns({"pickup_date": F.to_date(T.PICKUP), "reason": reject_reason()})


def publish_clean_trips(trips: DataFrame, path: str) -> DataFrame:
    """Replace the trip table at ``path`` and return its rows, rejected ones too.

    One pass writes both parts: ``outcome=clean``, partitioned by
    ``pickup_date``, and ``outcome=quarantine``.  Rows are dealt to the writing
    tasks by partition, so a day gives a few large files; busy days are split.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    rows = distinct_trips(trips).withColumn("outcome", outcome).hint("rebalance", "outcome", "pickup_date")
    return replace_table(rows, path, ["outcome", "pickup_date"]).drop("outcome")


def publish_clean_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trip table to its folder under the shared root."""
    use_utc(spark)
    trips = read_trips(spark, table_path(tables_dir, "trip_records"), (T.PICKUP, T.DROPOFF, "trip_distance"))
    return publish_clean_trips(trips, f"{shared_root(spark)}/clean_trips")


# What the published table holds, as a DuckDB statement over the raw table.
PUBLISH_CLEAN_TRIPS_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'time'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'order'
            WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 THEN 'distance'
            WHEN epoch(date_trunc('second', tpep_dropoff_datetime))
                 - epoch(date_trunc('second', tpep_pickup_datetime)) NOT BETWEEN 60 AND 10800 THEN 'duration'
       END AS reason
FROM (SELECT DISTINCT * FROM trip_records)
"""
