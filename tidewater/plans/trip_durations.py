"""Trip durations predicted from what is known at pickup."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import trips as T
from tidewater.session import use_utc
from tidewater.sources.tables import table_path
from tidewater.sources.trips import read_trips

CUTOFF = dt.datetime(2024, 1, 25)
SHORTEST, LONGEST = 1, 180  # minutes
#: Weights of the model; its equations then take 16 MB, however many trips it learns from.
WEIGHTS = 2048

NUMBERS = ["log_miles", "log_miles_squared"]
CATEGORIES = ["miles", "week_hour", "pulocationid", "dolocationid", "vendorid", "ratecodeid", "passenger_count"]


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips of a plausible duration, with ``duration_minutes``."""
    return T.plausible_duration(T.with_duration_minutes(T.moving_trips(trips)), SHORTEST, LONGEST)


def with_features(trips: DataFrame) -> DataFrame:
    """What the model sees of a trip; a null category simply has no weight."""
    miles = F.least(F.greatest(F.col("trip_distance"), F.lit(0.05)), F.lit(100.0))
    log_miles = F.log(miles)
    return trips.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "miles": F.floor(log_miles * 4).cast("string"),
            "week_hour": F.format_string("%d-%d", F.dayofweek(T.PICKUP), F.hour(T.PICKUP)),
        }
    )


def fit_durations(trips: DataFrame) -> PipelineModel:
    """Fit the logarithm of ``duration_minutes`` by least squares.

    Every trip counts.  Spark sums the normal equations over the partitions, so
    one pass over the trips is enough and the driver gets a fixed-size matrix.
    """
    hasher = FeatureHasher(inputCols=NUMBERS + CATEGORIES, categoricalCols=CATEGORIES, outputCol="features", numFeatures=WEIGHTS)
    regression = LinearRegression(labelCol="log_minutes", predictionCol="log_predicted", solver="normal", regParam=1e-4)
    learned = with_features(trips).select(*NUMBERS, *CATEGORIES, F.log("duration_minutes").alias("log_minutes"))
    return Pipeline(stages=[hasher, regression]).fit(learned)


def predict_trip_duration(trips: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Learn from the trips picked up before ``cutoff`` (wall clock) and predict the others.

    Returns one row per later trip: pickup time, zones, distance, its real
    ``duration_minutes`` and ``predicted_minutes``, which lies between the
    shortest and the longest plausible duration.  Raises if there is nothing
    to learn from.
    """
    timed, limit = timed_trips(trips), F.lit(cutoff).cast("timestamp_ntz")
    earlier = timed.where(F.col(T.PICKUP) < limit)
    if earlier.isEmpty():
        raise ValueError(f"no plausible trip before {cutoff} to learn from")
    predicted = fit_durations(earlier).transform(with_features(timed.where(F.col(T.PICKUP) >= limit)))
    minutes = F.least(F.greatest(F.exp("log_predicted"), F.lit(float(SHORTEST))), F.lit(float(LONGEST)))
    return predicted.select(T.PICKUP, "pulocationid", "dolocationid", "trip_distance", "duration_minutes", minutes.alias("predicted_minutes"))


def predict_trip_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    needed = (T.PICKUP, T.DROPOFF, "trip_distance", *CATEGORIES[2:])
    return predict_trip_duration(read_trips(spark, table_path(tables_dir, "trip_records"), needed))
