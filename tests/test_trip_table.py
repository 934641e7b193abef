import datetime as dt

from tests.oracle import assert_same, duck
from tidewater.plans import trip_table as P
from tidewater.sources.tables import read_table

START = dt.datetime(2024, 1, 5, 10)


def trips(spark, rows):
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double")


def test_same_as_duckdb(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(P.publish_clean_trips_job(spark, folder), duck(folder), P.PUBLISH_CLEAN_TRIPS_SQL)


def test_reasons_at_their_limits(spark, tmp_path):
    after = lambda **gap: START + dt.timedelta(**gap)
    rows = [
        ("time", None, START, 1.0),
        ("time", START, None, None),
        ("order", START, START, 0.0),
        ("distance", START, after(minutes=5), None),
        ("distance", START, after(minutes=5), float("nan")),
        ("distance", START, after(minutes=5), 0.0),
        ("duration", START, after(seconds=59), 1.0),
        ("duration", START, after(seconds=10801), 1.0),
        (None, START, after(seconds=60), 1.0),
        (None, START, after(seconds=10800, microseconds=900_000), 1.0),
    ]
    made = trips(spark, [r[1:] for r in rows])
    found = P.publish_clean_trips(made.union(made), str(tmp_path / "trips")).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((key((r.reason, *r[:3])) for r in found)) == sorted(key(r) for r in rows)


def test_empty_table(spark, tmp_path):
    assert P.publish_clean_trips(trips(spark, []), str(tmp_path / "trips")).collect() == []
