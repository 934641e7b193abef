import datetime as dt
import math
import statistics

import pytest

from tidewater.plans import trip_durations as P
from tidewater.sources.tables import read_table


def test_later_trips_within_the_allowed_error(spark, data_root):
    """Better by a fifth than always guessing the earlier trips' median."""
    folder = f"{data_root}/sf0.01"
    rows = P.predict_trip_duration_job(spark, folder).collect()
    timed = P.timed_trips(read_table(spark, folder, "trip_records")).select("tpep_pickup_datetime", "duration_minutes").collect()
    earlier = [r[1] for r in timed if r[0] < P.CUTOFF]
    later = sorted(r[1] for r in timed if r[0] >= P.CUTOFF)
    assert sorted(r.duration_minutes for r in rows) == later
    median = statistics.median(earlier)
    error = sum(abs(r.predicted_minutes - r.duration_minutes) for r in rows)
    assert error <= 0.8 * sum(abs(median - minutes) for minutes in later)


def test_odd_rows_get_finite_predictions(spark, odd):
    rows = P.predict_trip_duration_job(spark, odd).collect()
    assert rows and all(math.isfinite(r.predicted_minutes) and r.predicted_minutes > 0 for r in rows)


def test_later_trips_do_not_change_each_others_predictions(spark, data_root):
    trips = read_table(spark, f"{data_root}/sf0.001", "trip_records")
    some = trips.where("tpep_pickup_datetime < '2024-01-25' OR pulocationid % 2 = 0")
    key = lambda r: tuple(map(str, r[:5]))
    every = {key(r): r.predicted_minutes for r in P.predict_trip_duration(trips).collect()}
    for row in P.predict_trip_duration(some).collect():
        assert every[key(row)] == pytest.approx(row.predicted_minutes, rel=1e-6)


def test_nothing_to_learn_from(spark, data_root):
    with pytest.raises(ValueError, match="no plausible trip before"):
        P.predict_trip_duration(read_table(spark, f"{data_root}/sf0.001", "trip_records"), dt.datetime(1990, 1, 1))
