import datetime as dt
import json
import math
from collections import defaultdict

import duckdb
import pytest

from tidewater.plans import metric_history as P
from tidewater.sources.tables import read_metric_samples

SAMPLES = "metric string, labels map<string,string>, ts timestamp, value double"


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-08T{text}+00:00")


def made(spark, points, labels=None):
    return spark.createDataFrame([("m", labels or {"a": "1", "b": ""}, at(t), v) for t, v in points], SAMPLES)


def hours(df):
    return {r.hour_start.hour: (r.sample_count, r.increase) for r in df.collect()}


def plainly(folder):
    series = defaultdict(list)
    for metric, labels, ts, value in duckdb.sql(f"SELECT metric, labels, ts, value FROM '{folder}/metric_samples.parquet'").fetchall():
        if value is not None and math.isfinite(value):
            text = ",".join(f'{k}="{v}"' for k, v in sorted(json.loads(labels).items()) if v)
            series[metric, "{" + text + "}"].append((ts, value))
    found = {}
    for key, points in series.items():
        before, of_hour = None, defaultdict(lambda: [[], 0.0])
        for ts, value in sorted(points):
            held = of_hour[ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)]
            held[0].append(value)
            held[1] += 0 if before is None else value - before if value >= before else value
            before = value
        for hour, (values, increase) in of_hour.items():
            found[(hour, *key)] = (len(values), min(values), max(values), sum(values) / len(values), values[-1], increase)
    return found


def test_same_as_reading_every_series_in_order(spark, sf001, odd):
    for folder in (sf001, odd):
        expected = plainly(folder)
        rows = P.metric_rollup_job(spark, folder).collect()
        assert len(rows) == len(expected)
        for row in rows:
            assert tuple(row[3:]) == pytest.approx(expected[(row.hour_start.replace(tzinfo=None), *row[1:3])], rel=1e-9, abs=1e-6)


def test_growth_over_a_reset_and_an_hour_bound(spark, tmp_path):
    points = [("00:10", 10.0), ("00:50", 14.0), ("01:10", 3.0), ("01:20", 5.0), ("01:30", None), ("01:40", float("nan"))]
    assert hours(P.metric_rollup(spark, made(spark, points), str(tmp_path / "h"))) == {0: (2, 4.0), 1: (2, 5.0)}


def test_history_outlives_its_samples(spark, tmp_path):
    path = str(tmp_path / "history")
    all_points = [("00:10", 1.0), ("00:50", 3.0), ("01:10", 6.0), ("01:50", 10.0), ("02:10", 15.0), ("02:20", 21.0)]
    P.metric_rollup(spark, made(spark, all_points[:5]), path)
    # hour 0 has expired, hour 1 in part, and hour 2 went on
    again = hours(P.metric_rollup(spark, made(spark, all_points[3:]), path))
    assert again == {0: (2, 2.0), 1: (2, 7.0), 2: (2, 11.0)}


def test_rerun_adds_nothing(spark, sf001, tmp_path):
    path, samples = str(tmp_path / "history"), read_metric_samples(spark, sf001)
    first = P.metric_rollup(spark, samples, path).count()
    stored = spark.read.parquet(path).count()
    assert P.metric_rollup(spark, samples, path).count() == first == stored == spark.read.parquet(path).count()
