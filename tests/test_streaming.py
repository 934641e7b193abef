import bisect
import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of
from tidewater.operators import vectors as V
from tidewater.plans.log_pipeline import log_pipeline
from tidewater.sources.tables import read_metric_samples_of, read_pod_meta, read_table
from tidewater.streaming import alerts as A
from tidewater.streaming import counter_rate as CR
from tidewater.streaming import log_ingest as LI
from tidewater.streaming import log_volume as LV
from tidewater.streaming.common import table_stream

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def split_table(src_dir, name, dst_dir, key="ts"):
    """Copy the first half of a table, ordered by ``key``, into a table folder;
    returns the other half and the file of that folder to write it to."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if key:
        table = table.sort_by(key)
    half = table.num_rows // 2
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-1.parquet"))
    return table.slice(half), os.path.join(folder, "part-2.parquet")


def test_log_volume_equals_batch(spark, sf001):
    assert_same(LV.stream_log_volume_job(spark, sf001), duck(sf001), LV.STREAM_LOG_VOLUME_SQL)


def test_log_volume_survives_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    rest, second = split_table(sf001, "log_records", src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    LV.run_log_volume(table_stream(spark, src, "log_records"), out, ck, available_now=True).awaitTermination()
    pq.write_table(rest, second)
    LV.run_log_volume(table_stream(spark, src, "log_records"), out, ck, available_now=True).awaitTermination()
    got = LV.read_log_volume(spark, out)
    assert_same(got, duck(sf001), LV.STREAM_LOG_VOLUME_SQL)


def test_counter_rate_equals_batch(spark, sf001):
    got = CR.stream_counter_rate_job(spark, sf001)
    samples = V.with_series(read_metric_samples_of(spark, sf001, ["node_cpu_seconds_total"]))
    lo, hi = samples.agg(F.min("ts"), F.max("ts")).first()
    start = lo.replace(second=0, microsecond=0, tzinfo=dt.timezone.utc)
    end = hi.replace(second=0, microsecond=0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=6)
    grid = V.Grid(start, end, dt.timedelta(seconds=30))
    want = V.counter_rate(samples, grid, dt.timedelta(minutes=5)).select(
        F.col("eval_ts").alias("window_end"), "series", "value"
    )
    g = sorted(rows_of(got))
    w = sorted(rows_of(want))
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:2] == b[:2]
        assert a[2] == b[2] if isinstance(b[2], str) else a[2] == pytest.approx(b[2], rel=1e-9)


def test_ingest_stream_equals_batch(spark, sf001, tmp_path):
    got = LI.stream_log_ingest_job(spark, sf001)
    want = log_pipeline(read_table(spark, sf001, "container_lines"), read_pod_meta(spark, sf001))
    cols = ["record_id", "ts", "log", "level"]
    assert sorted(rows_of(got.select(cols))) == sorted(rows_of(want.select(cols)))


def test_ingest_stream_rejoins_across_batches(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    rest, second = split_table(sf001, "container_lines", src, key=None)
    pods = read_pod_meta(spark, sf001)
    dst, ck = str(tmp_path / "logs"), str(tmp_path / "ck")
    def lines():
        return table_stream(spark, src, "container_lines")

    LI.run_log_ingest(spark, lines(), pods, dst, ck, available_now=True).awaitTermination()
    pq.write_table(rest, second)
    q = LI.run_log_ingest(spark, lines(), pods, dst, ck, available_now=True)
    q.awaitTermination()
    LI.flush_open_runs(spark, q, pods, dst, ck)
    got = LI.read_ingested(spark, dst)
    want = log_pipeline(read_table(spark, sf001, "container_lines"), pods)
    assert got.count() == want.count()
    assert sorted(rows_of(got.select("record_id"))) == sorted(rows_of(want.select("record_id")))


def null_safe(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def alert_rows(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=s), a, n, ns, st) for s, a, n, ns, st in rows],
        "ts timestamp, alert_id string, alertname string, namespace string, status string",
    )


def digests(spark, tmp_path, rows):
    folder = str(tmp_path / "alerts")
    os.makedirs(folder)
    frame = alert_rows(spark, rows).toPandas()
    frame["ts"] = frame["ts"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    frame.to_parquet(os.path.join(folder, "alert_changes.parquet"))
    q = A.run_alert_digests(
        table_stream(spark, folder, "alert_changes"), str(tmp_path / "d"), str(tmp_path / "ck"),
        available_now=True, lateness=dt.timedelta(0),
    )
    q.awaitTermination()
    out = spark.read.parquet(str(tmp_path / "d")).collect()
    return sorted(
        (r.alertname, r.namespace, int((r.digest_ts - T0.replace(tzinfo=None)).total_seconds()),
         r.firing_count, r.resolved_count)
        for r in out
    )


def test_alert_digest_example(spark, tmp_path):
    rows = [
        (0, "a", "Disk", "ns", "firing"),
        (100, "b", "Disk", "ns", "firing"),
        (700, "a", "Disk", "ns", "resolved"),
        (700, "b", "Disk", "ns", "resolved"),
        (200, "a", "Disk", "ns", "firing"),
        # A later row of another group makes the table extend past 930 s.
        (2000, "z", "Other", None, "resolved"),
    ]
    assert digests(spark, tmp_path, rows) == [
        ("Disk", "ns", 30, 1, 0),
        ("Disk", "ns", 330, 2, 0),
        ("Disk", "ns", 930, 0, 2),
    ]


@pytest.mark.parametrize("end, expected", [(30.0005, 1), (30.0003, 1), (30.0002, 0)])
def test_checks_run_up_to_the_last_microsecond(spark, tmp_path, end, expected):
    rows = [(0.0003, "a", "Disk", "ns", "firing"), (end, "z", "Other", None, "resolved")]
    alert_rows(spark, rows).write.parquet(str(tmp_path / "alert_changes.parquet"))
    assert A.group_alerts_job(spark, str(tmp_path)).count() == expected


def test_alert_repeat_and_reopen(spark, tmp_path):
    day = 86400
    rows = [
        (0, "a", "Crash", None, "firing"),
        (day, "a", "Crash", None, "firing"),
        (day + 10, "a", "Crash", None, "resolved"),
        (day + 1000, "a", "Crash", None, "firing"),
        (day + 2000, "x", "Crash", None, "resolved"),
    ]
    got = [g[2:] for g in digests(spark, tmp_path, rows)]
    # Opened at 0; repeated after 12 h; the resolve at day + 10 s closes the
    # group at the check of day + 30 s; the firing at day + 1000 s reopens it.
    assert got == [(30, 1, 0), (30 + 43200, 1, 0), (day + 30, 0, 1), (day + 1030, 1, 0)]


def test_alert_digests_survive_restart(spark, sf001, tmp_path):
    once = sorted(rows_of(A.group_alerts_job(spark, sf001)), key=null_safe)
    src = str(tmp_path / "src")
    rest, second = split_table(sf001, "alert_changes", src)
    out, ck = str(tmp_path / "d"), str(tmp_path / "ck")

    def run():
        q = A.run_alert_digests(
            table_stream(spark, src, "alert_changes"), out, ck,
            available_now=True, lateness=dt.timedelta(0),
        )
        q.awaitTermination()

    run()
    pq.write_table(rest, second)
    run()
    twice = sorted(rows_of(spark.read.parquet(out)), key=null_safe)
    assert twice == once


def test_counter_rate_survives_restart(spark, sf001, tmp_path):
    once = sorted(rows_of(CR.stream_counter_rate_job(spark, sf001)))
    src = str(tmp_path / "src")
    rest, second = split_table(sf001, "metric_samples", src)
    out, ck = str(tmp_path / "r"), str(tmp_path / "ck")

    def run():
        samples = table_stream(spark, src, "metric_samples")
        CR.run_counter_rates(samples, out, ck, available_now=True).awaitTermination()

    run()
    pq.write_table(rest, second)
    run()
    twice = sorted(rows_of(CR.read_counter_rates(spark, out)))
    assert len(twice) == len(once)
    for a, b in zip(twice, once):
        assert a[:2] == b[:2]
        assert a[2] == b[2] if isinstance(b[2], str) else a[2] == pytest.approx(b[2], rel=1e-9)


def log_rows(times, namespace="spark"):
    import pyarrow as pa

    k8s = json.dumps({"namespace_name": namespace, "pod_name": "p", "container_name": "c"})
    return pa.table({
        "record_id": [f"{namespace}-{i}-{t}" for i, t in enumerate(times)],
        "ts": pa.array([T0 + dt.timedelta(minutes=t) for t in times], pa.timestamp("us", tz="UTC")),
        "stream": ["stdout"] * len(times),
        "log": ["x"] * len(times),
        "level": ["INFO"] * len(times),
        "kubernetes": [k8s] * len(times),
        "fields": [None] * len(times),
        "index_date": pa.array([T0.date()] * len(times), pa.date32()),
    })


def test_log_volume_counts_late_rows_within_allowance(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        LV.run_log_volume(table_stream(spark, src, "log_records"), out, ck, available_now=True).awaitTermination()

    table = os.path.join(src, "log_records.parquet")
    os.makedirs(table)
    pq.write_table(log_rows([0, 7, 21]), os.path.join(table, "1.parquet"))
    run()
    # Late by 8 minutes (kept) and by 18 minutes (past the 10-minute allowance).
    pq.write_table(log_rows([13, 3]), os.path.join(table, "2.parquet"))
    run()
    got = sorted((r.bucket_start.minute, r.doc_count) for r in LV.read_log_volume(spark, out).collect())
    assert got == [(0, 1), (5, 1), (10, 1), (20, 1)]


def test_ingest_stream_from_log_files(spark, sf001, tmp_path):
    from tidewater.sources.logs import read_container_logs

    # Write the table's lines back out as container log files, one per path.
    folder = tmp_path / "containers"
    folder.mkdir()
    by_path = {}
    for r in read_table(spark, sf001, "container_lines").collect():
        if "\n" not in r.line and "\r" not in r.line:
            by_path.setdefault(r.path.rsplit("/", 1)[-1], []).append(r.line)
    for name, lines in by_path.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    pods = read_pod_meta(spark, sf001)
    dst, ck = str(tmp_path / "logs"), str(tmp_path / "ck")
    stream = read_container_logs(spark, str(folder), streaming=True)
    q = LI.run_log_ingest(spark, stream, pods, dst, ck, available_now=True)
    q.awaitTermination()
    LI.flush_open_runs(spark, q, pods, dst, ck)
    got = LI.read_ingested(spark, dst)
    want = log_pipeline(read_container_logs(spark, str(folder)), pods)
    cols = ["ts", "stream", "log", "level"]
    assert got.count() == want.count() > 0
    assert sorted(rows_of(got.select(cols)), key=null_safe) == sorted(rows_of(want.select(cols)), key=null_safe)


def simulate_digests(rows, wait=30_000_000, interval=300_000_000, repeat=43_200_000_000):
    """Whole-table digests per group from per-alert timelines: the state of
    an alert at ``t`` is the status of its latest change at or before ``t``."""
    end = max(r[0] for r in rows)
    groups = defaultdict(list)
    for ts, alert, name, ns, status in rows:
        groups[(name, ns)].append((ts, alert, status))
    out = []
    for (name, ns), changes in groups.items():
        changes.sort()
        timeline = defaultdict(list)
        for ts, alert, status in changes:
            timeline[alert].append((ts, status))

        def state(alert, t):
            i = bisect.bisect_right([c[0] for c in timeline[alert]], t) - 1
            return timeline[alert][i][1] if i >= 0 else None

        def transitions(lo, hi):
            """Alerts that fired / resolved in (lo, hi]: a change whose status
            differs from the alert's state just before it."""
            fired, resolved = set(), set()
            for alert, tl in timeline.items():
                for i, (ts, status) in enumerate(tl):
                    if lo < ts <= hi:
                        before = tl[i - 1][1] if i else None
                        if status == "firing" and before != "firing":
                            fired.add(alert)
                        if status == "resolved" and before == "firing":
                            resolved.add(alert)
            return fired, resolved

        last_digest, closed_at = None, -1
        while True:
            opening = [
                ts for ts, alert, status in changes
                if ts > closed_at and status == "firing" and state_before(timeline[alert], ts) != "firing"
            ]
            if not opening:
                break
            check = opening[0] + wait
            since = last_digest if last_digest is not None else closed_at
            while check <= end:
                fired, resolved = transitions(since, check)
                firing = [a for a in timeline if state(a, check) == "firing"]
                due = last_digest is not None and check - last_digest >= repeat
                if fired or resolved or due:
                    done = [a for a in resolved if state(a, check) == "resolved"]
                    out.append((name, ns, check, len(firing), len(done)))
                    last_digest, since = check, check
                if not firing:
                    break
                check += interval
            if check > end:
                break
            closed_at = check
    return out


def state_before(tl, ts):
    earlier = [s for t, s in tl if t < ts]
    return earlier[-1] if earlier else None


def test_alert_digests_match_simulation(spark, sf001, odd):
    for folder in (sf001, odd):
        raw = read_table(spark, folder, "alert_changes").collect()
        rows = [(us_of(r.ts), r.alert_id, r.alertname, r.namespace, r.status) for r in raw]
        want = sorted(simulate_digests(rows), key=null_safe)
        got = sorted(
            ((r.alertname, r.namespace, us_of(r.digest_ts), r.firing_count, r.resolved_count)
             for r in A.group_alerts_job(spark, folder).collect()),
            key=null_safe,
        )
        assert got == want


def us_of(ts):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (ts.replace(tzinfo=dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1)
