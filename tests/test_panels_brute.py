"""Every metric panel against a plain-Python evaluation of the same rules."""

import bisect
import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidewater.plans import panels as P

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
MIN5 = 300_000_000
DAY = 86_400_000_000
STEPS = [P.RANGE.start_us + k * P.RANGE.step_us for k in range(P.RANGE.n_steps)]
AT = [int((P.AT - EPOCH).total_seconds() * 1_000_000)]


def canon(labels):
    return "{" + ",".join(f'{k}="{v}"' for k, v in sorted(labels.items()) if v) + "}"


class Store:
    """Samples per series, sorted by time, read straight from Parquet."""

    def __init__(self, folder):
        t = pq.read_table(os.path.join(folder, "metric_samples.parquet")).to_pydict()
        pts = defaultdict(set)
        self.labels = {}
        for m, lab, ts, v in zip(t["metric"], t["labels"], t["ts"], t["value"]):
            d = json.loads(lab)
            key = (m, canon(d))
            self.labels[key] = d
            pts[key].add((int((ts - EPOCH).total_seconds() * 1_000_000) if ts.tzinfo else int((ts.replace(tzinfo=UTC) - EPOCH).total_seconds() * 1_000_000), v))
        self.pts = {k: sorted(v, key=lambda p: p[0]) for k, v in pts.items()}

    def series(self, metric, pred=lambda labels: True):
        return [k for k in self.pts if k[0] == metric and pred(self.labels[k])]

    def instant(self, key, t):
        pts = self.pts[key]
        i = bisect.bisect_right([p[0] for p in pts], t) - 1
        if i < 0 or pts[i][0] <= t - MIN5 or pts[i][1] is None:
            return None
        return pts[i][1]

    def increase(self, key, t, w):
        win = [(ts, v) for ts, v in self.pts[key] if t - w < ts <= t and v is not None]
        n = len(win)
        if n < 2:
            return None
        first, last = win[0][1], win[-1][1]
        delta = last - first + sum(p[1] for p, c in zip(win, win[1:]) if c[1] < p[1])
        span = (win[-1][0] - win[0][0]) / 1e6
        gap = span / (n - 1)
        head = (win[0][0] - (t - w)) / 1e6
        tail = (t - win[-1][0]) / 1e6
        head = gap / 2 if head >= 1.1 * gap else head
        tail = gap / 2 if tail >= 1.1 * gap else tail
        if delta > 0 and first >= 0:
            head = min(head, span * first / delta)
        return delta * (span + head + tail) / span

    def rate(self, key, t, w):
        inc = self.increase(key, t, w)
        return None if inc is None else inc / (w / 1e6)


def lab(store, key, name):
    return store.labels[key].get(name) or ""


def us(ts):
    return int((ts.replace(tzinfo=UTC) - EPOCH).total_seconds() * 1_000_000)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df, keys, expected):
    got = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(us(d[c]) if c == "eval_ts" else d[c] for c in keys)
        assert k not in got, k
        got[k] = tuple(v for c, v in d.items() if c not in keys)
    assert set(got) == set(expected), (sorted(set(got) ^ set(expected), key=str)[:5])
    for k, v in expected.items():
        assert all(close(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


def band(v, steps, base="green"):
    out = base
    for bound, name in steps:
        if v >= bound:
            out = name
    return out


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def store(tables):
    return Store(tables)


def count_at(store, metric, pred, steps, active_only=False):
    out = {}
    for t in steps:
        n = 0
        for key in store.series(metric, pred):
            v = store.instant(key, t)
            if v is not None and (not active_only or v == 1):
                n += 1
        out[t] = n
    return out


# Instants with node, pod and phase series present in the sf0.1 tables, plus the default.
INSTANTS = [P.RANGE.start_us + h * 3_600_000_000 for h in (6, 12, 14, 16, 18)]


def at_of(t):
    return EPOCH + dt.timedelta(microseconds=t)


def check_count_or_zero(spark, tables, store, panel, metric, pred, active_only=False, bands=None):
    samples = P._samples_for(spark, tables, [panel])
    counts = count_at(store, metric, pred, INSTANTS, active_only)
    for t, n in counts.items():
        row = (float(n),) + ((bands(float(n)),) if bands else ())
        kwargs = {"active_only": True} if active_only else {}
        compare(panel(samples, at_of(t), **kwargs), ["eval_ts"], {(t,): row})


def red(v):
    return "red" if v >= 1 else "green"


def cap(c):
    return lambda labels: labels.get("label_karpenter_sh_capacity_type") == c


def phase(ph, ns=None):
    return lambda labels: labels.get("phase") in ph and (ns is None or labels.get("namespace") == ns)


def test_instant_counts(spark, tables, store):
    check_count_or_zero(spark, tables, store, P.spot_nodes, "kube_node_labels", cap("spot"))
    check_count_or_zero(spark, tables, store, P.on_demand_nodes, "kube_node_labels", cap("on-demand"))
    check_count_or_zero(spark, tables, store, P.unhealthy_pods, "kube_pod_status_phase", phase(("Pending", "Failed")), bands=red)
    check_count_or_zero(spark, tables, store, P.unhealthy_pods, "kube_pod_status_phase", phase(("Pending", "Failed")), True, red)
    check_count_or_zero(spark, tables, store, P.spark_pods_succeeded, "kube_pod_status_phase", phase(("Succeeded",), "spark"))
    check_count_or_zero(spark, tables, store, P.spark_pods_failed, "kube_pod_status_phase", phase(("Failed",), "spark"), bands=red)
    check_count_or_zero(
        spark, tables, store, P.executor_nodes, "kube_node_labels",
        lambda labels: labels.get("label_role") == "spark-executor",
    )
    check_count_or_zero(
        spark, tables, store, P.active_spark_pods, "kube_pod_info",
        lambda labels: labels.get("namespace") == "spark"
        and labels.get("created_by_kind") == "SparkApplication",
    )
    samples = P._samples_for(spark, tables, [P.total_nodes])
    for t, n in count_at(store, "kube_node_info", lambda labels: True, INSTANTS).items():
        compare(P.total_nodes(samples, at_of(t)), ["eval_ts"], {(t,): (float(n),)} if n else {})


def sums(store, metric, pred, steps, value_fn, by):
    """Sum of ``value_fn(key, t)`` per (t, by(key)) over matching series."""
    out = defaultdict(float)
    seen = set()
    for key in store.series(metric, pred):
        for t in steps:
            v = value_fn(key, t)
            if v is not None:
                g = (t,) + by(key)
                out[g] += v
                seen.add(g)
    return {g: out[g] for g in seen}


def not_idle(labels):
    return labels.get("mode", "") != "idle"


def test_node_cpu_usage(spark, tables, store):
    s = sums(store, "node_cpu_seconds_total", not_idle, STEPS,
             lambda k, t: store.rate(k, t, MIN5), lambda k: (lab(store, k, "instance"),))
    per = defaultdict(list)
    for (t, inst), v in s.items():
        per[inst].append(v)
    expected = {(t, i): (v, sum(per[i]) / len(per[i]), max(per[i])) for (t, i), v in s.items()}
    compare(P.node_cpu_usage_job(spark, tables), ["eval_ts", "instance"], expected)


def test_cluster_cpu_and_memory(spark, tables, store):
    busy = sums(store, "node_cpu_seconds_total", not_idle, AT, lambda k, t: store.rate(k, t, MIN5), lambda k: ())
    cores = sums(store, "machine_cpu_cores", lambda labels: True, AT, store.instant, lambda k: ())
    expected = {}
    if busy and cores:
        v = 100 * busy[(AT[0],)] / cores[(AT[0],)]
        expected[(AT[0],)] = (v, band(v, [(70, "yellow"), (90, "red")]))
    compare(P.cluster_cpu_pct_job(spark, tables), ["eval_ts"], expected)
    avail = sums(store, "node_memory_MemAvailable_bytes", lambda labels: True, AT, store.instant, lambda k: ())
    total = sums(store, "node_memory_MemTotal_bytes", lambda labels: True, AT, store.instant, lambda k: ())
    expected = {}
    if avail and total:
        v = 100 * (1 - avail[(AT[0],)] / total[(AT[0],)])
        expected[(AT[0],)] = (v, band(v, [(70, "yellow"), (90, "red")]))
    compare(P.cluster_memory_pct_job(spark, tables), ["eval_ts"], expected)


def test_disk_and_network(spark, tables, store):
    for job, kinds, pred in [
        (P.node_disk_iops_job, {"node_disk_reads_completed_total": "read",
                                "node_disk_writes_completed_total": "write"}, lambda labels: True),
        (P.node_network_rate_job, {"node_network_receive_bytes_total": "receive",
                                   "node_network_transmit_bytes_total": "transmit"},
         lambda labels: not re.fullmatch(r"lo|docker.*|veth.*", labels.get("device", ""))),
    ]:
        expected = {}
        for metric, direction in kinds.items():
            s = sums(store, metric, pred, STEPS, lambda k, t: store.rate(k, t, MIN5),
                     lambda k: (lab(store, k, "instance"),))
            expected.update({(t, direction, i): (v,) for (t, i), v in s.items()})
        compare(job(spark, tables), ["eval_ts", "direction", "instance"], expected)


def test_pod_restarts(spark, tables, store):
    s = sums(store, "kube_pod_container_status_restarts_total", lambda labels: True, STEPS,
             lambda k, t: store.increase(k, t, MIN5), lambda k: (lab(store, k, "namespace"),))
    expected = {k: (v, band(v, [(1, "yellow"), (5, "red")])) for k, v in s.items()}
    compare(P.pod_restarts_job(spark, tables), ["eval_ts", "namespace"], expected)


def per_series(store, metric, steps, value_fn):
    out = {}
    for key in store.series(metric):
        for t in steps:
            v = value_fn(key, t)
            if v is not None:
                out[(t, key[1])] = v
    return out


def with_zero(values, steps):
    out = dict(values)
    for t in steps:
        out.setdefault((t, "{}"), 0.0)
    return out


def test_runs_and_heartbeat(spark, tables, store):
    for job, metric, banded in [
        (P.runs_succeeded_job, "airflow_dag_run_duration_success_count", None),
        (P.runs_failed_job, "airflow_dag_run_duration_failed_count", red),
    ]:
        vals = with_zero(per_series(store, metric, AT, lambda k, t: store.increase(k, t, DAY)), AT)
        expected = {k: (v,) + ((banded(v),) if banded else ()) for k, v in vals.items()}
        compare(job(spark, tables), ["eval_ts", "series"], expected)
    vals = with_zero(per_series(store, "airflow_scheduler_heartbeat", AT, store.instant), AT)
    expected = {k: (v, "green" if v >= 1 else "red") for k, v in vals.items()}
    compare(P.scheduler_heartbeat_job(spark, tables), ["eval_ts", "series"], expected)


def test_log_shipper_rates(spark, tables, store):
    total = sums(store, "fluentbit_input_records_total", lambda labels: True, AT,
                 lambda k, t: store.rate(k, t, MIN5), lambda k: ())
    compare(P.log_ingest_rate_job(spark, tables), ["eval_ts"], {(AT[0],): (total.get((AT[0],), 0.0),)})
    rates = per_series(store, "fluentbit_input_records_total", STEPS, lambda k, t: store.rate(k, t, MIN5))
    names = {key[1]: lab(store, key, "node_name") for key in store.series("fluentbit_input_records_total")}
    expected = {k: (names.get(k[1], ""), v) for k, v in with_zero(rates, STEPS).items()}
    compare(P.log_ingest_rate_by_series_job(spark, tables), ["eval_ts", "series"], expected)
    expected = {}
    for metric, kind in [("fluentbit_output_dropped_records_total", "dropped"),
                         ("fluentbit_output_retried_records_total", "retried")]:
        s = sums(store, metric, lambda labels: True, STEPS, lambda k, t: store.rate(k, t, MIN5), lambda k: ())
        expected.update({(t, kind): (s.get((t,), 0.0),) for t in STEPS})
    compare(P.log_drop_and_retry_rate_job(spark, tables), ["eval_ts", "kind"], expected)


def quantile(buckets, q):
    buckets = sorted(buckets)
    if len(buckets) < 2 or buckets[-1][0] != math.inf:
        return math.nan
    mono, top = [], -math.inf
    for le, c in buckets:
        top = max(top, c)
        mono.append((le, top))
    total = mono[-1][1]
    if total == 0:
        return math.nan
    rank = q * total
    i = next(i for i, (le, c) in enumerate(mono) if c >= rank)
    if i == len(mono) - 1:
        return mono[-2][0]
    if i == 0 and mono[0][0] <= 0:
        return mono[0][0]
    lo, below = (mono[i - 1] if i > 0 else (0.0, 0.0))
    return lo + (mono[i][0] - lo) * ((rank - below) / (mono[i][1] - below))


def test_task_duration_quantiles(spark, tables, store):
    per_le = sums(store, "airflow_task_duration_bucket", lambda labels: True, STEPS,
                  lambda k, t: store.rate(k, t, MIN5), lambda k: (float(lab(store, k, "le")),))
    by_step = defaultdict(list)
    for (t, le), v in per_le.items():
        by_step[t].append((le, v))
    expected = {}
    for t in STEPS:
        for q in (0.5, 0.95):
            expected[(t, q)] = (quantile(by_step[t], q) if t in by_step else 0.0,)
    compare(P.task_duration_quantiles_job(spark, tables), ["eval_ts", "quantile"], expected)


def test_matched_series_panels(spark, tables, store):
    total = per_series(store, "node_memory_MemTotal_bytes", STEPS, store.instant)
    avail = per_series(store, "node_memory_MemAvailable_bytes", STEPS, store.instant)
    used = {k: total[k] - avail[k] for k in total if k in avail}
    per = defaultdict(list)
    for (t, s), v in used.items():
        per[s].append(v)
    expected = {k: (v, sum(per[k[1]]) / len(per[k[1]]), max(per[k[1]])) for k, v in used.items()}
    compare(P.node_memory_used_job(spark, tables), ["eval_ts", "series"], expected)
    usedb = per_series(store, "kubelet_volume_stats_used_bytes", STEPS, store.instant)
    capb = per_series(store, "kubelet_volume_stats_capacity_bytes", STEPS, store.instant)
    labels = {k[1]: store.labels[k] for k in store.series("kubelet_volume_stats_used_bytes")}
    expected = {}
    for k, u in usedb.items():
        if k in capb:
            c = capb[k]
            v = 100 * u / c if c else (math.inf if u > 0 else -math.inf if u < 0 else math.nan)
            name = f"{labels[k[1]].get('namespace', '')}/{labels[k[1]].get('persistentvolumeclaim', '')}"
            expected[k] = (name, v, band(v, [(70, "yellow"), (85, "red")]))
    compare(P.volume_usage_pct_job(spark, tables), ["eval_ts", "series"], expected)


def test_gauges_and_role_counts(spark, tables, store):
    expected = {}
    for metric in ("airflow_executor_running_tasks", "airflow_executor_queued_tasks"):
        vals = with_zero(per_series(store, metric, STEPS, store.instant), STEPS)
        expected.update({(t, metric, s): (v,) for (t, s), v in vals.items()})
    compare(P.running_and_queued_tasks_job(spark, tables), ["eval_ts", "metric", "series"], expected)
    roles = sums(store, "kube_node_labels", lambda labels: True, STEPS,
                 lambda k, t: None if store.instant(k, t) is None else 1.0,
                 lambda k: (lab(store, k, "label_role"),))
    compare(P.nodes_by_role_job(spark, tables), ["eval_ts", "label_role"], {k: (v,) for k, v in roles.items()})
    per = defaultdict(list)
    for (t, role), v in sorted(roles.items()):
        per[role].append(v)
    expected = {(t, r): (v, sum(per[r]) / len(per[r]), max(per[r]), per[r][-1]) for (t, r), v in roles.items()}
    compare(P.autoscaling_by_role_job(spark, tables), ["eval_ts", "label_role"], expected)
    execs = count_at(store, "kube_node_labels", lambda labels: labels.get("label_role") == "spark-executor", STEPS)
    compare(P.executor_nodes_over_time_job(spark, tables), ["eval_ts"], {(t,): (float(n),) for t, n in execs.items()})
    expected = {}
    for ph in ("Running", "Pending"):
        c = count_at(store, "kube_pod_status_phase", phase((ph,), "spark"), STEPS)
        expected.update({(t, ph): (float(n),) for t, n in c.items()})
    compare(P.spark_pods_over_time_job(spark, tables), ["eval_ts", "phase"], expected)
    pods = sums(store, "kube_pod_status_phase", lambda labels: labels.get("phase") == "Running", STEPS,
                lambda k, t: None if store.instant(k, t) is None else 1.0,
                lambda k: (lab(store, k, "namespace"),))
    compare(P.running_pods_by_namespace_job(spark, tables), ["eval_ts", "namespace"], {k: (v,) for k, v in pods.items()})
