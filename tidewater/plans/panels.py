"""Metric dashboard panels evaluated as Spark jobs.

Each panel takes a samples DataFrame (``metric, labels, ts, value``) and a
grid or an instant, and returns the panel's rows.  Instant panels evaluate one
step (default 2026-03-08T18:00:00Z); range panels evaluate every step of a
grid (default one day from 2026-03-08T00:00:00Z in 5-minute steps).  "Or 0"
panels add an unlabelled zero row where a step has none.
"""

from __future__ import annotations

import datetime as dt
import inspect

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.maps import label_or_empty
from tidewater.functions.timefn import utc
from tidewater.operators import vectors as V
from tidewater.operators.vectors import Grid
from tidewater.session import use_utc
from tidewater.sources.tables import read_metric_samples, read_metric_samples_of, stored_once

AT = utc("2026-03-08T18:00:00Z")
RANGE = Grid(utc("2026-03-08T00:00:00Z"), utc("2026-03-09T00:00:00Z"), dt.timedelta(minutes=5))
WINDOW = dt.timedelta(minutes=5)
DAY = dt.timedelta(hours=24)
NON_IDLE = ("mode", "!=", "idle")
VIRTUAL_DEVICES = ("device", "!~", "lo|docker.*|veth.*")


def _label(name: str) -> Column:
    return label_or_empty(F.col("labels"), name)


def _count_or_zero(samples: DataFrame, grid: Grid, metric: str, matchers, active_only=False):
    vec = V.instant_vector(V.select_series(samples, metric, matchers), grid)
    if active_only:
        vec = vec.where(F.col("value") == 1)
    return V.or_default(V.count_by(vec), grid).select("eval_ts", "value")


def _band(value: Column, steps) -> Column:
    return V.threshold_band(value, steps)


RED_FROM_1 = [(1, "red")]


# Platform overview -----------------------------------------------------------


def total_nodes(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    """Node info series present now; no row when there are none."""
    g = Grid.instant(at)
    vec = V.instant_vector(V.select_series(samples, "kube_node_info"), g)
    return V.count_by(vec).select("eval_ts", "value")


def spot_nodes(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    return _count_or_zero(
        samples, Grid.instant(at), "kube_node_labels",
        [("label_karpenter_sh_capacity_type", "=", "spot")],
    )


def on_demand_nodes(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    return _count_or_zero(
        samples, Grid.instant(at), "kube_node_labels",
        [("label_karpenter_sh_capacity_type", "=", "on-demand")],
    )


def unhealthy_pods(samples: DataFrame, at: dt.datetime = AT, active_only: bool = False) -> DataFrame:
    """Pending or Failed phase series now.  Every pod has a 0/1 series per
    phase, so as written this counts pods twice; ``active_only`` counts only
    series whose value is 1."""
    out = _count_or_zero(
        samples, Grid.instant(at), "kube_pod_status_phase",
        [("phase", "=~", "Pending|Failed")], active_only,
    )
    return out.withColumn("band", _band(F.col("value"), RED_FROM_1))


def cluster_cpu_pct(samples: DataFrame, at: dt.datetime = AT, window: dt.timedelta = WINDOW) -> DataFrame:
    g = Grid.instant(at)
    busy = V.sum_by(V.counter_rate(V.select_series(samples, "node_cpu_seconds_total", [NON_IDLE]), g, window))
    cores = V.sum_by(V.instant_vector(V.select_series(samples, "machine_cpu_cores"), g))
    pct = V.scalar_arithmetic(V.vector_arithmetic(busy, "/", cores), "*", 100)
    return pct.select(
        "eval_ts", "value", _band(F.col("value"), [(70, "yellow"), (90, "red")]).alias("band")
    )


def cluster_memory_pct(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    g = Grid.instant(at)
    avail = V.sum_by(V.instant_vector(V.select_series(samples, "node_memory_MemAvailable_bytes"), g))
    total = V.sum_by(V.instant_vector(V.select_series(samples, "node_memory_MemTotal_bytes"), g))
    ratio = V.vector_arithmetic(avail, "/", total)
    pct = V.scalar_arithmetic(V.scalar_arithmetic(ratio, "-", 1, scalar_left=True), "*", 100)
    return pct.select(
        "eval_ts", "value", _band(F.col("value"), [(70, "yellow"), (90, "red")]).alias("band")
    )


def nodes_by_role(samples: DataFrame, grid: Grid = RANGE) -> DataFrame:
    vec = V.instant_vector(V.select_series(samples, "kube_node_labels"), grid)
    return V.count_by(vec, ["label_role"]).select("eval_ts", "label_role", "value")


def running_pods_by_namespace(
    samples: DataFrame, grid: Grid = RANGE, namespaces=None, active_only: bool = False
) -> DataFrame:
    sel = V.select_series(
        samples, "kube_pod_status_phase", [("phase", "=", "Running"), ("namespace", "=", namespaces)]
    )
    vec = V.instant_vector(sel, grid)
    if active_only:
        vec = vec.where(F.col("value") == 1)
    return V.count_by(vec, ["namespace"]).select("eval_ts", "namespace", "value")


# Infrastructure ----------------------------------------------------------------


def node_cpu_usage(
    samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW, nodes=None
) -> DataFrame:
    sel = V.select_series(samples, "node_cpu_seconds_total", [NON_IDLE, ("instance", "=", nodes)])
    per_node = V.sum_by(V.counter_rate(sel, grid, window), ["instance"])
    return V.reduce_series(per_node.select("eval_ts", "instance", "value"), ["instance"]).select(
        "eval_ts", "instance", "value", "mean_value", "max_value"
    )


def node_memory_used(samples: DataFrame, grid: Grid = RANGE, nodes=None) -> DataFrame:
    node = [("instance", "=", nodes)]
    total = V.instant_vector(V.select_series(samples, "node_memory_MemTotal_bytes", node), grid)
    avail = V.instant_vector(V.select_series(samples, "node_memory_MemAvailable_bytes", node), grid)
    used = V.vector_arithmetic(total, "-", avail).select("eval_ts", "series", "value")
    return V.reduce_series(used, ["series"]).select(
        "eval_ts", "series", "value", "mean_value", "max_value"
    )


def _rates_by_instance(
    samples: DataFrame, grid: Grid, window: dt.timedelta, kinds: dict[str, str], name: str, matchers
) -> DataFrame:
    """Rates of several counters at once, summed per (step, kind, instance)."""
    sel = V.select_series(samples, list(kinds), matchers)
    rates = V.counter_rate(sel, grid, window)
    kind = F.element_at(F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv]), F.col("metric"))
    return (
        rates.groupBy("eval_ts", kind.alias(name), _label("instance").alias("instance"))
        .agg(F.sum("value").alias("value"))
    )


def node_disk_iops(samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW, nodes=None):
    kinds = {
        "node_disk_reads_completed_total": "read",
        "node_disk_writes_completed_total": "write",
    }
    return _rates_by_instance(samples, grid, window, kinds, "direction", [("instance", "=", nodes)])


def node_network_rate(samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW, nodes=None):
    kinds = {
        "node_network_receive_bytes_total": "receive",
        "node_network_transmit_bytes_total": "transmit",
    }
    return _rates_by_instance(
        samples, grid, window, kinds, "direction", [VIRTUAL_DEVICES, ("instance", "=", nodes)]
    )


def volume_usage_pct(samples: DataFrame, grid: Grid = RANGE) -> DataFrame:
    used = V.instant_vector(V.select_series(samples, "kubelet_volume_stats_used_bytes"), grid)
    cap = V.instant_vector(V.select_series(samples, "kubelet_volume_stats_capacity_bytes"), grid)
    pct = V.scalar_arithmetic(V.vector_arithmetic(used, "/", cap), "*", 100)
    named = V.with_series_name(pct, "{namespace}/{persistentvolumeclaim}")
    return named.select(
        "eval_ts",
        "series",
        "name",
        "value",
        _band(F.col("value"), [(70, "yellow"), (85, "red")]).alias("band"),
    )


def pod_restarts(samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW, namespaces=None):
    sel = V.select_series(
        samples, "kube_pod_container_status_restarts_total", [("namespace", "=", namespaces)]
    )
    inc = V.sum_by(V.counter_increase(sel, grid, window), ["namespace"])
    return inc.select(
        "eval_ts", "namespace", "value", _band(F.col("value"), [(1, "yellow"), (5, "red")]).alias("band")
    )


# Data pipeline -------------------------------------------------------------------


def scheduler_heartbeat(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    g = Grid.instant(at)
    vec = V.or_default(V.instant_vector(V.select_series(samples, "airflow_scheduler_heartbeat"), g), g)
    return vec.select(
        "eval_ts", "series", "value", V.threshold_band(F.col("value"), [(1, "green")], "red").alias("band")
    )


def _runs(samples: DataFrame, metric: str, at: dt.datetime) -> DataFrame:
    g = Grid.instant(at)
    inc = V.counter_increase(V.select_series(samples, metric), g, DAY)
    return V.or_default(inc, g).select("eval_ts", "series", "value")


def runs_succeeded(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    return _runs(samples, "airflow_dag_run_duration_success_count", at)


def runs_failed(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    return _runs(samples, "airflow_dag_run_duration_failed_count", at).withColumn(
        "band", _band(F.col("value"), RED_FROM_1)
    )


def log_ingest_rate(samples: DataFrame, at: dt.datetime = AT, window: dt.timedelta = WINDOW) -> DataFrame:
    g = Grid.instant(at)
    total = V.sum_by(V.counter_rate(V.select_series(samples, "fluentbit_input_records_total"), g, window))
    return V.or_default(total, g).select("eval_ts", "value")


def task_duration_quantiles(
    samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW, quantiles=(0.5, 0.95)
) -> DataFrame:
    rates = V.counter_rate(V.select_series(samples, "airflow_task_duration_bucket"), grid, window)
    found = V.histogram_quantile(rates, list(quantiles))
    q = F.explode(F.array(*[F.lit(float(x)) for x in quantiles])).alias("quantile")
    zero = grid.frame(samples.sparkSession).select("eval_ts", q, F.lit(0.0).alias("value"))
    return V.fill_missing(found, zero, ["eval_ts", "quantile"])


def log_ingest_rate_by_series(samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW):
    rates = V.counter_rate(V.select_series(samples, "fluentbit_input_records_total"), grid, window)
    named = V.with_series_name(V.or_default(rates, grid), "{node_name}")
    return named.select("eval_ts", "series", "name", "value")


def _always(
    vec: DataFrame, grid: Grid, name: str, kinds: list[str]
) -> DataFrame:
    """One row per (step, kind): the vector's value, or 0."""
    k = F.explode(F.array(*[F.lit(x) for x in kinds])).alias(name)
    wanted = grid.frame(vec.sparkSession).select("eval_ts", k)
    return wanted.join(vec, ["eval_ts", name], "left").select(
        "eval_ts", name, F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def log_drop_and_retry_rate(samples: DataFrame, grid: Grid = RANGE, window: dt.timedelta = WINDOW):
    kinds = {
        "fluentbit_output_dropped_records_total": "dropped",
        "fluentbit_output_retried_records_total": "retried",
    }
    sel = V.select_series(samples, list(kinds))
    rates = V.counter_rate(sel, grid, window)
    kind = F.element_at(F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv]), F.col("metric"))
    sums = rates.groupBy("eval_ts", kind.alias("kind")).agg(F.sum("value").alias("value"))
    return _always(sums, grid, "kind", list(kinds.values()))


def running_and_queued_tasks(samples: DataFrame, grid: Grid = RANGE) -> DataFrame:
    parts = []
    for metric in ("airflow_executor_running_tasks", "airflow_executor_queued_tasks"):
        vec = V.instant_vector(V.select_series(samples, metric), grid)
        parts.append(
            V.or_default(vec, grid).select("eval_ts", F.lit(metric).alias("metric"), "series", "value")
        )
    return parts[0].unionByName(parts[1])


# Spark and autoscaling -------------------------------------------------------------


def active_spark_pods(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    """Pods in ``spark`` created by a Spark application (any pod, not only drivers)."""
    return _count_or_zero(
        samples, Grid.instant(at), "kube_pod_info",
        [("namespace", "=", "spark"), ("created_by_kind", "=", "SparkApplication")],
    )


def executor_nodes(samples: DataFrame, at: dt.datetime = AT) -> DataFrame:
    return _count_or_zero(
        samples, Grid.instant(at), "kube_node_labels", [("label_role", "=", "spark-executor")]
    )


def spark_pods_succeeded(samples: DataFrame, at: dt.datetime = AT, active_only: bool = False):
    return _count_or_zero(
        samples, Grid.instant(at), "kube_pod_status_phase",
        [("namespace", "=", "spark"), ("phase", "=", "Succeeded")], active_only,
    )


def spark_pods_failed(samples: DataFrame, at: dt.datetime = AT, active_only: bool = False):
    out = _count_or_zero(
        samples, Grid.instant(at), "kube_pod_status_phase",
        [("namespace", "=", "spark"), ("phase", "=", "Failed")], active_only,
    )
    return out.withColumn("band", _band(F.col("value"), RED_FROM_1))


def autoscaling_by_role(samples: DataFrame, grid: Grid = RANGE) -> DataFrame:
    counts = nodes_by_role(samples, grid)
    return V.reduce_series(counts, ["label_role"]).select(
        "eval_ts", "label_role", "value", "mean_value", "max_value", "last_value"
    )


def spark_pods_over_time(samples: DataFrame, grid: Grid = RANGE, active_only: bool = False):
    sel = V.select_series(
        samples, "kube_pod_status_phase",
        [("namespace", "=", "spark"), ("phase", "=", ["Running", "Pending"])],
    )
    vec = V.instant_vector(sel, grid)
    if active_only:
        vec = vec.where(F.col("value") == 1)
    counts = V.count_by(vec, ["phase"]).select("eval_ts", "phase", "value")
    return _always(counts, grid, "phase", ["Running", "Pending"])


def executor_nodes_over_time(samples: DataFrame, grid: Grid = RANGE) -> DataFrame:
    return _count_or_zero(samples, grid, "kube_node_labels", [("label_role", "=", "spark-executor")])


# Dashboards ----------------------------------------------------------------------

INSTANT = {
    total_nodes, spot_nodes, on_demand_nodes, unhealthy_pods, cluster_cpu_pct,
    cluster_memory_pct, scheduler_heartbeat, runs_succeeded, runs_failed, log_ingest_rate,
    active_spark_pods, executor_nodes, spark_pods_succeeded, spark_pods_failed,
}

DASHBOARDS = {
    "platform_overview": [
        total_nodes, spot_nodes, on_demand_nodes, unhealthy_pods, cluster_cpu_pct,
        cluster_memory_pct, nodes_by_role, running_pods_by_namespace,
    ],
    "infrastructure": [
        node_cpu_usage, node_memory_used, node_disk_iops, node_network_rate,
        volume_usage_pct, pod_restarts,
    ],
    "data_pipeline": [
        scheduler_heartbeat, runs_succeeded, runs_failed, log_ingest_rate,
        task_duration_quantiles, log_ingest_rate_by_series, log_drop_and_retry_rate,
        running_and_queued_tasks,
    ],
    "spark_autoscaling": [
        active_spark_pods, executor_nodes, spark_pods_succeeded, spark_pods_failed,
        autoscaling_by_role, spark_pods_over_time, executor_nodes_over_time,
    ],
}

#: How far back each dashboard looks.
LOOK_BACKS = {
    "platform_overview": dt.timedelta(hours=24),
    "infrastructure": dt.timedelta(hours=3),
    "data_pipeline": dt.timedelta(hours=24),
    "spark_autoscaling": dt.timedelta(days=7),
}

_KEY_COLUMNS = ("series", "label_role", "namespace", "instance", "direction", "kind", "phase", "metric", "quantile")


def dashboard_range(dashboard: str, now: dt.datetime = RANGE.end, step: dt.timedelta = RANGE.step) -> Grid:
    """The dashboard's own range up to ``now``."""
    return Grid(now - LOOK_BACKS[dashboard], now, step)


def metric_dashboard_refresh(samples: DataFrame, dashboard: str, grid: Grid | None = None, **chosen: list[str] | None) -> DataFrame:
    """Every panel of one dashboard in one result: ``dashboard, panel,
    eval_ts, key, value``.  Range panels run over ``grid`` (by default the
    dashboard's own range); instant panels at its end, as a refresh shows the
    latest value.  ``nodes`` and ``namespaces`` can be chosen; a choice applies
    to the panels that have it."""
    grid, parts = grid or dashboard_range(dashboard), []
    if unknown := set(chosen) - {"nodes", "namespaces"}:
        raise ValueError(f"dashboards have no choice of {', '.join(sorted(unknown))}")
    for panel in DASHBOARDS[dashboard]:
        choice = {name: values for name, values in chosen.items() if name in inspect.signature(panel).parameters}
        df = panel(samples, grid.end if panel in INSTANT else grid, **choice)
        keys = [c for c in _KEY_COLUMNS if c in df.columns]
        key = F.to_json(F.struct(*keys)) if keys else F.lit("{}")
        parts.append(
            df.select(
                F.lit(dashboard).alias("dashboard"),
                F.lit(panel.__name__).alias("panel"),
                "eval_ts",
                key.alias("key"),
                F.col("value").cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over a table folder ----------------------------------------------------------------

PANEL_METRICS = {
    total_nodes: ["kube_node_info"],
    spot_nodes: ["kube_node_labels"],
    on_demand_nodes: ["kube_node_labels"],
    unhealthy_pods: ["kube_pod_status_phase"],
    cluster_cpu_pct: ["node_cpu_seconds_total", "machine_cpu_cores"],
    cluster_memory_pct: ["node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"],
    nodes_by_role: ["kube_node_labels"],
    running_pods_by_namespace: ["kube_pod_status_phase"],
    node_cpu_usage: ["node_cpu_seconds_total"],
    node_memory_used: ["node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"],
    node_disk_iops: ["node_disk_reads_completed_total", "node_disk_writes_completed_total"],
    node_network_rate: ["node_network_receive_bytes_total", "node_network_transmit_bytes_total"],
    volume_usage_pct: ["kubelet_volume_stats_used_bytes", "kubelet_volume_stats_capacity_bytes"],
    pod_restarts: ["kube_pod_container_status_restarts_total"],
    scheduler_heartbeat: ["airflow_scheduler_heartbeat"],
    runs_succeeded: ["airflow_dag_run_duration_success_count"],
    runs_failed: ["airflow_dag_run_duration_failed_count"],
    log_ingest_rate: ["fluentbit_input_records_total"],
    task_duration_quantiles: ["airflow_task_duration_bucket"],
    log_ingest_rate_by_series: ["fluentbit_input_records_total"],
    log_drop_and_retry_rate: [
        "fluentbit_output_dropped_records_total", "fluentbit_output_retried_records_total",
    ],
    running_and_queued_tasks: ["airflow_executor_running_tasks", "airflow_executor_queued_tasks"],
    active_spark_pods: ["kube_pod_info"],
    executor_nodes: ["kube_node_labels"],
    spark_pods_succeeded: ["kube_pod_status_phase"],
    spark_pods_failed: ["kube_pod_status_phase"],
    autoscaling_by_role: ["kube_node_labels"],
    spark_pods_over_time: ["kube_pod_status_phase"],
    executor_nodes_over_time: ["kube_node_labels"],
}


def _samples_for(spark: SparkSession, tables_dir: str, panels) -> DataFrame:
    use_utc(spark)
    names = sorted({m for p in panels for m in PANEL_METRICS[p]})
    return V.with_series(read_metric_samples_of(spark, tables_dir, names))


def panel_runner(panel):
    """Wrap a panel as ``(spark, tables_dir) -> DataFrame`` with its defaults;
    only the panel's metrics are read."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return panel(_samples_for(spark, tables_dir, [panel]))

    job.__name__ = f"{panel.__name__}_job"
    job.__doc__ = panel.__doc__
    return job


total_nodes_job = panel_runner(total_nodes)
spot_nodes_job = panel_runner(spot_nodes)
on_demand_nodes_job = panel_runner(on_demand_nodes)
unhealthy_pods_job = panel_runner(unhealthy_pods)
cluster_cpu_pct_job = panel_runner(cluster_cpu_pct)
cluster_memory_pct_job = panel_runner(cluster_memory_pct)
nodes_by_role_job = panel_runner(nodes_by_role)
running_pods_by_namespace_job = panel_runner(running_pods_by_namespace)
node_cpu_usage_job = panel_runner(node_cpu_usage)
node_memory_used_job = panel_runner(node_memory_used)
node_disk_iops_job = panel_runner(node_disk_iops)
node_network_rate_job = panel_runner(node_network_rate)
volume_usage_pct_job = panel_runner(volume_usage_pct)
pod_restarts_job = panel_runner(pod_restarts)
scheduler_heartbeat_job = panel_runner(scheduler_heartbeat)
runs_succeeded_job = panel_runner(runs_succeeded)
runs_failed_job = panel_runner(runs_failed)
log_ingest_rate_job = panel_runner(log_ingest_rate)
task_duration_quantiles_job = panel_runner(task_duration_quantiles)
log_ingest_rate_by_series_job = panel_runner(log_ingest_rate_by_series)
log_drop_and_retry_rate_job = panel_runner(log_drop_and_retry_rate)
running_and_queued_tasks_job = panel_runner(running_and_queued_tasks)
active_spark_pods_job = panel_runner(active_spark_pods)
executor_nodes_job = panel_runner(executor_nodes)
spark_pods_succeeded_job = panel_runner(spark_pods_succeeded)
spark_pods_failed_job = panel_runner(spark_pods_failed)
autoscaling_by_role_job = panel_runner(autoscaling_by_role)
spark_pods_over_time_job = panel_runner(spark_pods_over_time)
executor_nodes_over_time_job = panel_runner(executor_nodes_over_time)


def dashboard_samples(samples: DataFrame, grid: Grid = RANGE) -> DataFrame:
    """The samples any panel of a refresh over ``grid`` can see, parsed and
    stored once in the order of their metrics, so a panel reads only its own.
    The slice is bounded by the grid plus the longest window (one day), not by
    the table."""
    return stored_once(V.in_reach(samples, grid, DAY).sortWithinPartitions("metric"), "dashboard_samples")


def metric_dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh of the data pipeline dashboard over the default day."""
    board = "data_pipeline"
    samples = dashboard_samples(_samples_for(spark, tables_dir, DASHBOARDS[board]))
    return metric_dashboard_refresh(samples, board)


def label_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of ``label_role`` on ``kube_node_labels``, as the role variable lists them."""
    use_utc(spark)
    samples = read_metric_samples_of(spark, tables_dir, ["kube_node_labels"])
    return V.label_values(samples, "kube_node_labels", "label_role")


def apply_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples kept by the 7-day retention as of 2026-03-08T12:00:00Z."""
    use_utc(spark)
    return V.apply_retention(
        read_metric_samples(spark, tables_dir), utc("2026-03-08T12:00:00Z"), dt.timedelta(days=7)
    )


def read_metric_scrapes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved scrape bodies as labelled samples."""
    from tidewater.sources.metrics import read_metric_scrapes
    from tidewater.sources.tables import read_table

    use_utc(spark)
    return read_metric_scrapes(read_table(spark, tables_dir, "scrape_bodies"))


# DuckDB statements over the raw ``metric_samples`` table stating what some
# panels return; tests compare the jobs with them.  A series is its labels
# text, a step sees the latest sample in (t - 5m, t], and NULL ends a series.
def _instant_sql(metric: str, where: str, select: str, group: str) -> str:
    start, step, n = RANGE.start_us, RANGE.step_us, RANGE.n_steps
    return f"""
WITH s AS (SELECT labels, value, epoch_us(ts) AS us FROM metric_samples
           WHERE metric = '{metric}' AND {where}),
g AS (SELECT range AS k, {start} + range * {step} AS t FROM range(0, {n})),
c AS (SELECT g.t, s.labels, s.value, s.us FROM s JOIN g
      ON s.us > g.t - {WINDOW_US} AND s.us <= g.t),
l AS (SELECT *, row_number() OVER (PARTITION BY t, labels ORDER BY us DESC) AS rn FROM c),
v AS (SELECT * FROM l WHERE rn = 1 AND value IS NOT NULL)
SELECT make_timestamp(t) AS eval_ts, {select} FROM v GROUP BY {group}
"""


WINDOW_US = 300_000_000
NODES_BY_ROLE_SQL = _instant_sql(
    "kube_node_labels",
    "TRUE",
    "coalesce(json_extract_string(labels, '$.label_role'), '') AS label_role, "
    "CAST(COUNT(*) AS DOUBLE) AS value",
    "t, 2",
)
RUNNING_PODS_BY_NAMESPACE_SQL = _instant_sql(
    "kube_pod_status_phase",
    "json_extract_string(labels, '$.phase') = 'Running'",
    "coalesce(json_extract_string(labels, '$.namespace'), '') AS namespace, "
    "CAST(COUNT(*) AS DOUBLE) AS value",
    "t, 2",
)
LABEL_VALUES_SQL = """
SELECT DISTINCT json_extract_string(labels, '$.label_role') AS value FROM metric_samples
WHERE metric = 'kube_node_labels' AND coalesce(json_extract_string(labels, '$.label_role'), '') <> ''
ORDER BY 1
"""
