"""Properties that must hold for any input, checked on generated cases."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import vectors as V
from tidewater.plans import log_searches as L

T0 = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
DDL = "metric string, labels map<string,string>, ts timestamp, value double"
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

points = st.lists(
    st.tuples(st.integers(min_value=0, max_value=900), st.floats(min_value=0, max_value=1e6)),
    min_size=0,
    max_size=25,
    unique_by=lambda p: p[0],
)


@SLOW
@given(points)
def test_counter_increase_never_negative(spark, pts):
    rows = [("c", {"i": "a"}, T0 + dt.timedelta(seconds=s), v) for s, v in pts]
    samples = spark.createDataFrame(rows, DDL)
    grid = V.Grid(T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=15), dt.timedelta(minutes=1))
    out = V.counter_increase(samples, grid, dt.timedelta(minutes=5)).collect()
    assert all(r.value >= 0 for r in out)


@SLOW
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=2, max_size=8), st.floats(0.05, 0.95))
def test_quantile_rises_with_q(spark, counts, q):
    running, rows = 0, []
    for i, c in enumerate(counts[:-1]):
        running += c
        rows.append(("h", {"le": str(float(i + 1))}, T0, float(running)))
    rows.append(("h", {"le": "+Inf"}, T0, float(running + counts[-1])))
    vec = spark.createDataFrame(rows, DDL).withColumnRenamed("ts", "eval_ts")
    got = {r.quantile: r.value for r in V.histogram_quantile(vec, [q / 2, q]).collect()}
    lo, hi = got[q / 2], got[q]
    assert (lo != lo and hi != hi) or lo <= hi


def test_no_python_in_batch_plans(spark, sf001):
    from tidewater.plans import log_pipeline as LP
    from tidewater.plans import panels as P

    for df in (
        LP.join_partial_lines_job(spark, sf001),
        LP.log_level_job(spark, sf001),
        P.task_duration_quantiles_job(spark, sf001),
        L.top_error_pods_job(spark, sf001),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
