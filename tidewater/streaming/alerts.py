"""Alert notification grouping as a stateful stream.

Alert state changes are grouped by (alertname, namespace).  A closed group
opens at its first firing change; it is checked ``wait`` later and then every
``interval``.  A check sends a digest when an alert fired or resolved since
the previous digest, or when ``repeat`` has passed since it; the group closes
at a check where nothing fires.  Checks run in event time: a check at ``c``
is evaluated once the watermark shows every change up to ``c`` has arrived,
so late rows within the allowance are still seen in order.

State per group is the status of its alerts plus the changes not yet passed
by a check, both bounded; a closed group with nothing pending keeps no state.
"""

from __future__ import annotations

import datetime as dt
import json
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pyspark import cloudpickle

from tidewater.functions.timefn import micros
from tidewater.session import run_folder, use_utc
from tidewater.sources.tables import read_table
from tidewater.streaming.common import interval_text, start, table_stream

# The per-group function and its helper class travel to the Python workers by
# value, so executors run it even where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_DDL = (
    "alertname string, namespace string, digest_ts timestamp, "
    "firing_count bigint, resolved_count bigint"
)
STATE_DDL = "state string"


def _micros_of(ts: pd.Series) -> list[int]:
    ts = pd.to_datetime(ts)
    if ts.dt.tz is not None:
        ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
    return ts.astype("datetime64[us]").astype("int64").tolist()


class GroupClock:
    """The digest rules of one group, advanced to a watermark."""

    def __init__(self, st: dict, wait: int, interval: int, repeat: int):
        self.st, self.wait, self.interval, self.repeat = st, wait, interval, repeat

    @staticmethod
    def empty() -> dict:
        return {"status": {}, "pending": [], "open": False, "next": None, "last": None,
                "changed": False, "resolved": []}

    def apply(self, ts: int, alert: str, status: str) -> bool:
        """Apply one change; True when it is a new firing."""
        st = self.st
        before = st["status"].get(alert)
        st["status"][alert] = status
        if status == "firing" and before != "firing":
            st["changed"] = True
            return True
        if status == "resolved" and before == "firing":
            st["changed"] = True
            if alert not in st["resolved"]:
                st["resolved"].append(alert)
        return False

    def advance(self, watermark: int) -> list[tuple[int, int, int]]:
        """Evaluate every check at or before ``watermark``; return digests
        as ``(time, firing, resolved)``."""
        st, out = self.st, []
        st["pending"].sort()
        while True:
            while not st["open"] and st["pending"] and st["pending"][0][0] <= watermark:
                ts, alert, status = st["pending"].pop(0)
                if self.apply(ts, alert, status):
                    st["open"], st["next"] = True, ts + self.wait
            if not st["open"]:
                return out
            while st["open"] and st["next"] <= watermark:
                check = st["next"]
                while st["pending"] and st["pending"][0][0] <= check:
                    self.apply(*st["pending"].pop(0))
                firing = sum(1 for s in st["status"].values() if s == "firing")
                due = st["last"] is not None and check - st["last"] >= self.repeat
                if st["changed"] or due:
                    resolved = sum(1 for a in st["resolved"] if st["status"].get(a) == "resolved")
                    out.append((check, firing, resolved))
                    st["last"], st["changed"], st["resolved"] = check, False, []
                if firing == 0:
                    st["open"], st["next"], st["status"] = False, None, {}
                else:
                    st["next"] = check + self.interval
            if st["open"]:
                return out

    def wake_at(self) -> int | None:
        """Event time (microseconds) at which the group needs to run next."""
        if self.st["open"]:
            return self.st["next"]
        if self.st["pending"]:
            return self.st["pending"][0][0]
        return None


def digest_function(wait: dt.timedelta, interval: dt.timedelta, repeat: dt.timedelta, until: int | None = None):
    """The per-group function for ``applyInPandasWithState``.

    Watermarks are whole milliseconds.  ``until``, the exact time in microseconds
    at which a finite input ends, lets the checks of its last one run too.
    """
    w, i, r = micros(wait), micros(interval), micros(repeat)

    def run(key, frames, state):
        alertname, namespace = key
        st = json.loads(state.get[0]) if state.exists else GroupClock.empty()
        for pdf in frames:
            st["pending"].extend(
                [t, a, s] for t, a, s in zip(_micros_of(pdf["ts"]), pdf["alert_id"], pdf["status"])
            )
        clock = GroupClock(st, w, i, r)
        reached = state.getCurrentWatermarkMs() * 1000
        if until is not None:
            reached = max(reached, min(reached + 999, until))
        digests = clock.advance(reached)
        wake = clock.wake_at()
        if wake is None and not st["pending"]:
            state.remove()
        else:
            state.update((json.dumps(st),))
            # a timeout fires when the watermark is past it
            state.setTimeoutTimestamp(max(wake // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        if digests:
            yield pd.DataFrame({
                "alertname": [alertname] * len(digests),
                "namespace": [namespace] * len(digests),
                "digest_ts": pd.to_datetime([d[0] for d in digests], unit="us", utc=True),
                "firing_count": [d[1] for d in digests],
                "resolved_count": [d[2] for d in digests],
            })

    return run


def alert_digests(
    alerts: DataFrame,
    wait: dt.timedelta = dt.timedelta(seconds=30),
    interval: dt.timedelta = dt.timedelta(minutes=5),
    repeat: dt.timedelta = dt.timedelta(hours=12),
    lateness: dt.timedelta = dt.timedelta(minutes=10),
    until: int | None = None,
) -> DataFrame:
    """Streaming digests per (alertname, namespace)."""
    return (
        alerts.select("ts", "alert_id", "alertname", "namespace", "status")
        .withWatermark("ts", interval_text(lateness))
        .groupBy("alertname", "namespace")
        .applyInPandasWithState(
            digest_function(wait, interval, repeat, until),
            OUTPUT_DDL,
            STATE_DDL,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def run_alert_digests(alerts: DataFrame, out: str, checkpoint: str, trigger: str | None = "30 seconds",
                      available_now: bool = False, **params):
    """Append digests to a Parquet folder; the file sink and checkpoint make
    a restart emit no digest twice."""
    writer = alert_digests(alerts, **params).writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, trigger, available_now)


def group_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole alert table as a stream and return every digest.

    The table is complete when the stream starts, so no lateness allowance is
    needed: the watermark then reaches the table's last change and checks run
    up to it.
    """
    use_utc(spark)
    root = run_folder(spark, "group_alerts")
    alerts = table_stream(spark, tables_dir, "alert_changes")
    until = read_table(spark, tables_dir, "alert_changes").agg(F.unix_micros(F.max("ts"))).first()[0]
    q = run_alert_digests(
        alerts, f"{root}/digests", f"{root}/checkpoint", available_now=True, lateness=dt.timedelta(0), until=until
    )
    q.awaitTermination()
    return spark.read.schema(OUTPUT_DDL).parquet(f"{root}/digests").select(
        "alertname", "namespace", "digest_ts", "firing_count", "resolved_count"
    )
