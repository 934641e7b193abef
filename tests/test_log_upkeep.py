import json
from collections import defaultdict

import duckdb

from tidewater.plans import log_upkeep as P
from tidewater.sources.tables import typed_log_records

RAW = "record_id string, ts timestamp, stream string, log string, level string, kubernetes string, fields string, index_date date"


def freeze(value):
    return frozenset((k, freeze(v)) for k, v in value.items()) if isinstance(value, dict) else value


def plainly(folder):
    """Id and copies of the record kept of each event."""
    events = defaultdict(list)
    rows = duckdb.sql(f"SELECT ts, stream, log, level, kubernetes, fields, index_date, record_id FROM '{folder}/log_records.parquet'").fetchall()
    for *event, kubernetes, fields, day, record in rows:
        events[(*event, freeze(json.loads(kubernetes or "null")), freeze(json.loads(fields or "null")))].append((day, record))
    return sorted((min(copies)[1], len(copies)) for copies in events.values()), len(rows)


def test_same_as_comparing_all_columns(spark, sf001, odd):
    for folder in (sf001, odd):
        expected, rows = plainly(folder)
        found = sorted((r.record_id, r.copies) for r in P.deduplicate_log_records_job(spark, folder).collect())
        assert found == expected and sum(n for _, n in found) == rows > len(found)


def record(spark, rows):
    return typed_log_records(spark.sql("SELECT * FROM VALUES " + ", ".join(rows) + " AS t(record_id, ts, stream, log, level, kubernetes, fields, index_date)"))


def row(record_id, log="'a'", level="'INFO'", kubernetes="NULL", fields="NULL", day=2):
    return f"('{record_id}', TIMESTAMP '2026-03-02 10:00:00', 'stdout', {log}, {level}, {kubernetes}, {fields}, DATE '2026-03-0{day}')"


def test_what_makes_events_equal(spark, tmp_path):
    pod = lambda labels: f"""'{{"namespace_name": "n", "labels": {labels}}}'"""
    rows = [
        row("b", day=3), row("c", day=2), row("a", day=3),  # the earliest day stays
        row("d", log="NULL", level="'a'"), row("e", log="'a'", level="NULL"),
        row("f", fields="'{}'"), row("g", fields="'{\"x\": \"1\", \"y\": \"2\"}'"), row("h", fields="'{\"y\": \"2\", \"x\": \"1\"}'"),
        row("i", kubernetes="'{}'"), row("j", kubernetes=pod('{"k": "v"}')), row("k", kubernetes=pod("{}")),
    ]
    logs = record(spark, rows)
    found = P.deduplicate_log_records(logs, str(tmp_path / "logs"))
    assert found.columns == [*logs.columns, "copies"]
    assert {r.record_id: r.copies for r in found.collect()} == {"c": 3, "d": 1, "e": 1, "f": 1, "g": 2, "i": 1, "j": 1, "k": 1}
