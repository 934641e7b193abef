import datetime as dt
import json
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.functions.levels import log_level
from tidewater.operators import ingest as I
from tidewater.plans import log_pipeline as P

HEX = "a" * 64
PATH = f"/var/log/containers/web-1_shop_app-{HEX}.log"
MOD = dt.datetime(2026, 3, 9, 0, 0)
LINES_DDL = "path string, modified_at timestamp, line string"


def lines_of(spark, lines, path=PATH):
    return spark.createDataFrame([(path, MOD, line) for line in lines], LINES_DDL)


@pytest.mark.parametrize(
    "level,log,expected",
    [
        ("warning", "ERROR ignored", "WARN"),
        ("30", "x", "30"),
        (None, "24/01/02 03:04:05 INFO Runner: saw ERROR", "INFO"),
        (None, "24/01/02 03:04:05 NOTICE Runner: up", "NOTICE"),
        (None, "[2024-01-02] {job.py:9} CRITICAL - down", "ERROR"),
        (None, "INFO retry after ERROR", "ERROR"),
        (None, "MY_ERROR_CODE", "ERROR"),
        (None, "WARNING42", "WARN"),
        (None, "ERRORS and INFORMATION", None),
        (None, "error in lower case", None),
        (None, None, None),
        ("", "", None),
        ("straße", "x", "STRAßE"),
    ],
)
def test_level_cases(spark, level, log, expected):
    df = spark.createDataFrame([(level, log)], "level string, log string")
    assert df.select(log_level(F.col("level"), F.col("log"))).first()[0] == expected


def test_level_is_idempotent(spark, sf001):
    out = P.log_level_job(spark, sf001)
    again = out.select(log_level(F.col("level"), F.lit("")).alias("again"), "level")
    assert again.where(~F.col("again").eqNullSafe(F.col("level"))).count() == 0


def test_decode_formats(spark):
    # Log lines made up for the test, in both runtime formats plus junk.
    lines = [
        "2026-03-02T00:00:01.123456789Z stdout P ab",
        "2026-03-02T00:00:01.123456790Z stdout F cd ",
        json.dumps({"log": "hello\n", "stream": "stderr", "time": "2026-03-02T00:00:02.5+01:00"}),
        json.dumps({"log": "half", "stream": "stdout", "time": "2026-03-02T00:00:03Z"}),
        "not a runtime line",
        "",
        "x" * 40000,
    ]
    rows = I.decode_container_lines(lines_of(spark, lines)).collect()
    assert len(rows) == 6
    assert (rows[0].stream, rows[0].partial, rows[0].message) == ("stdout", True, "ab")
    assert rows[0].ts == dt.datetime(2026, 3, 2, 0, 0, 1, 123456)
    assert rows[1].message == "cd "
    assert (rows[2].message, rows[2].partial) == ("hello", False)
    assert rows[2].ts == dt.datetime(2026, 3, 1, 23, 0, 2, 500000)
    assert (rows[3].message, rows[3].partial) == ("half", True)
    assert (rows[4].stream, rows[4].ts, rows[4].message) == (None, MOD, "not a runtime line")
    assert (rows[0].pod_name, rows[0].namespace_name, rows[0].container_name) == ("web-1", "shop", "app")


def test_bad_file_name_gives_null_identity(spark):
    row = I.decode_container_lines(lines_of(spark, ["x"], path="/var/log/containers/odd.log")).first()
    assert (row.pod_name, row.namespace_name, row.container_name) == (None, None, None)


def test_skip_long_lines_counts_bytes(spark):
    lines = ["é" * 16384, "é" * 16385, "", "a" * 32768]
    kept = [r.line for r in I.skip_long_lines(lines_of(spark, lines)).collect()]
    assert kept == ["é" * 16384, "", "a" * 32768]


def test_partial_fragments_join(spark):
    lines = [
        "2026-03-02T00:00:03Z stdout F ef",
        "2026-03-02T00:00:01Z stdout P ab",
        "2026-03-02T00:00:02Z stdout P cd",
        "2026-03-02T00:00:04Z stderr P zz",
        "2026-03-02T00:00:05Z stdout F gh",
    ]
    out = I.join_partial_lines(I.decode_container_lines(lines_of(spark, lines))).collect()
    got = sorted((r.stream, r.message, r.n_fragments, r.time_text) for r in out)
    assert got == [
        ("stderr", "zz", 1, "2026-03-02T00:00:04Z"),
        ("stdout", "abcdef", 3, "2026-03-02T00:00:01Z"),
        ("stdout", "gh", 1, "2026-03-02T00:00:05Z"),
    ]


def spark_hash(text):
    """Spark's ``xxhash64`` of a string (seed 42, signed)."""
    h = xxhash.xxh64_intdigest(text.encode(), 42)
    return h - (1 << 64) if h >= (1 << 63) else h


def sub_micro_nanos(time_text):
    """Digits 7-9 of the fraction of an RFC 3339 time, as nanoseconds."""
    m = re.search(r"\.(\d{1,9})", time_text)
    return int((m.group(1) if m else "").ljust(9, "0")[6:9])


def brute_force_join(rows):
    """Rejoin fragments with plain Python: per (path, stream), in time order
    to the nanosecond with ties broken as the library does."""
    groups = defaultdict(list)
    out = []
    for r in rows:
        if r.stream is None:
            out.append(r.message)
        else:
            groups[(r.path, r.stream)].append(r)
    for frags in groups.values():
        frags.sort(key=lambda r: (r.ts, sub_micro_nanos(r.time_text), spark_hash(r.line)))
        buf = []
        for r in frags:
            buf.append(r.message)
            if not r.partial:
                out.append("".join(buf))
                buf = []
        if buf:
            out.append("".join(buf))
    return out


def test_partial_join_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        decoded = I.decode_container_lines(P._lines(spark, folder))
        want = sorted(brute_force_join(decoded.select("path", "stream", "ts", "time_text", "partial", "message", "line").collect()))
        got = sorted(r.message for r in I.join_partial_lines(decoded).collect())
        assert got == want


def test_merge_json(spark):
    # Messages made up for the test.
    df = spark.createDataFrame(
        [(" {\"a\": 1, \"b\": {\"c\": [1, 2]}, \"a\": \"x\", \"n\": null} ",), ("[1, 2]",), ("{broken",), ("plain",)],
        "message string",
    )
    rows = I.merge_json_payload(df).collect()
    assert rows[0].message is None
    assert rows[0].fields == {"a": "x", "b": '{"c":[1,2]}', "n": None}
    assert [(r.message, r.fields) for r in rows[1:]] == [("[1, 2]", None), ("{broken", None), ("plain", None)]


def test_merged_json_has_no_level_without_keys(spark):
    line = json.dumps({"log": '{"msg":"ERROR x"}\n', "stream": "stdout", "time": "2026-03-02T00:00:01Z"})
    decoded = I.decode_container_lines(lines_of(spark, [line]))
    row = I.with_log_level(I.merge_json_payload(decoded)).first()
    assert row.message is None and row.level is None and row.fields == {"msg": "ERROR x"}


def test_replace_key_dots_laws(spark, sf001, odd):
    for folder in (sf001, odd):
        out = P.replace_key_dots_job(spark, folder)
        keys = out.select(F.explode(F.map_keys("labels")).alias("k")).where(F.col("k").contains("."))
        assert keys.count() == 0
        twice = out.select(I.replace_key_dots(F.col("labels")).alias("l"), "labels")
        assert twice.where(F.to_json("l") != F.to_json("labels")).count() == 0


def test_enrich_keeps_every_line(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = P._lines(spark, folder)
        assert P.enrich_with_pods_job(spark, folder).count() == lines.count()


def test_pod_parser_patterns(spark):
    df = spark.createDataFrame(
        [
            ({"fluentbit.io/parser": "spark-jvm"}, "26/03/02 00:01:54 INFO Writer: done"),
            ({"fluentbit.io/parser": "logfmt"}, 'level=info msg="a b" n=3'),
            ({"fluentbit.io/parser": "logfmt"}, "no pairs here"),
            (None, "x=1"),
        ],
        "annotations map<string,string>, message string",
    )
    rows = I.apply_pod_parser(df).collect()
    assert rows[0].parsed["level"] == "INFO" and rows[0].parsed["logger"] == "Writer"
    assert rows[1].parsed == {"level": "info", "msg": "a b", "n": "3"} and rows[1].message is None
    assert rows[2].parsed is None and rows[2].message == "no pairs here"
    assert rows[3].parsed is None


def test_log_ingest_writes_daily_partitions(spark, sf001, tmp_path):
    out = P.log_ingest(spark, P._lines(spark, sf001), P.read_pod_meta(spark, sf001), str(tmp_path / "logs"))
    assert out.count() == P.join_partial_lines_job(spark, sf001).count()
    assert out.where(F.col("log_date") != F.to_date("ts")).count() == 0


def test_read_container_log_files(spark, tmp_path):
    from tidewater.sources.logs import read_container_logs

    folder = tmp_path / "containers"
    folder.mkdir()
    # Log files made up for the test; only *.log files are read.
    (folder / f"web-1_shop_app-{HEX}.log").write_text(
        "2026-03-02T00:00:01Z stdout P ab\n2026-03-02T00:00:02Z stdout F cd\n"
    )
    (folder / "notes.txt").write_text("ignored\n")
    lines = read_container_logs(spark, str(folder))
    rows = lines.collect()
    assert [r.line for r in rows] == ["2026-03-02T00:00:01Z stdout P ab", "2026-03-02T00:00:02Z stdout F cd"]
    assert rows[0].path.endswith(f"web-1_shop_app-{HEX}.log") and rows[0].modified_at is not None
    joined = I.join_partial_lines(I.decode_container_lines(lines)).collect()
    assert [r.message for r in joined] == ["abcd"]


RFC3339 = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$")
NAME = re.compile(r"^(?:.*/)?([^_/]+)_([^_/]+)_([^/]+)-([0-9a-f]{64})\.log$")


def parse_rfc3339(text):
    m = RFC3339.match(text) if isinstance(text, str) else None
    if not m:
        return None
    day, clock, frac, zone = m.groups()
    micros = int((frac or "").ljust(9, "0")[:6])
    base = dt.datetime.fromisoformat(f"{day}T{clock}{'+00:00' if zone == 'Z' else zone}")
    return (base + dt.timedelta(microseconds=micros)).astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_force_decode(row, skip_long=True):
    """Decode one raw line with plain Python, by the runtime formats' rules."""
    line = row.line
    if skip_long and len(line.encode()) > 32768:
        return None
    m = NAME.match(row.path)
    ident = m.groups()[:3] if m else (None, None, None)
    out = None
    if line.startswith("{"):
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if isinstance(obj, dict) and all(isinstance(obj.get(k), str) for k in ("log", "stream", "time")):
            ts = parse_rfc3339(obj["time"])
            if ts is not None:
                log = obj["log"]
                final = log.endswith("\n")
                out = (ts, obj["time"], obj["stream"], not final, log[:-1] if final else log)
    if out is None:
        parts = line.split(" ", 3)
        if len(parts) == 4 and parts[2] in ("P", "F") and parse_rfc3339(parts[0]) is not None:
            out = (parse_rfc3339(parts[0]), parts[0], parts[1], parts[2] == "P", parts[3])
    if out is None:
        out = (row.modified_at, None, None, False, line)
    return (row.path, ident[1], ident[0], ident[2]) + out


def test_decode_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = P._lines(spark, folder)
        want = [d for d in (brute_force_decode(r) for r in lines.collect()) if d is not None]
        got = [tuple(r) for r in P.decode_container_lines_job(spark, folder).collect()]
        assert sorted(got, key=null_safe) == sorted(want, key=null_safe)


def null_safe(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


JVM = re.compile(r"^\d+/\d+/\d+\s+\d+:\d+:\d+\s+([A-Z]+)\s", re.ASCII)
PY = re.compile(r"\{[^{}]+:[^{}]+\}\s+([A-Z]+)\s*[-:]", re.ASCII)
WORDS = ["CRITICAL", "FATAL", "ERROR", "WARNING", "WARN", "INFO", "DEBUG", "TRACE"]


def as_text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))


def brute_force_level(message):
    """Merge a JSON-object message and derive its level with plain Python."""
    fields = None
    body = message.strip(" \t\n\r\f\v") if message is not None else None
    if body and body.startswith("{") and body.endswith("}"):
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            fields = {k: as_text(v) for k, v in obj.items()}
    given = fields.get("level") if fields else None
    text = fields.get("log") if fields is not None else message
    found = given if given else None
    if found is None and text is not None:
        for pattern in (JVM, PY):
            m = pattern.search(text)
            if m:
                found = m.group(1)
                break
    if found is None and text is not None:
        for w in WORDS:
            if re.search(rf"(?<![A-Za-z]){w}(?![A-Za-z])", text):
                found = w
                break
    if found is None:
        return None
    up = "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in found)
    return {"WARNING": "WARN", "FATAL": "ERROR", "CRITICAL": "ERROR"}.get(up, up)


def test_level_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        decoded = I.decode_container_lines(P._lines(spark, folder))
        rows = decoded.select("line", "message").collect()
        want = sorted((r.line, brute_force_level(r.message)) for r in rows)
        got = sorted((r.line, r.level) for r in P.log_level_job(spark, folder).collect())
        assert got == want


def test_rejoin_does_not_depend_on_bucket_width(spark, sf001):
    decoded = I.decode_container_lines(P._lines(spark, sf001))
    a = sorted(r.message for r in I.join_partial_lines(decoded).collect())
    b = sorted(r.message for r in I.join_partial_lines(decoded, dt.timedelta(seconds=1)).collect())
    assert a == b


def test_ingest_health_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = P._lines(spark, folder)
        want = defaultdict(lambda: [0, 0, 0, 0])
        for r in lines.collect():
            d = brute_force_decode(r, skip_long=False)
            long = len(r.line.encode()) > 32768
            key = (d[1], d[2], d[4].date())
            want[key][0] += 1
            want[key][1] += long
            want[key][2] += (not long) and d[6] is None
            want[key][3] += (not long) and d[7]
        got = {
            (r.namespace_name, r.pod_name, r.day): [r.lines, r.skipped_long, r.undecodable, r.partial_fragments]
            for r in P.log_ingest_health_job(spark, folder).collect()
        }
        assert got == dict(want)
