"""Odd input that must neither be misread nor end a job."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import ingest as I
from tidewater.sources.logs import read_logs, write_daily_logs
from tidewater.sources.metrics import read_metric_scrapes
from tidewater.streaming.alerts import group_alerts_job


def test_only_one_whole_json_object_is_merged(spark):
    texts = ['{"a":1} {"b":2}', "{'user': 'bob'}", '{"a": NaN}', '{"a":1},{"b":2}', '{"a":"x"}', ' {"a":null} ']
    rows = I.merge_json_payload(spark.createDataFrame([(t,) for t in texts], "message string")).collect()
    assert [r["fields"] for r in rows] == [None, None, None, None, {"a": "x"}, {"a": None}]
    assert [r["message"] for r in rows][:4] == texts[:4]


def test_docker_lines_need_string_fields(spark):
    time = '"stream":"stdout","time":"2026-03-02T00:00:00Z"'
    lines = ['{"log":"a\\n",%s}' % time, '{"log":5,%s}' % time, '{"log":"a\\n",%s} more' % time]
    df = spark.createDataFrame([("x.log", dt.datetime(2026, 3, 3), x) for x in lines], "path string, modified_at timestamp, line string")
    assert [r["message"] for r in I.decode_container_lines(df).collect()] == ["a", *lines[1:]]


def test_long_quoted_values_and_odd_numbers(spark):
    long = "v" * 30_000
    body = f'm{{k="{long}"}} 1\nm 2 {"9" * 20}\nm 1d\nm 0x1p3\nm +Inf\nm 1e3 1000'
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2), "{}", body)], "ts timestamp, target_labels string, body string")
    rows = read_metric_scrapes(df).collect()
    assert [r["value"] for r in rows] == [1.0, float("inf"), 1000.0] and rows[0]["labels"] == {"k": long}
    notes = {I.PARSER_ANNOTATION: "logfmt"}
    texts = ["payment failed for order code=500", f'a="{long}" b=2', "a=1"]
    df = spark.createDataFrame([(t, notes) for t in texts], "message string, annotations map<string,string>")
    rows = I.apply_pod_parser(df).collect()
    assert [r["message"] for r in rows] == [texts[0], None, None] and rows[0]["parsed"] == {"code": "500"}


def test_kept_messages_keep_their_level(spark):
    rows = [("ERROR payment failed for order code=500", {"code": "500"}), (None, {"log": "WARN low"}), ("INFO x", None), (None, {"level": "debug"})]
    df = spark.createDataFrame(rows, "message string, fields map<string,string>")
    assert [r["level"] for r in I.with_log_level(df).collect()] == ["ERROR", "WARN", "INFO", "DEBUG"]


def test_merged_numbers_keep_their_text(spark):
    text = '{"a": 1e3, "b": 1.10, "c": "1e3 \\" 2.50", "d": -0, "e": [1, "x 1.0"], "f": true, "g": null, "h": 12345678901234567890, "1.0": 7, "i": "[1.0"}'
    (row,) = I.merge_json_payload(spark.createDataFrame([(text,)], "message string")).collect()
    assert row["message"] is None and row["fields"] == {
        "a": "1e3", "b": "1.10", "c": '1e3 " 2.50', "d": "-0", "e": '[1,"x 1.0"]', "f": "true", "g": None,
        "h": "12345678901234567890", "1.0": "7", "i": "[1.0",
    }


def test_zone_less_bounds_are_utc(spark, tmp_path, monkeypatch):
    when = dt.datetime(2026, 3, 5, 20, 30, tzinfo=dt.timezone.utc)
    logs = spark.range(1).select(F.timestamp_seconds(F.lit(int(when.timestamp()))).alias("ts"))
    path = str(tmp_path / "logs")
    write_daily_logs(logs, path)
    assert read_logs(spark, path, dt.datetime(2026, 3, 5, 20), dt.datetime(2026, 3, 5, 21)).count() == 1


def test_streams_read_every_file_of_a_table(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/alert_changes.parquet").repartition(3).write.parquet(str(tmp_path / "alert_changes.parquet"))
    assert group_alerts_job(spark, str(tmp_path)).count() == group_alerts_job(spark, sf001).count() > 0
