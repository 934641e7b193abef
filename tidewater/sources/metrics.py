"""Saved metric scrapes in the text exposition format, read as samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.maps import dedupe_entries, json_object_map

# One label pair, name="value", where the value may hold escaped characters.
_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)[ \t]*=[ \t]*"((?:[^"\\]|\\.)*+)"'
_PAIR_NC = r'[a-zA-Z_][a-zA-Z0-9_]*[ \t]*=[ \t]*"(?:[^"\\]|\\.)*+"'
_LABELS = rf"[ \t]*(?:{_PAIR_NC}(?:[ \t]*,[ \t]*{_PAIR_NC})*[ \t]*,?)?[ \t]*"
# name, optional {labels}, blanks, value, optional integer millisecond timestamp.
SAMPLE_LINE = (
    rf"^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{{({_LABELS})\}})?[ \t]+([^ \t]+)"
    rf"(?:[ \t]+(-?[0-9]+))?[ \t]*$"
)


#: A sample's value: a decimal number, NaN or an infinity.
NUMBER = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
#: Milliseconds that a timestamp in microseconds can hold.
MAX_MILLIS = (2**63 - 1) // 1000


def unescape_label_value(v: Column) -> Column:
    """Undo the exposition escapes ``\\\\``, ``\\"`` and ``\\n`` in one pass:
    escaped backslashes are parked on a NUL character first, so ``\\\\n``
    stays a backslash followed by ``n``."""
    parked = F.regexp_replace(v, r"\\\\", "\u0000")
    quoted = F.regexp_replace(parked, r'\\"', '"')
    newline = F.regexp_replace(quoted, r"\\n", "\n")
    return F.regexp_replace(newline, "\u0000", r"\\")


def _merge_target(line_entries: Column, target: Column) -> Column:
    """Line labels plus target labels; on a clash the target's value wins and
    the line's value moves to ``exported_<key>``."""
    target_entries = F.map_entries(F.coalesce(target, F.create_map().cast("map<string,string>")))
    target_keys = F.transform(target_entries, lambda e: e["key"])
    renamed = F.transform(
        line_entries,
        lambda e: F.when(
            F.array_contains(target_keys, e["key"]),
            F.struct(F.concat(F.lit("exported_"), e["key"]).alias("key"), e["value"].alias("value")),
        ).otherwise(F.struct(e["key"].alias("key"), e["value"].alias("value"))),
    )
    return F.map_from_entries(dedupe_entries(F.concat(target_entries, renamed), keep="first"))


def read_metric_scrapes(scrapes: DataFrame) -> DataFrame:
    """Saved scrape bodies ``(ts, target_labels, body)`` as samples
    ``(metric, labels, ts, value)``; comments, blank and malformed lines are
    skipped, and a line's own millisecond timestamp wins over the scrape time."""
    lines = scrapes.select(
        "ts",
        json_object_map(F.col("target_labels")).alias("target"),
        F.explode(F.split(F.col("body"), "\n")).alias("line"),
    )
    parts = lines.select(
        "ts",
        "target",
        F.regexp_extract("line", SAMPLE_LINE, 1).alias("name"),
        F.regexp_extract("line", SAMPLE_LINE, 2).alias("label_text"),
        F.regexp_extract("line", SAMPLE_LINE, 3).alias("value_text"),
        F.regexp_extract("line", SAMPLE_LINE, 4).alias("ms"),
        F.col("line").rlike(SAMPLE_LINE).alias("ok"),
    ).where(F.col("ok"))
    value = F.when(F.col("value_text").rlike(NUMBER), F.col("value_text").try_cast("double"))
    millis = F.col("ms").try_cast("long")
    timed = (F.col("ms") == "") | F.coalesce(millis.between(-MAX_MILLIS, MAX_MILLIS), F.lit(False))
    keys = F.regexp_extract_all(F.col("label_text"), F.lit(_PAIR), 1)
    values = F.transform(
        F.regexp_extract_all(F.col("label_text"), F.lit(_PAIR), 2), unescape_label_value
    )
    entries = dedupe_entries(
        F.arrays_zip(keys.alias("key"), values.alias("value")), keep="last"
    )
    entries = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return parts.where(value.isNotNull() & timed).select(
        F.col("name").alias("metric"),
        _merge_target(entries, F.col("target")).alias("labels"),
        F.when(F.col("ms") != "", F.timestamp_millis(millis))
        .otherwise(F.col("ts"))
        .alias("ts"),
        value.alias("value"),
    )
