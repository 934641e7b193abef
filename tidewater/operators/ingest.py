"""Raw container log lines to enriched, levelled log records.

The steps mirror a node log shipper's pipeline: skip oversized lines, unwrap
the runtime format, rejoin split messages, attach pod metadata, parse the
message (a pod-selected pattern, else a JSON object merge), derive a level and
make label keys safe for the log index.  Each step is a DataFrame transform.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.containers import (
    decoded_parts,
    file_name_parts,
    pod_identity,
    runtime_fields,
    sub_micro_nanos,
)
from tidewater.functions.levels import log_level
from tidewater.functions.maps import dedupe_entries, let, strict_json_map
from tidewater.functions.timefn import micros

MAX_LINE_BYTES = 32768
PARSER_ANNOTATION = "fluentbit.io/parser"
# Patterns a pod can select by annotation; "logfmt" means key=value pairs.
DEFAULT_PARSERS = {
    "spark-jvm": (
        r"^(?<date>\d+/\d+/\d+) (?<time>\d+:\d+:\d+) (?<level>[A-Z]+) (?<logger>[^:]+): (?<msg>.*)$"
    ),
    "logfmt": "logfmt",
}
LOGFMT_PAIR = r'([^\s="]+)=("(?:[^"\\]|\\.)*+"|[^\s"]*)'
LOGFMT_LINE = r'^\s*+(?:[^\s="]++=(?:"(?:[^"\\]|\\.)*+"|[^\s"]*+)(?:\s++|$))++$'


def skip_long_lines(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Drop lines longer than ``max_bytes`` UTF-8 bytes, whole; empty lines stay."""
    return lines.where(F.octet_length("line") <= max_bytes)


def with_pod_identity(lines: DataFrame) -> DataFrame:
    """Pod, namespace and container from the log file name (NULL when it does not fit)."""
    cols = [c for c in lines.columns if c not in ("pod_name", "namespace_name", "container_name")]
    staged = lines.select(*cols, file_name_parts(F.col("path")).alias("_parts"))
    ident = pod_identity(F.col("_parts"))
    return staged.select(*cols, *[c.alias(n) for n, c in ident.items()])


def decode_container_lines(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Decoded lines: the raw columns plus ``namespace_name, pod_name,
    container_name, ts, time_text, stream, partial, message``."""
    kept = with_pod_identity(skip_long_lines(lines, max_bytes))
    for name, col in runtime_fields(F.col("line")).items():
        kept = kept.withColumn(name, col)
    d = decoded_parts(F.col("line"), F.col("modified_at"), F.col("_docker"), F.col("_cri"))
    return kept.withColumn("d", d).select(
        "path", "modified_at", "line", "namespace_name", "pod_name", "container_name",
        "d.ts", "d.time_text", "d.stream", "d.partial", "d.message",
    )


def log_ingest_health(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Per pod and UTC day: raw lines, lines skipped as longer than
    ``max_bytes``, lines in neither runtime format, and partial fragments
    that rejoining will merge.  The day is that of the line's own time, or of
    the file's modification time when the line carries none.  One partial
    aggregate per pod and day, so a busy pod costs no extra shuffle."""
    staged = with_pod_identity(lines)
    for name, col in runtime_fields(F.col("line")).items():
        staged = staged.withColumn(name, col)
    d = decoded_parts(F.col("line"), F.col("modified_at"), F.col("_docker"), F.col("_cri"))
    long = F.octet_length("line") > max_bytes
    return (
        staged.select("namespace_name", "pod_name", long.alias("long"), d.alias("d"))
        .groupBy("namespace_name", "pod_name", F.to_date("d.ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("long").alias("skipped_long"),
            F.count_if(~F.col("long") & F.col("d.stream").isNull()).alias("undecodable"),
            F.count_if(~F.col("long") & F.col("d.partial")).alias("partial_fragments"),
        )
    )


FRAGMENT_DDL = (
    "path string, stream string, ts timestamp, time_text string, "
    "partial boolean, message string, tie bigint"
)
BUCKET = dt.timedelta(minutes=1)
UNDECODABLE_SLICES = 1 << 16


def fragments(decoded: DataFrame) -> DataFrame:
    """Decoded lines reduced to what rejoining needs (``FRAGMENT_DDL``); the
    hash of the raw line orders fragments that share a time, so the order is
    the same on every run."""
    return decoded.select(
        "path", "stream", "ts", "time_text", "partial", "message", F.xxhash64("line").alias("tie")
    )


def number_pieces(frags: DataFrame, bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Fragments grouped into numbered pieces of records.

    Lines are shuffled once, by (path, stream, time slice).  Inside a slice
    the running count of final fragments splits the lines into pieces; the
    per-slice totals (few rows) give every piece its global record number
    ``record`` and tell whether it is ``whole`` (a complete record) or part of
    a record that crosses a slice.  Undecodable lines (NULL stream) count as
    final, so each is a record of its own; they all carry their file's time, so
    they are dealt to slices by content.
    """
    slice_ = F.when(F.col("stream").isNull(), F.pmod("tie", F.lit(UNDECODABLE_SLICES))).otherwise(
        F.floor(F.col("us") / F.lit(micros(bucket)))
    )
    keyed = (
        frags.withColumn("us", F.unix_micros("ts"))
        .withColumn("ns", sub_micro_nanos(F.col("time_text")))
        .withColumn("minute", slice_)
        .withColumn("closes", F.coalesce((~F.col("partial")).cast("long"), F.lit(1)))
    )
    in_minute = Window.partitionBy("path", "stream", "minute").orderBy("us", "ns", "tie")
    local = keyed.withColumn(
        "piece",
        F.coalesce(
            F.sum("closes").over(in_minute.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    pieces = local.groupBy("path", "stream", "minute", "piece").agg(
        F.array_sort(
            F.collect_list(F.struct("us", "ns", "tie", "ts", "time_text", "partial", "message"))
        ).alias("parts"),
        F.max("closes").alias("closed"),
    )
    minutes = minute_offsets(pieces)
    # Undecodable lines have a NULL stream, so the keys compare NULL-safely.
    p, m = pieces.alias("p"), minutes.alias("m")
    same = (
        (F.col("p.path") == F.col("m.path"))
        & F.col("p.stream").eqNullSafe(F.col("m.stream"))
        & F.col("p.minute").eqNullSafe(F.col("m.minute"))
    )
    return (
        p.join(m, same)
        .select("p.*", "m.offset", "m.prev_closed")
        .withColumn("record", F.col("offset") + F.col("piece"))
        .withColumn(
            "whole",
            (F.col("closed") == 1) & ~((F.col("piece") == 0) & (F.col("prev_closed") == 0)),
        )
    )


def minute_offsets(pieces: DataFrame) -> DataFrame:
    """Per (path, stream, slice): final fragments in earlier slices
    (``offset``) and whether the previous slice ended on a final fragment.

    Asking for ``parts`` makes this read the same columns as the pieces
    themselves, so Spark decodes and shuffles the lines once for both."""
    per_minute = pieces.where(F.size("parts") > 0).groupBy("path", "stream", "minute").agg(
        F.sum("closed").alias("n_closed"), F.max_by("closed", "piece").alias("last_closed")
    )
    over_minutes = Window.partitionBy("path", "stream").orderBy("minute")
    return per_minute.select(
        "path",
        "stream",
        "minute",
        F.coalesce(
            F.sum("n_closed").over(over_minutes.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
        F.coalesce(F.lag("last_closed").over(over_minutes), F.lit(1)).alias("prev_closed"),
        "n_closed",
        "last_closed",
    )


def assemble_pieces(numbered: DataFrame) -> DataFrame:
    """Records from numbered pieces: whole pieces are assembled where they
    are; only pieces of records that cross a slice are shuffled, by record,
    and merged."""
    whole = numbered.where(F.col("whole")).select("path", "stream", "parts")
    merged = (
        numbered.where(~F.col("whole"))
        .groupBy("path", "stream", "record")
        .agg(F.array_sort(F.flatten(F.collect_list("parts"))).alias("parts"))
        .select("path", "stream", "parts")
    )
    return _assembled(whole.unionByName(merged))


def _assembled(parts: DataFrame) -> DataFrame:
    return parts.select(
        "path",
        "stream",
        F.element_at("parts", 1)["ts"].alias("ts"),
        F.element_at("parts", 1)["time_text"].alias("time_text"),
        F.array_join(F.transform("parts", lambda p: p["message"]), "").alias("message"),
        F.size("parts").alias("n_fragments"),
    )


def join_partial_lines(decoded: DataFrame, bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Rejoin messages the container runtime split, per file and stream.

    Within (path, stream), in time order to the nanosecond, a run of partial
    fragments plus the next final fragment is one record; an unclosed run at
    the end is a record too; stack-trace lines are not joined.  Output:
    ``path, stream, ts, time_text, message, n_fragments``.

    The record a fragment belongs to is the number of final fragments before
    it, a running count computed as a distributed prefix sum (see
    ``number_pieces``): one full shuffle by (path, stream, time slice), local
    assembly, and a second shuffle of only the pieces that cross a slice.  A
    busy file therefore spreads over its slices.  ``bucket`` sets the slice:
    a smaller one bounds the largest sort for a very busy file more tightly
    at the cost of more boundary pieces.
    """
    return assemble_pieces(number_pieces(fragments(decoded), bucket))


def unique_pods(pods: DataFrame) -> DataFrame:
    """One row per (namespace, pod).  A pod recreated under the same name may
    appear twice; one row's maps are kept whole, chosen deterministically."""
    both = F.struct("labels", "annotations")
    return pods.groupBy("namespace_name", "pod_name").agg(
        F.max_by(both, F.to_json(both)).alias("meta")
    ).select("namespace_name", "pod_name", "meta.labels", "meta.annotations")


def enrich_with_pods(lines: DataFrame, pods: DataFrame) -> DataFrame:
    """Left equi-join on namespace and pod: every line stays, unmatched ones
    with NULL maps.  Spark picks broadcast or sort-merge from the pod table's
    measured size, and adaptive execution splits a hot pod's partition."""
    return lines.join(unique_pods(pods), ["namespace_name", "pod_name"], "left")


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def merge_json_payload(df: DataFrame, message: str = "message") -> DataFrame:
    """When the whole message (ignoring surrounding white space) is a JSON
    object, its top-level keys become ``fields`` and the message is dropped."""
    parsed = let(
        _trim_ws(F.col(message)),
        lambda body: F.when(body.startswith("{") & body.endswith("}"), strict_json_map(body)),
    )
    return df.withColumn("fields", parsed).withColumn(
        message, F.when(F.col("fields").isNull(), F.col(message))
    )


def _named_groups(pattern: str) -> list[str]:
    return re.findall(r"\(\?<([A-Za-z][A-Za-z0-9]*)>", pattern)


def parsed_by_pattern(text: Column, pattern: str) -> Column:
    """The named groups of ``pattern`` as a map, or NULL when it does not match."""
    if pattern == "logfmt":
        keys = F.regexp_extract_all(text, F.lit(LOGFMT_PAIR), 1)
        vals = F.transform(
            F.regexp_extract_all(text, F.lit(LOGFMT_PAIR), 2),
            lambda v: F.regexp_replace(v, r'^"(.*)"$', "$1"),
        )
        entries = dedupe_entries(F.arrays_zip(keys.alias("key"), vals.alias("value")), "last")
        entries = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
        return F.when(F.size(keys) > 0, F.map_from_entries(entries))
    names = _named_groups(pattern)
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.regexp_extract(text, pattern, i)]
    return F.when(text.rlike(pattern), F.create_map(*pairs))


def apply_pod_parser(
    df: DataFrame, parsers: dict[str, str] = DEFAULT_PARSERS, message: str = "message"
) -> DataFrame:
    """Parse each message with the pattern its pod's annotation names.

    Matched messages move into ``parsed`` (a map) and the raw message is
    dropped, unless it holds more than the key=value pairs found in it.  Other
    rows keep ``parsed`` NULL and their message.
    """
    chosen = F.col("annotations")[PARSER_ANNOTATION]
    parsed = F.lit(None).cast("map<string,string>")
    covered = F.lit(True)
    for name, pattern in parsers.items():
        if pattern == "logfmt":
            covered = F.when(chosen == name, F.col(message).rlike(LOGFMT_LINE)).otherwise(covered)
        parsed = F.when(chosen == name, parsed_by_pattern(F.col(message), pattern)).otherwise(parsed)
    return df.withColumn("parsed", parsed).withColumn(
        message, F.when(F.col("parsed").isNull() | ~covered, F.col(message))
    )


def with_log_level(df: DataFrame, message: str = "message") -> DataFrame:
    """Level from the record's ``level`` field or its text: the message if it
    is still there, else ``fields['log']``."""
    existing = F.col("fields")["level"]
    text = F.coalesce(F.col(message), F.col("fields")["log"])
    return df.withColumn("level", log_level(existing, text))


def replace_key_dots(m: Column) -> Column:
    """``.`` becomes ``_`` in every key; where keys then collide one entry
    is kept.  A NULL map stays NULL."""
    entries = F.transform(
        F.map_entries(m),
        lambda e: F.struct(F.replace(e["key"], F.lit("."), F.lit("_")).alias("key"), e["value"].alias("value")),
    )
    return F.when(m.isNotNull(), F.map_from_entries(dedupe_entries(entries, keep="first")))
