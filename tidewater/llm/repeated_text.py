"""Remove byte strings that already occurred earlier in the corpus.

Strings of ``length`` bytes are told apart by refining buckets.  Every position
starts in the bucket of its 16-byte gram; pairing its bucket with the bucket of
a later offset gives the bucket of a longer string, and the refined buckets are
paired again until they stand for whole strings.

Moving all positions between machines would cost many times the corpus, so only
anchors travel.  The anchor of a string is its smallest 16-byte gram.  Equal
strings have equal anchors, and consecutive strings share one, so an anchor
stands for a short region of text:

1. anchors are bucketed by gram and refined by their whole region; a region seen
   earlier falls completely,
2. regions that agree with others only in part (the ends of a repeated passage)
   are compared byte by byte with the earlier ones of their gram; where a gram has
   many regions, they send the buckets of their strings instead, and each
   bucket's earliest place stays,
3. the found strings are cut out of the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import text_bytes as tb
from tidewater.sources.tables import read_table, stored_once

GRAM = 16
LENGTH = 100
#: Positions whose anchors are picked in one go; they share a word with the gram's bucket.
SPAN = 1 << 22
#: Every byte of a block takes some hundred bytes of hashes and positions.
BLOCK_BYTES = 1 << 17
#: Regions of a gram that are compared in pairs; more of them send their strings.
PAIRED = 32
PAIRS_AT_ONCE = 1 << 14

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_GRAM_FACTORS = np.array([0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def refine(buckets: np.ndarray, later: int) -> np.ndarray:
    """Pair each position's bucket with the bucket ``later`` positions on."""
    count = max(len(buckets) - later, 0)
    return tb.mix(buckets[:count] * _PAIR + buckets[later : later + count])


def string_buckets(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Buckets of the ``length``-byte strings at every position."""
    running, count = tb.running_hash(data), max(len(data) - GRAM + 1, 0)
    starts = np.arange(count)
    buckets, width = tb.span_hashes(running, starts, starts + GRAM), GRAM
    while width < length:
        step = min(width, length - width)
        buckets, width = refine(buckets, step), width + step
    return buckets


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes at every position, read as two 8-byte words."""
    count = len(data) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    words = np.ndarray(count + 8, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    grams = words[:count] * _GRAM_FACTORS[0]
    grams ^= grams >> np.uint64(32)
    words *= _GRAM_FACTORS[1]
    grams += words[8:]
    grams ^= grams >> np.uint64(29)
    grams *= _GRAM_FACTORS[2]
    return grams


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` consecutive ones, from those of half as many."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def find_anchors(grams: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings inside documents: the anchor's position, and the
    first and last start of the strings that it stands for."""
    width, found = length - GRAM + 1, []
    strings, low = offsets[-1] - length + 1, np.uint64((SPAN << 1) - 1)
    for base in range(0, max(strings, 0), SPAN):
        top = min(base + SPAN, strings)
        # High bits order by gram, low bits by position, so ties go to the left.
        keys = grams[base : top + width - 1] & ~low
        keys |= np.arange(len(keys), dtype=np.uint64)
        smallest = _sliding_smallest(keys, width)
        new = np.ones(top - base, bool)
        np.not_equal(smallest[1:], smallest[:-1], out=new[1:])
        new[offsets[(offsets >= base) & (offsets < top)] - base] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], top - base) - 1 + base
        anchor, first = (smallest[first] & low).astype(np.int64) + base, first + base
        last = np.minimum(last, offsets[tb.document_of(offsets, first) + 1] - length)
        inside = first <= last
        found.append((anchor[inside], first[inside], last[inside]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _keyed(docs: DataFrame) -> DataFrame:
    # The second key keeps rows apart that share an id but not their text.
    return docs.select("doc_id", F.hash("text").alias("version"), "text")


def _texts_with(docs: DataFrame, found: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """``doc_id``, ``version`` and ``text`` with the list ``found`` of the ``columns`` of its rows."""
    listed = found.groupBy("doc_id", "version").agg(F.collect_set(F.struct(*columns)).alias("found"))
    listed = listed.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    keyed = _keyed(docs)
    joined = keyed.join(listed, keyed["doc_id"].eqNullSafe(listed["_id"]) & (keyed["version"] == listed["_version"]), how)
    return joined.select("doc_id", "version", "text", "found")


def _half(length: int) -> int:
    """Strings that start at least this far before their gram hold as many bytes
    to its left; all others hold more than the rest of ``length`` to its right."""
    return (length - GRAM) // 2


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor: buckets of its gram and region, and the region's strings.

    ``left`` and ``right`` are short hashes of the gram with the bytes on that
    side that half of the strings share; null if the region has no such strings.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.DataType.fromDDL("version int, gram long, region long, left int, right int, before short, start int, strings short")])
    half = _half(length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches, block_bytes=BLOCK_BYTES):
            grams = gram_hashes(data)
            anchor, first, last = find_anchors(grams, offsets, length)
            if not len(anchor):
                continue
            running = tb.running_hash(data)
            region = tb.mix(tb.span_hashes(running, first, last + length) * _PAIR + (anchor - first).astype(np.uint64))
            has_left, has_right = anchor - first >= half, anchor - last < half
            begin, end = np.where(has_left, anchor - half, anchor), np.where(has_right, anchor + length - half + 1, anchor)
            sides = tb.span_hashes(running, begin, anchor + GRAM), tb.span_hashes(running, anchor, end)
            left, right = (x.astype(np.uint32).view(np.int32) for x in sides)
            document = tb.document_of(offsets, first)
            keys = rows.take(pa.array(document))
            columns = [
                keys.column("doc_id"),
                keys.column("version"),
                pa.array(grams[anchor].view(np.int64)),
                pa.array(region.view(np.int64)),
                pa.array(left, mask=~has_left),
                pa.array(right, mask=~has_right),
                pa.array((anchor - first).astype(np.int16)),
                pa.array((first - offsets[document]).astype(np.int32)),
                pa.array((last - first + 1).astype(np.int16)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return tb.map_texts(_keyed(docs), run, schema)


def region_strings(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bucket of every string in ``runs`` (``start``, ``strings``), read from its document."""
    schema = T.StructType([docs.schema["doc_id"], *T.DataType.fromDDL("version int, start int, bucket long")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches, block_bytes=BLOCK_BYTES):
            lists = rows.column("found")
            found = lists.flatten()
            counts = found.field("strings").to_numpy().astype(np.int64)
            document = np.repeat(np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), counts)
            start = np.repeat(found.field("start").to_numpy() - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            buckets = string_buckets(data, length)
            keys = rows.select(["doc_id", "version"]).take(pa.array(document))
            columns = [*keys.columns, pa.array(start.astype(np.int32)), pa.array(buckets[offsets[document] + start].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return tb.map_texts(_texts_with(docs, runs, ["start", "strings"]), run, schema)


def region_texts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``runs`` with the ``bytes`` that their strings cover, read from their documents."""
    schema = T.StructType([docs.schema["doc_id"], *T.DataType.fromDDL("version int, gram long, start int, strings int, before int, bytes binary")])
    own = schema.names[2:-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches, block_bytes=BLOCK_BYTES):
            lists = rows.column("found")
            found = lists.flatten()
            document = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            sizes = found.field("strings").to_numpy().astype(np.int64) + length - 1
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            taken = data[np.repeat(offsets[document] + found.field("start").to_numpy() - bounds[:-1], sizes) + np.arange(bounds[-1])]
            texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(taken)])
            keys = rows.select(["doc_id", "version"]).take(pa.array(document))
            yield pa.RecordBatch.from_arrays([*keys.columns, *(found.field(x) for x in own), texts], names=schema.names)

    return tb.map_texts(_texts_with(docs, runs, own), run, schema)


def _pairs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows inside consecutive groups of the given sizes, earlier row first."""
    first, found = np.cumsum(sizes) - sizes, [np.zeros((2, 0), np.int64)]
    for size in np.unique(sizes[sizes > 1]):
        at, (a, b) = first[sizes == size][:, None], np.triu_indices(size, 1)
        found.append(np.stack([(at + a).ravel(), (at + b).ravel()]))
    return tuple(np.concatenate(found, axis=1))


def later_parts(regions: DataFrame, length: int) -> DataFrame:
    """The strings that a region shares with an earlier one of its gram.

    Bytes that agree without a gap around the gram hold all strings that two
    regions share.
    """
    schema = T.StructType([regions.schema["doc_id"], *T.DataType.fromDDL("version int, start int, strings int")])
    place = ["doc_id", "version", "start"]
    groups = regions.groupBy("gram").agg(F.sort_array(F.collect_set(F.struct(*place, "strings", "before", "bytes"))).alias("found"))
    side = length - GRAM  # bytes that a string can have beside its gram

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            found = lists.flatten()
            start, strings, before = (found.field(x).to_numpy().astype(np.int64) for x in ("start", "strings", "before"))
            sizes = strings + length - 1
            after = sizes - before - GRAM
            # One row per region, with all grams in the same columns.
            aligned = np.zeros((len(found), length + side), np.uint8)
            column = np.repeat(side - before - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            aligned[np.repeat(np.arange(len(found)), sizes), column] = np.frombuffer(b"".join(found.field("bytes").to_pylist()), np.uint8)
            earlier, later = _pairs(lists.value_lengths().to_numpy())
            parts = [np.zeros((3, 0), np.int64)]
            for at in range(0, len(later), PAIRS_AT_ONCE):
                a, b = earlier[at : at + PAIRS_AT_ONCE], later[at : at + PAIRS_AT_ONCE]
                differ = np.ones((len(a), length + side + 2), bool)  # the outer columns end every match
                np.not_equal(aligned[a], aligned[b], out=differ[:, 1:-1])
                left = np.minimum(differ[:, side::-1].argmax(axis=1), np.minimum(before[a], before[b]))
                right = np.minimum(differ[:, length + 1 :].argmax(axis=1), np.minimum(after[a], after[b]))
                same = ~differ[:, side + 1 : length + 1].any(axis=1) & (left + right >= side)
                parts.append(np.stack([b, start[b] + before[b] - left, left + right - side + 1])[:, same])
            row, start, strings = np.unique(np.concatenate(parts, axis=1), axis=1)
            keys = [found.field(x).take(pa.array(row)) for x in place[:2]]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32))], names=schema.names)

    return tb.map_texts(groups.select("found"), run, schema)


def later_strings(strings: DataFrame) -> DataFrame:
    """The strings whose bucket has an earlier place.

    Tasks send one place per bucket, so a string that most documents share costs
    no more than a rare one.
    """
    place = F.struct("doc_id", "version", "start")
    first = strings.groupBy("bucket").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    found = strings.join(first.where(F.col("first") < F.col("last")).drop("last"), "bucket").where(place > F.col("first"))
    return found.select("doc_id", "version", "start", F.lit(1).alias("strings"))


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of strings that start earlier elsewhere: ``doc_id``, ``version`` of
    the text, ``start`` of the first string and the number of ``strings``."""
    place = F.struct("doc_id", "version", "start")
    of_gram, of_region = Window.partitionBy("gram"), Window.partitionBy("gram", "region")

    def shared(side: str) -> Column:
        of_side = Window.partitionBy("gram", side)
        return F.col(side).isNotNull() & (F.min("region").over(of_side) != F.max("region").over(of_side))

    anchors = anchor_rows(docs, length).repartition("gram").withColumn("seen", F.min(place).over(of_region) < place)
    met = anchors.withColumn("met", F.count("*").over(of_gram)).where("met > 1")
    judged = met.select("*", shared("left").alias("by_left"), shared("right").alias("by_right")).where("seen or by_left or by_right")
    # Only the strings on a shared side can be equal to strings of other regions.
    of_left = F.greatest(F.least(F.col("before") - _half(length) + 1, "strings"), F.lit(0))
    skipped = F.when(F.col("seen") | F.col("by_left"), 0).otherwise(of_left)
    count = F.when(F.col("seen") | F.col("by_right"), F.col("strings")).otherwise(of_left) - skipped
    runs = judged.select(
        "doc_id",
        "version",
        (F.col("start") + skipped).cast("int").alias("start"),
        count.cast("int").alias("strings"),
        F.when(~F.col("seen"), F.col("gram")).alias("gram"),
        F.when(~F.col("seen"), F.col("before") - skipped).cast("int").alias("before"),
        F.when(~F.col("seen"), F.sum((~F.col("seen")).cast("int")).over(of_gram)).alias("regions"),
    )
    # Read three times; as columns, these short runs take a fraction of their rows' size.
    runs = stored_once(runs, "repeated_text")
    found = runs.where("gram is null").select("doc_id", "version", "start", "strings")
    few = later_parts(region_texts(docs, runs.where(f"regions between 2 and {PAIRED}"), length), length)
    many = later_strings(region_strings(docs, runs.where(f"regions > {PAIRED}"), length))
    return found.unionByName(few).unionByName(many)


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Cut out every byte that a repeated string of ``length`` bytes covers.

    The earliest occurrence, by ``doc_id`` and position, stays.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (separate cuts), ``kept_sha256`` and, unless switched off, ``kept_bytes``,
    which may hold parts of characters.  Null and empty texts count no bytes.
    Rows equal in ``doc_id`` and ``text`` are one document and not compared with
    each other.  Other columns are ignored.
    """
    found = repeated_strings(docs, length)
    joined = _texts_with(docs, found, ["start", "strings"], "left")
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_bytes binary" * with_text
    schema = T.StructType([docs.schema["doc_id"], *T.DataType.fromDDL(fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches, block_bytes=BLOCK_BYTES):
            lists = rows.column("found")
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            found = lists.drop_null().flatten()
            at = np.repeat(offsets[:-1], counts) + found.field("start").to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, at, 1)
            np.add.at(change, at + found.field("strings").to_numpy() + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone & ~np.concatenate(([False], gone[:-1])) if len(gone) else gone
            edge = offsets[:-1][np.diff(offsets) > 0]
            opens[edge] = gone[edge]
            kept, bounds = data[~gone].tobytes(), np.concatenate(([0], np.cumsum(tb.sums_between(~gone, offsets)))).tolist()
            parts = [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [
                rows.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array(tb.sums_between(gone, offsets)),
                pa.array(tb.sums_between(opens, offsets)),
                pa.array([hashlib.sha256(x).hexdigest() for x in parts]),
            ]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())][: len(schema)], names=schema.names)

    return tb.map_texts(joined.select("doc_id", "text", "found"), run, schema)


def repeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 100 bytes take from every document."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), with_text=False)
