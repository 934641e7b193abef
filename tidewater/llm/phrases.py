"""Phrases whose words stand together more often than chance explains.

Three passes over the texts count words, pairs of frequent words, and longer
phrases all of whose pairs are frequent; no phrase can be frequent otherwise.
Frequent words are numbered, so that an n-gram packs into few bytes; only if there
are too many of them to send to every task do their hashes stay.  Which hashes and
pairs are frequent reaches the next pass as a bitmap of fixed size: a wrong bit only
has a rare phrase counted, which is then left out.
Each task counts its n-grams in quotient filters, and the filters of a shard are
merged in one place.  Everything is counted for each language apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import quotient_filter as qf
from tidewater.llm import text_bytes as tb
from tidewater.session import shared_root
from tidewater.sources.tables import read_table

#: Characters at which a phrase ends.
BREAKS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
BITMAP_BITS = 26
BLOCK_BYTES = 4 << 20
#: N-grams that a task holds before it writes them to filters, and that a shard gets about.
ENTRIES = 1 << 20
MIN_SHARD_BITS = 7
#: Up to so many frequent words (32 MB of hashes) are numbered.
MAX_NUMBERED = 1 << 22
NUMBER_BYTES = 3
#: More shards need longer addresses than a number has.
MAX_NUMBERED_SHARD_BITS = 8 * NUMBER_BYTES - qf.MIN_SLOT_BITS
#: Spreads the numbers, so that their top bits differ too; odd, so that they stay distinct.
_SPREAD, _NUMBERS = np.uint64(0x9E3779), np.uint64((1 << 8 * NUMBER_BYTES) - 1)

# A-Z become a-z, breaks become line breaks; only space and tab divide words otherwise.
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[list(BREAKS)] = 10


def _word_ids(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Id and piece of every word, its start and end, its text's language, and the bytes as read.

    The id is a hash of word and language; words of one piece have no break between them."""
    text = _READ[data]
    starts, ends = tb.word_bounds(text, offsets)
    document = tb.document_of(offsets, starts)
    langs = pc.fill_null(rows.column("lang").cast(pa.string()), NO_LANGUAGE).dictionary_encode()
    codes = [hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in langs.dictionary.to_pylist()]
    lang = langs.indices.to_numpy()[document]
    ids = tb.mix(tb.span_hashes(tb.running_hash(text), starts, ends) ^ np.frombuffer(b"".join(codes), np.uint64)[lang])
    return ids, np.cumsum(text == 10)[starts] + document, starts, ends, langs.dictionary.take(pa.array(lang)), text


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``id`` and count ``n``; a row without a word counts all of a language."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches, block_bytes=BLOCK_BYTES):
            ids, _, starts, ends, langs, text = _word_ids(rows, data, offsets)
            if not len(ids):
                continue
            found, first, counts = np.unique(ids, return_index=True, return_counts=True)
            # words and what stands between them, by turns
            bounds = np.column_stack((starts, ends)).ravel().astype(np.int64)
            strings = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)])
            totals = langs.value_counts()
            none = pa.nulls(len(totals))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([langs.take(pa.array(first)), totals.field("values")]),
                    pa.concat_arrays([strings.take(pa.array(2 * first)).cast(pa.large_string()).cast(pa.string()), none.cast(pa.string())]),
                    pa.concat_arrays([pa.array(found.view(np.int64)), none.cast(pa.int64())]),
                    pa.concat_arrays([pa.array(counts), totals.field("counts")]),
                ],
                names=["lang", "word", "id", "n"],
            )

    found = tb.map_texts(docs.select("text", "lang"), run, "lang string, word string, id long, n long")
    return found.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _bitmap(addresses: DataFrame) -> np.ndarray:
    """A bitmap of 2 ** BITMAP_BITS bits with those set that the ``address`` column names."""
    bit = F.col("address").bitwiseAND((1 << BITMAP_BITS) - 1)
    words = addresses.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(address & 63 AS int))").alias("bit"))
    words = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint8)


def _is_set(bits: np.ndarray, addresses: np.ndarray) -> np.ndarray:
    at = (addresses & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _pair_address(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return tb.mix(a ^ tb.mix(b + np.uint64(1)))


def _numbers_of(hashes: np.ndarray, numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word by its place in the sorted hashes, and whether it is there."""
    at = np.minimum(np.searchsorted(numbered, hashes), len(numbered) - 1)
    return (at.astype(np.uint64) * _SPREAD) & _NUMBERS, numbered[at] == hashes


def _count_ngrams(
    docs: DataFrame, widths: tuple[int, ...], identify: Callable, may_join: Callable | None, min_count: int, shard_bits: int, id_bytes: int
) -> DataFrame:
    """``ids`` and count ``a`` of the n-grams of ``widths`` found ``min_count`` times.
    ``identify`` gives the ids of hashed words and whether each can be frequent, and
    ``may_join`` tells from two arrays of ids which neighbours can be."""

    def filters(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for width, parts in held.items():
            entries = [np.concatenate(numbers) for numbers in zip(*(e for e, _ in parts), strict=True)]
            packed = list(qf.pack(*qf.add_up(entries, np.concatenate([c for _, c in parts])), shard_bits, id_bytes))
            if packed:
                shards, data = zip(*packed, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width] * len(packed), pa.int32()), pa.array(shards, pa.int32()), pa.array(data, pa.binary())], names=["width", "shard", "filter"]
                )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {width: [] for width in widths}, 0
        for rows, data, offsets in tb.text_blocks(batches, block_bytes=BLOCK_BYTES):
            hashes, piece, *_ = _word_ids(rows, data, offsets)
            if not len(hashes):
                continue
            ids, known = identify(hashes)
            joined = (piece[1:] == piece[:-1]) & known[1:] & known[:-1]
            if may_join:
                joined &= may_join(ids[:-1], ids[1:])
            for width in widths:
                runs = joined[: max(0, len(ids) - width + 1)].copy()
                for i in range(1, width - 1):
                    runs &= joined[i : i + len(runs)]
                at = np.flatnonzero(runs)
                held[width].append(qf.add_up(qf.permute([ids[at + i] for i in range(width)], id_bytes), np.ones(len(at), np.int64)))
                size += len(held[width][-1][1])
            if size >= ENTRIES:
                yield from filters(held)
                held, size = {width: [] for width in widths}, 0
        if size:
            yield from filters(held)

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        width, shard = (k.as_py() for k in key)
        parts = [qf.unpack(packed.as_py(), width, shard, shard_bits, id_bytes) for packed in rows.column("filter")]
        entries, counts = qf.add_up([np.concatenate(n) for n in zip(*(e for e, _ in parts), strict=True)], np.concatenate([c for _, c in parts]))
        often = counts >= min_count
        ids = np.column_stack(qf.permute([numbers[often] for numbers in entries], id_bytes)).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * width), pa.array(ids.ravel()))
        return pa.table({"ids": lists, "a": counts[often]})

    found = tb.map_texts(docs.select("text", "lang"), count, "width int, shard int, filter binary")
    return found.groupBy("width", "shard").applyInArrow(merge, "ids array<long>, a long")


def _parts_of(ids: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    of_width = lambda width: F.transform(F.sequence(F.lit(1), F.size(ids) - width + 1), lambda at: F.slice(ids, at, width))
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.size(ids) - 1), of_width)))


def find_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``).

    A phrase has 2 to ``max_words`` words between two breaks and occurs ``a`` >=
    ``min_count`` times.  Cut in two parts that occur ``l`` and ``r`` times among the
    language's ``n`` words, it scores 1000 * a * n / (l * r), rounded down; its
    weakest cut counts.  A phrase is left out if one that contains it occurs at
    least ``absorbed`` percent as often.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    Null texts are empty; texts without a language share ``und``; every row
    counts, repeated ones too.  An empty table gives no phrases.  Words are told
    apart by 64-bit hashes.  A text is read whole by one task, which needs about
    30 times its size in memory.
    """
    spark = docs.sparkSession
    shared_root(spark)
    words = count_words(docs).where((F.col("n") >= min_count) | F.col("word").isNull()).checkpoint()
    totals, words = words.where("word IS NULL").select("lang", "n"), words.where("word IS NOT NULL")
    total = totals.agg(F.sum("n")).first()[0] or 0
    shard_bits = max(MIN_SHARD_BITS, (total // ENTRIES).bit_length())

    if words.count() <= MAX_NUMBERED and shard_bits <= MAX_NUMBERED_SHARD_BITS:
        id_bytes, hashes = NUMBER_BYTES, words.select("id").toArrow().column("id").to_numpy().view(np.uint64)
        numbered = spark.sparkContext.broadcast(np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64))
        identify = lambda hashes: _numbers_of(hashes, numbered.value)

        @F.arrow_udf("long")
        def number(ids: pa.Array) -> pa.Array:
            return pa.array(identify(ids.to_numpy().view(np.uint64))[0].view(np.int64))

        words = words.withColumn("id", number("id")).checkpoint()
    else:
        id_bytes, frequent = 8, spark.sparkContext.broadcast(_bitmap(words.select(F.col("id").alias("address"))))
        identify = lambda hashes: (hashes, _is_set(frequent.value, hashes))
    pairs = _count_ngrams(docs, (2,), identify, None, min_count, shard_bits, id_bytes).checkpoint()
    phrases = pairs
    if max_words > 2:

        @F.arrow_udf("long")
        def address(first: pa.Array, second: pa.Array) -> pa.Array:
            return pa.array(_pair_address(first.to_numpy().view(np.uint64), second.to_numpy().view(np.uint64)).view(np.int64))

        linked = spark.sparkContext.broadcast(_bitmap(pairs.select(address(F.col("ids")[0], F.col("ids")[1]).alias("address"))))
        of_frequent_pairs = lambda a, b: _is_set(linked.value, _pair_address(a, b))
        longer = _count_ngrams(docs, tuple(range(3, max_words + 1)), identify, of_frequent_pairs, min_count, shard_bits, id_bytes)
        phrases = pairs.union(longer).checkpoint()

    ids, size = F.col("ids"), F.size("ids")
    inside = phrases.where(size > 2).select(F.explode(_parts_of(ids)).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    kept = phrases.join(inside, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))).drop("longer")

    spelled = kept.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("ids", "lang", F.array_join(F.col("words.word"), " ").alias("phrase")).join(totals, "lang")

    counts = phrases.union(words.select(F.array("id"), "n"))
    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice(ids, F.lit(1), F.col("k")), "right": F.slice(ids, F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right").join(spelled, "ids")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n"), "below": wide("l") * wide("r")})
    scored = cuts.groupBy("ids", "lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language in all documents."""
    return find_phrases(read_table(spark, tables_dir, "documents"))
