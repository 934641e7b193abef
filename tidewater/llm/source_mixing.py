"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of a source form one stream, document after document, cut into blocks
of a fixed length.  The mix is a list of slots in output shards.  For each shard
the number of slots per source is drawn at random from what the targets still
leave open, so all draws together hit the targets.  A source's slots walk
through its blocks in a pseudorandom order, once per pass, and the drawn block
indexes are joined to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import text_bytes as tb
from tidewater.session import shared_root
from tidewater.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 2048
#: Smaller sources use shorter blocks, so that their share is met as closely.
BLOCKS_AT_LEAST = 2000
SLOTS_PER_SHARD = 8192


def share_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> list[float]:
    """Words each source should give: the total by repeating weights, no source
    above ``max_passes`` times its size; the excess goes to the others by weight."""
    open_, left = dict(enumerate(islice(cycle(weights), len(sizes)))), float(sum(sizes))
    targets = [0.0] * len(sizes)
    while open_:
        unit = left / sum(open_.values())
        full = [i for i, weight in open_.items() if unit * weight > max_passes * sizes[i]]
        for i in full or list(open_):
            targets[i] = float(max_passes * sizes[i]) if full else unit * open_[i]
            left -= targets[i]
            del open_[i]
    return targets


def shuffled_index(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each index:
    a four-round Feistel network, walked on while it leaves the range."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, 4, np.uint64)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (tb.mix(right + key) & mask)
        out[todo] = left << half | right
        todo = out >= size
    return out.astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text_hash`` and ``size``, the number of words, per row."""
    keyed = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
    schema = T.StructType([*(keyed.schema[c] for c in ("doc_id", "source", "text_hash")), T.StructField("size", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches):
            starts, _ = tb.word_bounds(data, offsets)
            sizes = np.bincount(tb.document_of(offsets, starts), minlength=len(rows)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in schema.names[:3]), pa.array(sizes)], names=schema.names)

    return tb.map_texts(keyed, run, schema)


def plan_sources(sized: DataFrame, weights: tuple[int, ...], max_passes: int) -> pd.DataFrame:
    """One row per source: sizes, target, block length, blocks and draws.

    Sources are named corpora, so their list is small enough for the driver.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    plan = pd.DataFrame({"number": range(len(rows)), "source": [r["source"] for r in rows]})
    plan["source_size"] = [r["size"] for r in rows]
    plan["target"] = share_targets([r["size"] for r in rows], weights, max_passes)
    plan["buckets"] = [r["docs"] // 1_000 + 1 for r in rows]
    plan["block_words"] = np.clip(plan.source_size // BLOCKS_AT_LEAST, 1, BLOCK_WORDS)
    plan["blocks"] = -(-plan.source_size // plan.block_words)
    passes = plan.target / plan.source_size.where(plan.source_size > 0, 1)
    plan["draws"] = np.minimum(np.rint(passes * plan.blocks), max_passes * plan.blocks).astype(np.int64)
    return plan


def draw_blocks(spark: SparkSession, plan: pd.DataFrame, seed: int) -> DataFrame:
    """The slots of the mix: ``shard``, ``number`` of the source, ``block``."""
    rng, left, rows = np.random.default_rng(seed), plan.draws.to_numpy().copy(), []
    drawn, shard = np.zeros_like(left), 0
    while left.sum():
        counts = rng.multivariate_hypergeometric(left, min(SLOTS_PER_SHARD, int(left.sum())), method="marginals")
        rows += [(shard, i, int(drawn[i]), int(counts[i]), int(plan.blocks[i])) for i in np.flatnonzero(counts).tolist()]
        left, drawn, shard = left - counts, drawn + counts, shard + 1

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                draw = np.arange(row.first, row.first + row.count_)
                lap = draw // row.blocks
                block = np.concatenate(
                    [shuffled_index(draw[lap == i] % row.blocks, row.blocks, seed * 1_000_003 + row.number * 31 + int(i)) for i in np.unique(lap)]
                )
                yield pd.DataFrame({"shard": row.shard, "number": row.number, "block": block})

    counts = spark.createDataFrame(rows, "shard long, number int, first long, count_ long, blocks long")
    return counts.mapInPandas(run, "shard long, number int, block long")


def place_documents(spark: SparkSession, sized: DataFrame, plan: pd.DataFrame) -> DataFrame:
    """Give every document its ``start`` in its source's stream of words.

    Positions are summed within hash buckets and over bucket totals, so that no
    source has to pass through one task.
    """
    fields = "number int, source string, source_size long, target double, buckets long, block_words long"
    columns = ["number", "source", "source_size", "target", "buckets", "block_words"]
    sources = spark.createDataFrame([tuple(x) for x in plan[columns].astype(object).itertuples(index=False)], fields)
    same = sized["source"].eqNullSafe(sources["source"])
    placed = sized.join(F.broadcast(sources), same).drop(sources["source"])  # one row per source
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), "buckets"))
    totals = placed.groupBy("number", "bucket").agg(F.sum("size").alias("of_bucket"))
    before = F.sum("of_bucket").over(Window.partitionBy("number").orderBy("bucket")) - F.col("of_bucket")
    within = Window.partitionBy("number", "bucket").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(totals.select("number", "bucket", before.alias("before")), ["number", "bucket"])
    return placed.withColumn("start", F.col("before") + F.col("within")).drop("bucket", "buckets", "before", "within")


def drawn_parts(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """Join drawn blocks to the documents they overlap: one row per document and
    block with ``from_word``, ``to_word`` and ``copies``."""
    copies = slots.groupBy("number", "block").agg(F.count("*").alias("copies"))
    last = F.floor((F.col("start") + F.col("size") - 1) / F.col("block_words"))
    parts = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("block_words")), last)))
    edge = F.col("block") * F.col("block_words") - F.col("start")
    parts = parts.withColumn("from_word", F.greatest(edge, F.lit(0)))
    parts = parts.withColumn("to_word", F.least(edge + F.col("block_words"), F.col("size")))
    return parts.join(copies, ["number", "block"])


def _prepared(spark: SparkSession, sized: DataFrame, weights, max_passes, seed) -> tuple[DataFrame, DataFrame]:
    shared_root(spark)
    sized = sized.withColumn("source", F.col("source").cast("string")).checkpoint()
    plan = plan_sources(sized, weights, max_passes)
    placed = place_documents(spark, sized, plan)
    return placed, drawn_parts(placed, draw_blocks(spark, plan, seed))


def mix_report(
    spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 17
) -> DataFrame:
    """How much of every document the mix takes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source and ``taken`` words, repeats
    counted.  Texts without words are never taken; a null source is a source of
    its own, last in order.  The same rows give the same mix whatever their
    order.  Other columns are ignored.
    """
    placed, parts = _prepared(spark, count_words(docs), weights, max_passes, seed)
    taken = parts.groupBy("number", "start").agg(F.sum(F.col("copies") * (F.col("to_word") - F.col("from_word"))).alias("taken"))
    # Documents with words never share a start; those without take nothing.
    found = placed.join(taken, ["number", "start"], "left")
    words = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return found.select("doc_id", "size", "source_size", "target", words.alias("taken"))


def mix_documents(
    spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 17
) -> DataFrame:
    """The mixed corpus: the taken parts of the documents, with all columns of ``docs``.

    A document drawn as a whole comes back as it is, once per copy; from one
    drawn in part come its drawn runs of words.  Rows that are equal in
    ``doc_id`` and ``text`` count as one document.
    """
    sized = count_words(docs).dropDuplicates(["doc_id", "text_hash"])
    _, parts = _prepared(spark, sized, weights, max_passes, seed)
    runs = parts.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("from_word", "to_word", "copies"))).alias("runs"))
    runs = runs.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("runs").alias("_runs"))
    single = docs.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"])
    joined = single.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    joined, names = joined.drop("_id", "_hash", "_text_hash"), docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches):
            starts, _ = tb.word_bounds(data, offsets)
            first, raw = np.searchsorted(starts, offsets), data.tobytes()
            source_row, texts = [], []
            for i, runs_ in enumerate(rows.column("_runs").to_pylist()):
                # A run starts at its first word and reaches up to the next run's.
                bounds = np.append(starts[first[i] : first[i + 1]], offsets[i + 1])
                bounds[0] = offsets[i]
                for copy in range(max(r["copies"] for r in runs_)):
                    open_ = None
                    for r in [*runs_, None]:
                        inside = r is not None and r["copies"] > copy
                        if inside and open_ and open_[1] == r["from_word"]:
                            open_[1] = r["to_word"]
                            continue
                        if open_:
                            source_row.append(i)
                            texts.append(raw[bounds[open_[0]] : bounds[open_[1]]].decode())
                        open_ = [r["from_word"], r["to_word"]] if inside else None
            out = rows.take(pa.array(source_row, pa.int64()))
            columns = [pa.array(texts, pa.string()) if c == "text" else out.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return tb.map_texts(joined, run, docs.schema)


def source_mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source and report what is taken of each."""
    return mix_report(spark, read_table(spark, tables_dir, "documents"))
