"""Pack tokenised documents into training sequences of fixed capacity.

The packing is planned on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are:

1. enumerate patterns of one to three lengths that fill a sequence exactly,
2. fit their repeat counts to the histogram by non-negative least squares,
3. round the counts down to what the histogram holds, and
4. pack the residual lengths best-fit, longest first, many equal ones at once.

Every piece then takes a place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import text_bytes as tb
from tidewater.llm.token_ids import encoder, tokenizer_path, with_end
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

CAPACITY = 2048
#: Second lengths tried for every first length of a three-piece pattern.
TRIPLES_PER_LENGTH = 24


def full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to three lengths (0: none) that add up to ``capacity``, all present."""
    lengths = np.flatnonzero(present)
    pairs = np.stack([lengths, capacity - lengths, np.zeros_like(lengths)], axis=1)
    shares = (np.arange(TRIPLES_PER_LENGTH) + 0.5) / TRIPLES_PER_LENGTH
    second = np.floor((capacity - lengths)[:, None] * shares).astype(np.int64)
    third = capacity - lengths[:, None] - second
    triples = np.stack([np.broadcast_to(lengths[:, None], second.shape), second, third], axis=2).reshape(-1, 3)
    rows = -np.sort(-np.concatenate((pairs, triples)), axis=1)
    rows = rows[(present[rows] | (rows == 0)).all(axis=1)]
    return np.unique(rows, axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least-squares repeat counts, by accelerated projected gradient steps."""
    size = len(histogram)
    used = lambda x: np.bincount(patterns.ravel(), weights=np.repeat(x, 3), minlength=size) * (np.arange(size) > 0)
    pull = lambda r: r[patterns].sum(axis=1)
    norm = np.ones(len(patterns))
    for _ in range(12):  # the largest eigenvalue gives the step
        norm = pull(used(norm))
        largest = np.linalg.norm(norm)
        norm /= largest
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - pull(used(y) - histogram) / (1.1 * largest))
        step = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y, x, momentum = new + (momentum - 1) / step * (new - x), new, step
    return x


def pack_best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: ``(lengths, repeats)`` of the sequences."""
    open_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    spaces = np.zeros(capacity + 1, bool)
    spaces[capacity] = True  # new sequences never run out
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            space = length + int(np.argmax(spaces[length:]))
            pattern, count = open_by_space[space].pop() if space < capacity or open_by_space[space] else ((), left)
            fit = min(space // length, left)
            filled = min(count, left // fit)
            if filled < count and space < capacity:
                open_by_space[space].append((pattern, count - filled))
            open_by_space[space - fit * length].append((pattern + (length,) * fit, filled))
            left -= filled * fit
            spaces[space] = space == capacity or bool(open_by_space[space])
            spaces[space - fit * length] = True
    return [x for groups in open_by_space.values() for x in groups]


def plan_packing(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` for all pieces counted in ``histogram[length]``."""
    left, plan = histogram.astype(np.int64).copy(), []
    patterns = full_patterns(left > 0, capacity)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths, needs = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            times = int(min(repeats[i], (left[lengths] // needs).min()))
            if times > 0:
                left[lengths] -= times * needs
                plan.append((tuple(patterns[i][patterns[i] > 0].tolist()), times))
    return plan + pack_best_fit(left, capacity)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into pieces of at most ``capacity``.

    A longer document's first piece takes the remainder, so all others are full.
    ``row_id`` tells the rows of ``docs`` apart, also those with equal ``doc_id``;
    ``ids`` holds the piece's ids as little-endian 32-bit numbers.
    """
    file = tokenizer_path(tokenizer)
    fields = T.DataType.fromDDL("row_id long, piece int, start long, length long, ids binary")
    schema = T.StructType([docs.schema["doc_id"], *fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches):
            ids, bounds = with_end(*encoder(file).encode(data, offsets), end_id)
            sizes = np.diff(bounds)
            counts = -(-sizes // capacity)
            document = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = (sizes - 1) % capacity + 1
            start = np.where(piece == 0, 0, first[document] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[document], capacity)
            at = (bounds[document] + start).tolist()
            raw = ids.astype("<u4").tobytes()
            cut = [raw[4 * a : 4 * (a + n)] for a, n in zip(at, length.tolist(), strict=True)]
            keys = rows.select(["doc_id", "row_id"]).take(pa.array(document))
            columns = [*keys.columns, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return tb.map_texts(docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), "text"), run, schema)


def pack_documents(
    spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns ``doc_id``, ``row_id``, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset``; ``whole_sequences`` joins them.  A null or empty text is ``end_id`` alone;
    repeated rows are packed as documents of their own; an empty table gives no
    rows.  Other columns are ignored.
    """
    folder = run_folder(spark, "token_pieces")  # Parquet takes half the room of a checkpoint
    token_pieces(docs, capacity, tokenizer, end_id).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most capacity rows
        histogram[row["length"]] = row["count"]

    # Each pattern's repeats take consecutive ranks of every length it holds.
    taken, sequences, slots = np.zeros(capacity + 1, np.int64), 0, []
    for lengths, repeats in plan_packing(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += repeats
            offset += length
        sequences += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    slot_keys = (slots[:, 0] << 48) + slots[:, 1]

    # Ranks within a length, counted in buckets so that a frequent length is spread out.
    buckets = int(histogram.sum() // 50_000) + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    ranked = pieces.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", F.crc32("ids"), "row_id")) - 1
    )
    sizes = pieces.groupBy("length", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    ranked = ranked.join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
    ranked = ranked.select(*[c for c in pieces.columns if c != "bucket"], (F.col("before") + F.col("rank")).alias("rank"))
    out = T.StructType([*ranked.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rank = rows.column("rank").to_numpy()
            slot = slots[np.searchsorted(slot_keys, (rows.column("length").to_numpy() << 48) + rank, "right") - 1]
            columns = [*rows.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return tb.map_texts(ranked, place, out)


def whole_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and all its ``ids``, from the pieces that ``pack_documents`` placed."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))


def sequence_packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of all documents stand in sequences of 2048, with a checksum of each piece."""
    packed = pack_documents(spark, read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
