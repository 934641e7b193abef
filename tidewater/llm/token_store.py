"""A token store with random access: directly addressable codes.

A shard keeps the ids of consecutive documents.  Every id is split into 8-bit
chunks: level 0 holds the lowest chunk of all ids, level 1 the next chunk of
those ids that have one, and so on.  Beside each level stands a bitmap that
says which of its ids continue, and a rank directory with the number of set
bits before every 512th bit.  Any token is found by following its bits from
level to level; nothing else has to be decoded.

Shard bytes: ``DAC1``, number of levels and, for each level, its number of
chunks (little-endian 32-bit); then per level chunks, bitmap and directory.
The shards are binary values of a Parquet table, so Spark commits them and any
file system that Spark reaches can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import text_bytes as tb
from tidewater.llm.token_ids import encoder, tokenizer_path, with_end
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

MAGIC = b"DAC1"
RANK_BITS = 512
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


def pack_ids(ids: np.ndarray) -> bytes:
    """The shard bytes of a list of ids."""
    rest, sizes, parts = ids.astype(np.uint32), [], []
    while not sizes or len(rest):
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        steps = np.concatenate(([0], np.cumsum(_BITS[bitmap], dtype=np.int64)))[: -1 : RANK_BITS // 8]
        sizes.append(len(rest))
        parts += [rest.astype(np.uint8).tobytes(), bitmap.tobytes(), steps.astype("<u4").tobytes()]
        rest = rest[more] >> np.uint32(8)
    return MAGIC + np.array([len(sizes), *sizes], "<u4").tobytes() + b"".join(parts)


class Shard:
    """Reads the shard bytes made by ``pack_ids``."""

    def __init__(self, raw: bytes):
        if raw[:4] != MAGIC:
            raise ValueError("not a token shard")
        count = int(np.frombuffer(raw, "<u4", 1, 4)[0])
        sizes = np.frombuffer(raw, "<u4", count, 8).tolist()
        at, self.levels = 8 + 4 * count, []
        for size in sizes:
            level = []
            for kind, items in ((np.uint8, size), (np.uint8, -(-size // 8)), ("<u4", -(-size // RANK_BITS))):
                level.append(np.frombuffer(raw, kind, items, at))
                at += level[-1].nbytes
            self.levels.append(level)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """One id, found through bitmaps and rank directories alone."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, bitmap, directory in self.levels:
            value |= int(chunks[i]) << shift
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = i // RANK_BITS
            before = _BITS[bitmap[block * RANK_BITS // 8 : byte]].sum() + _BITS[bitmap[byte] & ((1 << bit) - 1)]
            i, shift = int(directory[block]) + int(before), shift + 8
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            wide = chunks.astype(np.uint32)
            wide[np.unpackbits(bitmap, bitorder="little", count=len(chunks)).astype(bool)] |= values << np.uint32(8)
            values = wide
        return values


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode the whole texts of ``docs`` and write them to ``path`` by ascending ``doc_id``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal ``doc_id`` stay rows of their own, null ids come first, and
    an empty table gives an empty store.  Other columns are ignored.
    """
    file = tokenizer_path(tokenizer)
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("codes", T.BinaryType()),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for shard, (rows, data, offsets) in enumerate(tb.text_blocks(batches)):
            ids, bounds = with_end(*encoder(file).encode(data, offsets), end_id)
            doc_ids = rows.column("doc_id")
            one = pa.array([0, len(rows)], pa.int32())
            columns = [
                pa.array([part], pa.int32()),
                pa.array([shard], pa.int32()),
                pa.array([len(ids)], pa.int64()),
                pa.ListArray.from_arrays(one, doc_ids),
                pa.ListArray.from_arrays(one, pa.array(np.diff(bounds), pa.int64())),
                pa.array([pack_ids(ids)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    tb.map_texts(ordered, run, schema).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit values."""
    stored = spark.read.parquet(path)
    # Ids before each part from one row per part, before each shard within its part.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("of_part"))
    parts = parts.select("part", (F.sum("of_part").over(Window.orderBy("part")) - F.col("of_part")).alias("before_part"))
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    shards = stored.select("part", "shard", in_part.alias("in_part")).join(parts, "part")
    shards = shards.select("part", "shard", (F.col("before_part") + F.col("in_part")).alias("before_shard"))
    fields = "part int, shard int, in_shard long, n_tokens long, ids_crc32 long"
    schema = T.StructType([T.StructField("doc_id", stored.schema["doc_ids"].dataType.elementType), *T.DataType.fromDDL(fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                sizes = row.column("sizes").flatten().to_numpy()
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                raw = memoryview(Shard(row.column("codes")[0].as_py()).ids().astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                same = lambda name: pa.array(np.full(len(sizes), row.column(name)[0].as_py(), np.int32))
                columns = [row.column("doc_ids").flatten(), same("part"), same("shard"), pa.array(bounds[:-1]), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    documents = tb.map_texts(stored.select("part", "shard", "doc_ids", "sizes", "codes"), run, schema)
    return documents.join(shards, ["part", "shard"]).select(
        "doc_id", (F.col("before_shard") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of all documents and list them from the written shards."""
    path = run_folder(spark, "token_store")
    write_token_store(read_table(spark, tables_dir, "documents"), path)
    return read_token_store(spark, path)
