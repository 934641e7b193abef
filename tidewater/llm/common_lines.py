"""Lines that many documents share, counted so that documents can come and go.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A line index is a folder with two Parquet tables:

* ``keys``: every key as two 64-bit hashes, with the number of documents that
  hold it: the exact reference counts;
* ``filters``: for each shard of the keys a cuckoo filter of those found in at
  least ``min_docs`` documents.  Keys of the index that a filter takes for common
  by mistake are listed beside it, so it never errs on an indexed document.

``update_index`` makes a new index from an old one and the documents that were
added or deleted.  Deleting what was added gives back the index as it was.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import cuckoo_filter
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

MIN_DOCS = 10
KEYS_PER_SHARD = 500_000
#: Filters up to this size go to every task; beyond it, lines are joined with the keys.
MAX_FILTER_BYTES = 32 << 20
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MARKS = T.ArrayType(T.BooleanType())
FILTER_SCHEMA = "shard int, slots binary, mistaken binary"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key_hashes(lines: Column) -> Column:
    """Two independent hashes of each line's key; null for lines without a key."""

    def of(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        key = F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
        return F.when(key != "", F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))

    return F.transform(lines, of)


def count_keys(docs: DataFrame) -> DataFrame:
    """``h1``, ``h2`` and ``n``, the number of rows of ``docs`` that hold the key."""
    distinct = F.array_compact(F.array_distinct(_key_hashes(_lines(F.col("text")))))
    return docs.select(F.explode(distinct).alias("key")).groupBy("key.h1", "key.h2").agg(F.count(F.lit(1)).alias("n"))


def _shard(shards: int) -> Column:
    return F.pmod(F.col("h2"), F.lit(shards)).cast("int").alias("shard")


def _filters(keys: DataFrame, old: DataFrame, min_docs: int) -> DataFrame:
    """Bring each shard's filter up to date with its keys' counts."""

    def bring_up(shard: tuple, of_keys: pa.Table, of_old: pa.Table) -> pa.Table:
        h1, h2, before, after = (of_keys.column(c).to_numpy() for c in ("h1", "h2", "n_before", "n_docs"))
        is_in, was_in = after >= min_docs, before >= min_docs
        slots, done = None, False
        if of_old.num_rows:
            slots = np.frombuffer(of_old.column("slots")[0].as_py(), np.uint32).reshape(-1, cuckoo_filter.SLOTS).copy()
            cuckoo_filter.remove(slots, h1[was_in & ~is_in], h2[was_in & ~is_in])
            if is_in.sum() <= 0.9 * slots.size:
                done = cuckoo_filter.insert(slots, h1[is_in & ~was_in], h2[is_in & ~was_in])
        room = int(is_in.sum())
        while not done:
            slots = cuckoo_filter.new_filter(room)
            done, room = cuckoo_filter.insert(slots, h1[is_in], h2[is_in]), 2 * room + 1
        mistaken = (after > 0) & ~is_in & cuckoo_filter.contains(slots, h1, h2)
        pairs = np.column_stack((h1[mistaken], h2[mistaken]))
        return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32()), "slots": [slots.tobytes()], "mistaken": [pairs.tobytes()]})

    return keys.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(bring_up, FILTER_SCHEMA)


def update_index(
    spark: SparkSession, path: str, old: str | None = None, added: DataFrame | None = None, deleted: DataFrame | None = None, min_docs: int = MIN_DOCS
) -> str:
    """Write to ``path`` the index ``old`` (none: an empty one) with the documents
    of ``added`` counted and those of ``deleted``, which it must hold, taken out.

    ``old`` stays as it is, so an update that broke off can be run again.
    Every row of ``added`` is a document, repeated ones too.  ``min_docs`` must
    stay the same over an index's versions.
    """
    count = lambda docs, sign: count_keys(docs).select("h1", "h2", F.lit(0).cast("long").alias("n_before"), (sign * F.col("n")).alias("n_docs"))
    parts = [count(docs, sign) for docs, sign in ((added, 1), (deleted, -1)) if docs is not None]
    if old:
        parts.append(spark.read.parquet(f"{old}/keys").where("n_docs > 0").select("h1", "h2", F.col("n_docs").alias("n_before"), "n_docs"))
    if not parts:
        raise ValueError("an index needs documents or an older index")
    keys = parts[0]
    for part in parts[1:]:
        keys = keys.union(part)
    if len(parts) > 1:
        keys = keys.groupBy("h1", "h2").agg(F.sum("n_before").alias("n_before"), F.sum("n_docs").alias("n_docs"))
    keys.write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")

    filters = spark.read.parquet(f"{old}/filters") if old else spark.createDataFrame([], FILTER_SCHEMA)
    needed, shards = -(-keys.count() // KEYS_PER_SHARD), filters.count()
    if not 0 < needed <= shards:  # other shards: build all filters anew
        shards, filters = max(1, needed), filters.limit(0)
    _filters(keys.withColumn("shard", _shard(shards)), filters, min_docs).write.parquet(f"{path}/filters")
    return path


def _common_by_filter(spark: SparkSession, filters: DataFrame):
    """A function from key hashes to whether each line is common, by the filters of all shards."""
    rows = sorted(filters.collect(), key=lambda r: r["shard"])
    tables = [np.frombuffer(r["slots"], np.uint32).reshape(-1, cuckoo_filter.SLOTS) for r in rows]
    sizes = np.array([len(t) for t in tables], np.int64)
    mistaken = np.frombuffer(b"".join(r["mistaken"] for r in rows), np.int64).reshape(-1, 2)
    shared = spark.sparkContext.broadcast((np.concatenate(tables), np.cumsum(sizes) - sizes, sizes - 1, {*map(tuple, mistaken.tolist())}))

    @F.arrow_udf(MARKS)
    def common(keys: pa.Array) -> pa.Array:
        slots, base, mask, wrong = shared.value
        known = keys.flatten()
        real = known.is_valid().to_numpy(zero_copy_only=False)
        h1, h2 = (part.to_numpy() for part in known.drop_null().flatten())
        shard = h2 % len(base)
        hit = cuckoo_filter.contains(slots, h1, h2, base[shard], mask[shard])
        if wrong:
            for i in np.flatnonzero(hit):
                hit[i] = (int(h1[i]), int(h2[i])) not in wrong
        marks = np.zeros(len(known), bool)
        marks[real] = hit
        ends = np.concatenate(([0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(marks))

    return common


@F.arrow_udf(MARKS)
def _marks(sizes: pa.Array, positions: pa.Array) -> pa.Array:
    """``sizes`` marks for each row, set at the row's positions."""
    ends = np.concatenate(([0], np.cumsum(sizes.to_numpy(zero_copy_only=False)))).astype(np.int32)
    marks = np.zeros(ends[-1], bool)
    marks[positions.flatten().to_numpy() + ends[positions.value_parent_indices().to_numpy()]] = True
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(marks))


def _mark_by_join(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Mark common lines by joining them with the exact counts.  Equal texts are
    joined once; a line that very many texts hold is a skewed key of a plain
    join, which Spark splits."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumns({"_t1": F.xxhash64(text), "_t2": F.xxhash64(F.lit(1), text)})
    lines = docs.dropDuplicates(["_t1", "_t2"]).select("_t1", "_t2", F.posexplode(_key_hashes(_lines(F.col("text")))).alias("_at", "_key"))
    found = lines.select("_t1", "_t2", "_at", "_key.h1", "_key.h2").join(keys.select("h1", "h2"), ["h1", "h2"])
    found = found.groupBy("_t1", "_t2").agg(F.collect_list("_at").alias("_found"))
    none = F.array().cast("array<int>")
    return docs.join(found, ["_t1", "_t2"], "left").withColumn(
        "_common", _marks(F.size(_lines(F.col("text"))), F.coalesce("_found", none))
    ).drop("_t1", "_t2", "_found")


def drop_common_lines(docs: DataFrame, index: str, min_docs: int = MIN_DOCS, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``docs`` without the lines that ``index`` counts in ``min_docs`` documents or more.

    All columns stay, those named like the new ones excepted: ``text`` holds the
    remaining lines joined by ``\\n``, ``n_lines`` the number of lines before and
    ``n_dropped`` of those dropped.  Null and empty texts are one empty line, which
    is never common.  Repeated rows are treated alike; an empty table stays
    empty.  A text's lines are handled together in one task, so a text must fit
    in its memory several times.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = docs.select(*names)
    filters = spark.read.parquet(f"{index}/filters")
    size = filters.agg(F.sum(F.octet_length("slots") + F.octet_length("mistaken"))).first()[0]
    if size is None:
        marked = docs.withColumn("_common", F.transform(_lines(F.col("text")), lambda line: F.lit(False)))
    elif size <= max_filter_bytes:
        marked = docs.withColumn("_common", _common_by_filter(spark, filters)(_key_hashes(_lines(F.col("text")))))
    else:
        marked = _mark_by_join(docs, spark.read.parquet(f"{index}/keys").where(F.col("n_docs") >= min_docs))
    lines, common = _lines(F.col("text")), F.col("_common")
    return marked.select(
        *[c for c in names if c != "text"],
        F.array_join(F.filter(lines, lambda line, i: ~F.get(common, i)), "\n").alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(common, lambda c: c)).cast("long").alias("n_dropped"),
    )


def common_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all documents' lines and drop the common ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = update_index(spark, run_folder(spark, "common_lines"), added=docs)
    return drop_common_lines(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
