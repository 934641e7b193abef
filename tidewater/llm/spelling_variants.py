"""Group spelling variants: words one edit apart, led by the more frequent one.

Two words one edit apart share their first half or their second half, so words
are dealt to blocks by (length, half); a block holds words of two adjacent
lengths.  Inside a block one matrix product of letter counts gives the squared
distances of all its words.  One edit changes at most two letter counts by one,
so only pairs at a squared distance of at most two are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_root
from tidewater.sources.tables import read_table

WORD = "([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of one block that are compared at once; larger blocks are cut into tiles.
TILE = 1024
#: Letters compared at once, padding included.
MAX_CELLS = 1 << 20
LETTERS = 32


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_with_slips(docs: DataFrame, one_in: int = 97) -> DataFrame:
    """Every word of every text, about one in ``one_in`` of them with a letter left
    out: made-up slips, the same in every run, to group beside the real ones."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), 1)).alias("run"))
    runs = runs.select("doc_id", lower_ascii(F.col("run")).alias("run"))
    runs = runs.select("run", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run").cast("binary")).alias("h"))
    gap = F.pmod("h", F.char_length("run")).cast("int")
    slip = F.concat(F.substring("run", F.lit(1), gap), F.substring("run", gap + 2, F.char_length("run")))
    return runs.select(F.when(F.col("h") % one_in == 0, slip).otherwise(F.col("run")).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for long and frequent enough words."""
    words = words.where(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Each word once for each block it belongs to: as one of the shorter and as
    one of the longer words, by its first and by its second half."""
    length = F.char_length("word")
    keys = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.struct(shorter.alias("size"), F.lit(True).alias("first"), F.substring("word", F.lit(1), half).alias("half")))
        rest = shorter - half
        keys.append(F.struct(shorter.alias("size"), F.lit(False).alias("first"), F.substring("word", length - rest + 1, rest).alias("half")))
    return words.select("word", "n", F.explode(F.array(*keys)).alias("block"))


def _tiles(blocks: DataFrame, tile: int) -> DataFrame:
    """Cut large blocks into tiles of about ``tile`` words, and put each pair of
    tiles in a cell of its own; a block of one tile is one cell."""
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / tile).cast("int")
    rows = blocks.join(sizes, "block").select("word", "n", "block", tiles.alias("tiles"), F.pmod(F.xxhash64("word"), tiles).cast("int").alias("own"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return rows.select(
        F.col("block.size").alias("size"),
        F.col("block.first").alias("first"),
        F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        (F.col("own") <= F.col("other")).alias("low"),
        (F.col("own") >= F.col("other")).alias("high"),
        "word",
        "n",
    )


def _one_edit(letters: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs differ by exactly one inserted, deleted or replaced letter.
    ``letters`` holds a word per row, padded with zeros; ``b`` is not shorter than ``a``."""
    width = letters.shape[1]
    same = letters[a] == letters[b]
    start = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
    shift = sizes[b] - sizes[a]
    # behind the first difference, the rest must agree, moved by one if one is longer
    at = np.arange(width)
    moved = np.minimum(at + shift[:, None], width - 1)
    rest = letters[a] == np.take_along_axis(letters[b], moved, axis=1)
    behind = at >= (start + (shift == 0))[:, None]
    inside = at < sizes[a][:, None]
    return (start < sizes[b]) & (rest | ~behind | ~inside).all(axis=1)


def _compare(cells: pa.Table) -> pa.RecordBatch | None:
    """Near words inside whole cells, summed up for each word of each cell."""
    cell, low, high, first, size, n = (cells.column(c).to_numpy() for c in ("cell", "low", "high", "first", "size", "n"))
    words = cells.column("word").combine_chunks()
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    text = "".join(words.to_pylist())
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = np.zeros((len(words), sizes.max() + 1), np.uint16)
    letters[np.arange(letters.shape[1]) < sizes[:, None]] = codes
    word_of = np.repeat(np.arange(len(words)), sizes)
    counts = np.bincount(word_of * LETTERS + codes % LETTERS, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.float32)
    norms = (counts * counts).sum(axis=1)

    pairs, row = [], 0
    bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
    while row < len(bounds) - 1:  # several small cells share a product
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + TILE, "right")) - 1)
        part = slice(bounds[row], bounds[end])
        distance = norms[part, None] + norms[None, part] - 2 * (counts[part] @ counts[part].T)
        near = (distance <= 2) & (cell[part, None] == cell[None, part])
        pairs.append(np.stack(np.nonzero(near)) + bounds[row])
        row = end
    a, b = np.concatenate(pairs, axis=1)
    # once per pair: the shorter word before the longer, and across tiles only between them
    keep = (sizes[a] < sizes[b]) | ((sizes[a] == sizes[b]) & (a < b))
    keep &= (low[a] & high[b]) | (high[a] & low[b])
    keep &= sizes[a] == size[a]  # two of the longer words meet again in their own block
    a, b = a[keep], b[keep]
    edit = np.concatenate([_one_edit(letters, sizes, a[i : i + 50_000], b[i : i + 50_000]) for i in range(0, max(len(a), 1), 50_000)])
    a, b = a[edit], b[edit]
    # words that agree in both halves met by the first one already
    half = size[a] // 2
    again = ~first[a] & ((letters[a] == letters[b]) | (np.arange(letters.shape[1]) >= half[:, None])).all(axis=1)
    a, b = np.concatenate((a[~again], b[~again])), np.concatenate((b[~again], a[~again]))
    if not len(a):
        return None
    # rows of a cell are in order of their words, so the smaller row wins a tie
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    lead = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(a[lead])), pa.array(np.diff(np.append(lead, len(a)))), pa.array(-n[b[lead]]), words.take(pa.array(b[lead]))],
        names=["word", "n_near", "minus_n", "form"],
    )


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted cells, keeping the last, perhaps unfinished one for the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        cell = held.column("cell").to_numpy()
        if cell[0] == cell[-1]:
            continue
        whole = int(np.flatnonzero(cell != cell[-1])[-1]) + 1
        yield from _compare_in_parts(held.slice(0, whole))
        held = held.slice(whole)
    if held is not None and held.num_rows:
        yield from _compare_in_parts(held)


def _compare_in_parts(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """Whole cells, few enough at a time for their longest word."""
    cell = cells.column("cell").to_numpy()
    sizes = pc.utf8_length(cells.column("word")).to_numpy()
    bounds = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
    longest = np.maximum.reduceat(sizes, bounds[:-1])
    row = 0
    while row < len(longest):
        end, most = row + 1, longest[row]
        while end < len(longest) and (bounds[end + 1] - bounds[row]) * max(most, longest[end]) <= MAX_CELLS:
            most, end = max(most, longest[end]), end + 1
        found = _compare(cells.slice(bounds[row], bounds[end] - bounds[row]))
        if found is not None:
            yield found
        row = end


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """For each word of ``words`` (``word``, ``n``; no word twice) with a near one:
    ``n_near``, the number of words one edit away, and the most frequent of them
    as ``form`` with its ``form_n``; the first in code-point order wins ties."""
    spark = words.sparkSession
    cells = _tiles(_blocks(words), tile)
    cells = cells.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "size", "cell").sortWithinPartitions("size", "cell", "word")
    found = cells.mapInArrow(_near_words, "word string, n_near long, minus_n long, form string")
    best = F.min(F.struct("minus_n", "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))


def group_variants(words: DataFrame, lead: int = 2, tile: int = TILE) -> DataFrame:
    """Give each word of ``words`` (``word``, ``n``) the form it is a variant of.

    ``form`` is the most frequent near word, if it is at least ``lead`` (two or
    more) times as frequent, else null; ``root`` is where the forms lead in the
    end, the word itself without a form.  Also returned are ``n``, ``n_near``
    and ``form_n``.  Null words are left out; an empty table gives an empty one.
    """
    if lead < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in circles")
    shared_root(words.sparkSession)
    words = words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    found = words.join(near_words(words, tile), "word", "left")
    leads = F.col("form_n") >= lead * F.col("n")
    found = found.select(
        "word",
        F.when(leads, F.col("form")).alias("form"),
        F.when(leads, F.col("form_n")).alias("form_n"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    ).checkpoint()
    # each pass doubles the steps taken; a step doubles n at least, so few passes do
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not steps.where("moved").head(1):
            break
        steps = steps.drop("moved")
    return found.join(steps.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_words(words_with_slips(read_table(spark, tables_dir, "documents"))))
