"""Whole texts as byte arrays: the vectorised helpers of the text operators.

Spark hands each task Arrow batches; these functions view the text column of a
batch as one byte array with document offsets and work on all its documents at
once.  Words are maximal runs of bytes other than space and ``\\t``-``\\r``.
A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
ROWS_PER_BATCH = 1000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def map_texts(rows: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` for rows that hold texts: the default batch of 10,000 rows
    would keep tens of megabytes of text several times in memory."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return rows.mapInArrow(releasing_memory(run), schema)


def releasing_memory(run: Callable) -> Callable:
    """``run``, giving freed memory back to the machine when it has done all batches.

    Python workers live on for later tasks, and their allocators would keep what the
    largest task needed.
    """

    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc's, for numpy's arrays
            trim(0)

    return run_and_release


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row slices of about ``block_bytes`` of text.

    Yields ``(rows, data, offsets)``: document ``i`` of ``rows`` is
    ``data[offsets[i]:offsets[i + 1]]``.  A text is never cut; one that is
    longer than a block gets a block of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
            end = min(max(end, row + 1), len(texts))
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def document_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The document each byte position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def sums_between(values: np.ndarray, bounds: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds, or from each bound to its end."""
    running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    if ends is None:
        return np.diff(running[bounds])
    return running[ends] - running[bounds]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross documents."""
    solid = ~IS_SPACE[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    before[inner] = False
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    after[inner - 1] = False
    return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible xor-shift-multiply mix)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(kind: str, factor: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` gets the hash of any span."""
    terms = _BYTE_CODES[data]
    terms *= _power("up", _BASE, len(data))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to its end; equal bytes give
    equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * _power("down", _BASE_INVERSE, len(running))[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive hashes, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * _BASE + hashes[i : i + count]
    return mix(out)
