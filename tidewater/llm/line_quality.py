"""Line-first cleaning: judge every line, drop the failing ones, then reject
documents that lose too much text.

Lines are the ``\\n``-separated parts of a text that hold a word.  A line fails
if it is

* navigation: several entries divided by ``|``,
* symbol clutter: many of ``# * $ % & | < >`` for its number of words,
* shouting: as many exclamation marks as half its words, three at least,
* stuttering: half of its words or more repeat the word before,
* boilerplate: it holds one of ``BOILERPLATE``,
* unpunctuated: a fragment of at most ``short_words`` words that ends without
  closing punctuation, in a text of several lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.llm import text_bytes as tb
from tidewater.sources.tables import read_table

#: Phrases of page furniture and licence notices, in lower case.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "enable javascript",
    "licensed under",
    "privacy policy",
    "released under the",
    "sign up for our newsletter",
    "terms of use",
)
SYMBOLS = b"#*$%&|<>"
CLOSING = b".!?:;)]}\"'"

STATISTICS = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField(name, T.LongType()) for name in ("n_lines", "n_lines_removed", "n_bytes_removed")]
)


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def _boilerplate_at(data: np.ndarray) -> np.ndarray:
    """Positions of boilerplate phrases, whatever their case."""
    lower, found = data.tobytes().lower(), []
    for phrase in BOILERPLATE:
        at = lower.find(phrase.encode())
        while at >= 0:
            found.append(at)
            at = lower.find(phrase.encode(), at + 1)
    return np.array(found, np.int64)


def _repeated_words(hashes: np.ndarray, document: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a ``width``-word window found twice or more in their document."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    windows = tb.window_hashes(hashes, width)
    if len(windows):
        at = np.flatnonzero(document[: len(windows)] == document[width - 1 :])
        keys = windows[at] ^ tb.mix(document[at].astype(np.uint64))
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = at[counts[inverse] > 1]
        covered[repeated] += 1
        np.subtract.at(covered, repeated + width, 1)
    return np.cumsum(covered[:-1]) > 0


def _judge(data: np.ndarray, offsets: np.ndarray, max_lost: float, short_words: int) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics per document, and the start, end and failure of every line."""
    n = len(offsets) - 1
    starts, ends = tb.word_bounds(data, offsets)
    document = tb.document_of(offsets, starts)
    running = tb.running_hash(data)
    solid, first_byte = ~tb.IS_SPACE[data], (data & 0xC0) != 0x80
    n_words = np.bincount(document, minlength=n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data)) if len(line_starts) else line_starts
    # a line's own text stops before its line break
    text_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends
    first_word = np.searchsorted(starts, line_starts)
    words = np.searchsorted(starts, line_ends) - first_word
    real = words > 0
    line_starts, line_ends, text_ends, first_word, words = (x[real] for x in (line_starts, line_ends, text_ends, first_word, words))
    line_document = tb.document_of(offsets, line_starts)
    n_lines = np.bincount(line_document, minlength=n)
    keys = tb.span_hashes(running, line_starts, text_ends) ^ tb.mix(line_document.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    distinct_lines = np.bincount(line_document[first], minlength=n)

    per_line = lambda mask: tb.sums_between(mask, line_starts, line_ends)
    symbols = _members(SYMBOLS)[data]
    last = data[ends[first_word + words - 1] - 1] if len(words) else np.zeros(0, np.uint8)
    bars, shouts = per_line(data == ord("|")), per_line(data == ord("!"))
    failed = (bars >= 3) & (4 * bars >= words)
    failed |= (4 * per_line(symbols) >= words) & (per_line(symbols) >= 3)
    failed |= (2 * shouts >= words) & (shouts >= 3)
    word_keys = tb.span_hashes(running, starts, ends)
    echoes = np.concatenate(([False], (word_keys[1:] == word_keys[:-1]) & (document[1:] == document[:-1]))) if len(words) else real
    failed |= (2 * tb.sums_between(echoes, first_word, first_word + words) >= words) & (words >= 4)
    failed |= (words <= short_words) & ~(_members(CLOSING)[last] | (last >= 0x80)) & (n_lines[line_document] > 1)
    hits = np.searchsorted(line_starts, _boilerplate_at(data), "right") - 1
    failed[hits[hits >= 0]] = True

    of_lines = lambda values: np.bincount(line_document, weights=values, minlength=n).astype(np.int64)
    repeated = np.bincount(document[_repeated_words(word_keys, document, 8)], minlength=n)
    base_failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    lost, lengths = of_lines(failed * (line_ends - line_starts)), np.diff(offsets)
    return {
        "n_words": n_words,
        "word_chars": tb.sums_between(solid & first_byte, offsets),
        "n_symbols": tb.sums_between(symbols, offsets),
        "n_dup_lines": n_lines - distinct_lines,
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= max_lost * lengths),
        "n_lines": n_lines,
        "n_lines_removed": of_lines(failed),
        "n_bytes_removed": lost,
    }, line_starts, line_ends, failed


def clean_lines(docs: DataFrame, max_lost: float = 0.5, short_words: int = 2, with_text: bool = True) -> DataFrame:
    """Clean each document of ``docs`` (``doc_id``, ``text``) line by line.

    Returns one row per input row: ``doc_id``, the statistics, ``kept`` (false
    if the document has under 20 words, if over 30 % of its words repeat in
    8-word windows, or if over ``max_lost`` of its bytes fell with failing
    lines) and, unless switched off, ``clean_text`` without the failing lines.

    Null and empty texts count no words and are not kept; their clean text is
    empty.  Repeated rows are judged alike.  Other columns are ignored.
    """
    key = docs.schema["doc_id"]
    schema = T.StructType([key, *STATISTICS, *([T.StructField("clean_text", T.StringType())] if with_text else [])])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches):
            found, starts, ends, failed = _judge(data, offsets, max_lost, short_words)
            columns = [rows.column("doc_id"), *(pa.array(v) for v in found.values())]
            if with_text:
                keep = np.ones(len(data) + 1, np.int8)
                for a, b in zip(starts[failed], ends[failed], strict=True):
                    keep[a:b] = 0
                keep = keep[:-1].astype(bool)
                sizes = np.concatenate(([0], np.cumsum(tb.sums_between(keep, offsets))))
                clean = pa.Array.from_buffers(
                    pa.large_string(), len(rows), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[keep])]
                )
                columns.append(clean.cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return tb.map_texts(docs.select("doc_id", "text"), run, schema)


def line_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return clean_lines(read_table(spark, tables_dir, "documents"), with_text=False)
