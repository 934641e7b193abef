"""Count the tokens of sections without encoding them one by one.

A text is encoded once, as a whole, so its ids are those that training sees.
The place of every token in the text is then joined with the sections' bounds.
A token that crosses a bound is allocated by an explicit rule:

* ``first``: to the section that holds its first byte,
* ``last``: to the section that holds its last byte,
* ``split``: to all sections it touches, in proportion to its bytes there.

With each rule the counts of adjoining sections add up to the count of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.llm import text_bytes as tb
from tidewater.llm.token_ids import encoder, tokenizer_path
from tidewater.sources.tables import read_table

RULES = ("first", "last", "split")


def tokens_before(bounds: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens allocated to the bytes before each bound; ``ends`` of all tokens, ascending."""
    if rule == "last":
        return np.searchsorted(ends, bounds, "right")
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    if rule == "first":
        return np.searchsorted(starts, bounds, "left")
    return np.interp(bounds, np.concatenate(([0], ends)), np.arange(len(ends) + 1))


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of every line; a line ends behind its ``\\n``."""
    breaks = np.flatnonzero(data == 10)
    document = np.concatenate((np.arange(len(offsets) - 1), tb.document_of(offsets, breaks)))
    starts = np.concatenate((offsets[:-1], breaks + 1))
    order = np.lexsort((starts, document))
    document, starts = document[order], starts[order]
    last = np.append(document[1:] != document[:-1], True)
    return document, starts, np.where(last, offsets[document + 1], np.append(starts[1:], 0))


def listed_bounds(sections: pa.ListArray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end byte of sections given by characters; bounds beyond the text end with it."""
    counts = np.array([len(x) if x is not None else 0 for x in sections.to_pylist()], np.int64)
    document, found = np.repeat(np.arange(len(counts)), counts), sections.drop_null().flatten()
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(characters, offsets)
    place = lambda name: characters[np.clip(first[document] + found.field(name).to_numpy(), first[document], first[document + 1])]
    return document, place("start"), place("end")


def count_section_tokens(docs: DataFrame, rule: str = "first", tokenizer: str | None = None) -> DataFrame:
    """Tokens of each section of each text: ``doc_id``, ``section`` (from 0),
    ``n_bytes`` and ``n_tokens``.

    The sections are those of the column ``sections``, an array of structs with
    ``start`` and ``end`` in characters, end exclusive, which may overlap or leave
    gaps; without that column they are the lines.  A null text counts as an empty
    one, which is a single line without tokens.  Repeated rows are counted each.
    Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    file, listed = tokenizer_path(tokenizer), "sections" in docs.columns
    number = T.DoubleType() if rule == "split" else T.LongType()
    fields = T.DataType.fromDDL("section int, n_bytes long")
    schema = T.StructType([docs.schema["doc_id"], *fields, T.StructField("n_tokens", number)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tb.text_blocks(batches):
            ids, _ = encoder(file).encode(data, offsets)
            ends = np.cumsum(encoder(file).id_bytes[ids])
            document, start, end = listed_bounds(rows.column("sections"), data, offsets) if listed else line_bounds(data, offsets)
            first = np.searchsorted(document, np.arange(len(rows)))
            tokens = tokens_before(end, ends, rule) - tokens_before(start, ends, rule)
            section = (np.arange(len(document)) - first[document]).astype(np.int32)
            columns = [rows.column("doc_id").take(pa.array(document)), pa.array(section), pa.array(end - start), pa.array(tokens)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return tb.map_texts(docs.select("doc_id", "text", *["sections"] * listed), run, schema)


def section_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return count_section_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
