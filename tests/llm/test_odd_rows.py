"""Every operator on nulls, empty texts, repeated rows and an empty table."""

import pytest

from tidewater.llm.language_id import fit_languages, identify_languages
from tidewater.llm.line_quality import clean_lines
from tidewater.llm.privacy import redact
from tidewater.llm.repeated_text import remove_repeats
from tidewater.llm.sequence_packing import pack_documents
from tidewater.llm.source_mixing import mix_report

ROWS = [(1, None, "a"), (2, "", None), (3, "\n \t", "b"), (4, "Über " * 300, "a"), (4, "Über " * 300, "a"), (None, "x", "b")]
OPERATORS = {
    "lines": clean_lines,
    "languages": lambda docs: identify_languages(docs, fit_languages(docs.selectExpr("*", "'en' AS lang"))),
    "repeats": remove_repeats,
    "packing": lambda docs: pack_documents(docs.sparkSession, docs),
    "mixing": lambda docs: mix_report(docs.sparkSession, docs),
    "privacy": redact,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(spark, name):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    assert OPERATORS[name](docs).count() == len(ROWS)
    assert OPERATORS[name](docs.where("false")).count() == 0
