"""Section token counts against the tokenizer's own offsets."""

import os

import pytest
from tokenizers import Tokenizer

from tidewater.llm.section_tokens import count_section_tokens, section_tokens_job


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_lines_of_all_documents_add_up(spark, sf001, tokenizer):
    found = {r["doc_id"]: r["n"] for r in section_tokens_job(spark, sf001).groupBy("doc_id").sum("n_tokens").toDF("doc_id", "n").collect()}
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert found == {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in rows}


def test_rules_on_given_sections(spark, tokenizer):
    text = "Unbelievable weather\n\n  in Zürich, isn't it?\nYes"
    spans = [(0, 4), (4, 20), (20, 30), (30, 500), (9, 9)]
    docs = spark.createDataFrame([(1, text, spans), (2, "", []), (3, None, None)], "doc_id long, text string, sections array<struct<start:int,end:int>>")
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    for rule, place in (("first", lambda a, b: a), ("last", lambda a, b: b - 1)):
        got = [r["n_tokens"] for r in count_section_tokens(docs, rule).orderBy("section").collect()]
        assert got == [sum(a <= place(*o) < b for o in offsets) for a, b in spans]
    split = [r["n_tokens"] for r in count_section_tokens(docs, "split").orderBy("section").collect()]
    assert sum(split[:4]) == pytest.approx(len(offsets)) and any(x % 1 for x in split)
    with pytest.raises(ValueError):
        count_section_tokens(docs, "middle")


def test_odd_texts_as_lines(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n"), (4, "a\n\nb"), (4, "a\n\nb"), (None, "x")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["section"], r["n_bytes"], r["n_tokens"]) for r in count_section_tokens(docs).collect())
    assert [r[:3] for r in rows] == [(0, 0, 1), (1, 0, 0), (2, 0, 0), (3, 0, 1), (3, 1, 0), (4, 0, 2), (4, 0, 2), (4, 1, 1), (4, 1, 1), (4, 2, 1), (4, 2, 1)]
    assert count_section_tokens(docs.limit(0)).count() == 0
