"""Text statistics against plain counts over every text."""

import re

from tidewater.llm import line_quality


def plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    places, repeated = {}, set()
    for at, window in enumerate(windows):
        places.setdefault(window, []).append(at)
    for found in places.values():
        if len(found) > 1:
            repeated.update(at + i for at in found for i in range(8))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_same_as_plain_counts(spark, odd, data_root):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for folder in (odd, f"{data_root}/sf0.001"):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = {r.doc_id: r for r in line_quality.line_quality_job(spark, folder).collect()}
        assert len(found) == len(docs)
        for doc in docs:
            row = found[doc.doc_id]
            assert tuple(row[c] for c in columns) == plainly(doc.text), doc.doc_id
            assert not (row.base_failed and row.kept)
