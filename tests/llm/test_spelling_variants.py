"""Spelling variants against a comparison of every word with its possible edits."""

import random
import re
import zlib
from collections import Counter

import pytest

from tidewater.llm import spelling_variants


def plainly(counts):
    """Word -> (form, root, n, n_near, form_n), by trying all edits of each word."""
    letters = sorted({c for word in counts for c in word})
    forms, out = {}, {}
    for word, n in counts.items():
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        near = (near - {word}) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        out[word] = len(near)
    for word, n_near in out.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out[word] = (forms[word], root, counts[word], n_near, counts[forms[word]] if forms[word] else None)
    return out


def grouped(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("tile", [spelling_variants.TILE, 7])
def test_same_as_trying_all_edits(spark, tile):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))): rng.choice((3, 4, 8, 20, 50)) for _ in range(1500)}
    words |= {"x" * 3000: 3, "x" * 3001: 9, "x" * 1500 + "y" + "x" * 1500: 40, "alone": 5}
    docs = spark.createDataFrame(list(words.items()), "word string, n int")
    expected = plainly(words)
    assert grouped(spelling_variants.group_variants(docs, tile=tile)) == expected
    assert max(len(expected[w][1]) for w in expected) == 3001 and any(expected[f[0]][0] for f in expected.values() if f[0])


def test_empty_tables_and_lead(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    words = spelling_variants.count_words(spelling_variants.words_with_slips(docs))
    assert spelling_variants.group_variants(words).collect() == []
    with pytest.raises(ValueError):
        spelling_variants.group_variants(words, lead=1)


def test_job_on_odd_rows(spark, odd):
    counts = Counter()
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(counts) > 1000
    assert grouped(spelling_variants.spelling_variants_job(spark, odd)) == plainly(counts)
