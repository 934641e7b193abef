"""Common lines against a plain count, and an index that takes documents back."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import common_lines, cuckoo_filter

SCHEMA = "doc_id long, text string, n_lines string"


def key_of(line):
    stripped = line.strip(" \t\n\x0b\x0c\r")
    return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)


def plainly(texts, min_docs=10):
    lines = [(text or "").split("\n") for text in texts]
    found = Counter(key for of_text in lines for key in {key_of(line) for line in of_text} - {""})
    stay = [[line for line in of_text if found[key_of(line)] < min_docs] for of_text in lines]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(lines, stay, strict=True)]


def made_up_texts():
    texts = [None, "", "\n\n", " \t\n", "É common \nÉ COMMON", "é common"] + ["Hello\n  hello \r\nown %d" % i for i in range(12)]
    texts += ["É Common\n\x0bSHARED line\x0c\n" + "x" * i for i in range(9)] + ["shared LINE\nshared line"] + ["nine"] * 9 + ["ten"] * 10
    return texts + ["line\n" * 30_000 + "own"]


def rows(spark, texts):
    return spark.createDataFrame([(i, text, "kept out") for i, text in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("max_filter_bytes", [common_lines.MAX_FILTER_BYTES, 0])
def test_same_lines_as_a_plain_count(spark, tmp_path, max_filter_bytes):
    texts = made_up_texts()
    docs = rows(spark, texts)
    index = common_lines.update_index(spark, str(tmp_path / "index"), added=docs)
    found = common_lines.drop_common_lines(docs, index, max_filter_bytes=max_filter_bytes).orderBy("doc_id").collect()
    assert [(r["n_lines"], r["n_dropped"], r["text"]) for r in found] == plainly(texts)


def test_deleting_what_was_added_gives_the_same_index(spark, tmp_path):
    texts = made_up_texts()
    docs = rows(spark, texts)
    first, more = docs.where("doc_id < 25"), docs.where("doc_id >= 25")
    one = common_lines.update_index(spark, str(tmp_path / "one"), added=first)
    two = common_lines.update_index(spark, str(tmp_path / "two"), old=one, added=more)
    three = common_lines.update_index(spark, str(tmp_path / "three"), old=two, deleted=more)
    cleaned = lambda docs, index: [r["text"] for r in common_lines.drop_common_lines(docs, index).orderBy("doc_id").collect()]
    assert cleaned(first.union(more), two) == [text for *_, text in plainly(texts)]
    assert cleaned(first, three) == cleaned(first, one) == [text for *_, text in plainly(texts[:25])]
    counts = lambda index: sorted(tuple(r) for r in spark.read.parquet(f"{index}/keys").where("n_docs > 0").select("h1", "h2", "n_docs").collect())
    assert counts(one) == counts(three) != counts(two)


def test_empty_table(spark, tmp_path):
    docs = rows(spark, [])
    index = common_lines.update_index(spark, str(tmp_path / "index"), added=docs)
    assert common_lines.drop_common_lines(docs, index).collect() == []
    some = common_lines.drop_common_lines(rows(spark, ["a\nb"]), index).collect()
    assert [(r["text"], r["n_dropped"]) for r in some] == [("a\nb", 0)]


def test_job_on_odd_rows(spark, odd):
    found = common_lines.common_lines_job(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = plainly([r["text"] for r in docs])
    assert Counter(map(tuple, found)) == Counter(
        (r["doc_id"], n, dropped, hashlib.sha256(text.encode()).hexdigest()) for r, (n, dropped, text) in zip(docs, expected, strict=True)
    )


def test_filter_holds_and_forgets_keys():
    rng = np.random.default_rng(1)
    h1, h2 = rng.integers(-(1 << 63), 1 << 63, (2, 20_000))
    table = cuckoo_filter.new_filter(10_000)
    assert cuckoo_filter.insert(table, h1[:10_000], h2[:10_000])
    assert cuckoo_filter.contains(table, h1[:10_000], h2[:10_000]).all()
    assert not cuckoo_filter.contains(table, h1[10_000:], h2[10_000:]).any()
    cuckoo_filter.remove(table, h1[:4_000], h2[:4_000])
    assert not cuckoo_filter.contains(table, h1[:4_000], h2[:4_000]).any()
    assert cuckoo_filter.contains(table, h1[4_000:10_000], h2[4_000:10_000]).all()
    cuckoo_filter.remove(table, h1[4_000:10_000], h2[4_000:10_000])
    assert not table.any()
    assert not cuckoo_filter.insert(cuckoo_filter.new_filter(0), h1[:9], h2[:9])
