"""Repeated strings against a search through all strings, one after the other."""

import hashlib
import random

from tidewater.llm import repeated_text


def brute_gone(texts, length):
    """For each byte of each text, whether a string that started earlier covers it."""
    seen, removed = set(), []
    for text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            if string in seen:
                gone[at : at + length] = [True] * length
            seen.add(string)
        removed.append(gone)
    return removed


def brute_removed(texts, length):
    """Bytes of each text under a string that started earlier."""
    return [sum(gone) for gone in brute_gone(texts, length)]


def made_up_texts(count, seed=5):
    """Random letters around one shared line, which is sometimes longer than a string."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    line = letters(130)
    return [letters(rng.randint(0, 150)) + line[rng.choice((0, 20, 45)) : rng.choice((90, 120, 130))] + letters(rng.randint(0, 150)) for _ in range(count)]


def test_shared_line_with_other_text_around(spark):
    texts = made_up_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_removed"] for r in repeated_text.remove_repeats(docs).collect()}
    expected = brute_removed(texts, 100)
    assert [found[i] for i in range(len(texts))] == expected and sum(map(bool, expected)) > 50


def test_equal_strings_are_reduced_before_they_meet(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(20))), "doc_id long, text string")
    assert "partial_min(struct(doc_id" in repeated_text.repeated_strings(docs)._jdf.queryExecution().toString()


def test_passages_of_few_texts_are_compared_without_sending_their_strings(spark, monkeypatch):
    sent, region_strings = [], repeated_text.region_strings

    def recorded(docs, runs, length):
        sent.append(runs.count())
        return region_strings(docs, runs, length)

    monkeypatch.setattr(repeated_text, "region_strings", recorded)
    texts = [text for seed in range(40) for text in made_up_texts(8, seed)]
    random.Random(1).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(repeated_text.remove_repeats(docs.union(docs.limit(50))).distinct().collect())
    gone = brute_gone(texts, 100)
    kept = ["".join(c for c, out in zip(text, cut, strict=True) if not out) for text, cut in zip(texts, gone, strict=True)]
    spans = [sum(out and not before for out, before in zip(cut, [False, *cut], strict=False)) for cut in gone]
    expected = [(i, sum(gone[i]), spans[i], hashlib.sha256(kept[i].encode()).hexdigest()) for i in range(len(texts))]
    assert [(r["doc_id"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows] == expected
    assert sum(map(any, gone)) > 50 and sent == [0]
