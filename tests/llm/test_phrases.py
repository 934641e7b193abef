"""Phrases against plain counts of all their occurrences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import phrases, quotient_filter


def plainly(docs, min_count, top, max_words=5):
    found, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for at in range(len(words) - size + 1):
                    found[lang][tuple(words[at : at + size])] += 1
    out = []
    for lang, f in found.items():
        rows, absorbed = [], Counter()
        for p, a in f.items():
            if a >= min_count:
                for size in range(2, len(p)):
                    for at in range(len(p) - size + 1):
                        absorbed[p[at : at + size]] = max(absorbed[p[at : at + size]], a)
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and absorbed[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(11)
    words = ["the", "The", "of", "élan", "ÉLAN", "new", "york", "a-b", "(x", "\x00", "york\x85city", "rare%d"]
    text = lambda n: "".join((w % rng.randint(0, 99) if "%" in w else w) + rng.choice("    \t.,\n\r") for w in rng.choices(words, range(12, 0, -1), k=n))
    docs = [(text(rng.randint(0, 60)), rng.choice(("en", "de", None, "und"))) for _ in range(300)]
    docs += [("New York City Hall now", "en")] * 30 + [("one two three four five six seven", "fr")] * 12 + [(None, "en"), ("", None), ("alone", None)]
    return docs + [("to be or not to be " * 5_000, "en")]


@pytest.mark.parametrize("top, numbered", [(2000, phrases.MAX_NUMBERED), (7, phrases.MAX_NUMBERED), (2000, 0)])
def test_same_as_counting_everything(spark, monkeypatch, top, numbered):
    monkeypatch.setattr(phrases, "MAX_NUMBERED", numbered)
    docs = made_up_texts()
    found = phrases.find_phrases(spark.createDataFrame(docs, "text string, lang string"), min_count=10, top=top)
    expected = plainly(docs, 10, top)
    assert sorted(map(tuple, found.collect())) == expected
    assert any(" ".join(("one", "two", "three", "four", "five")) in row for row in expected)


def test_job_on_odd_rows(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang").collect()]
    found = sorted(map(tuple, phrases.phrases_job(spark, odd).collect()))
    assert found == plainly(docs, 100, 2000) and found


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


@pytest.mark.parametrize("shard_bits, id_bytes", [(0, 8), (7, 8), (13, 8), (0, 3), (7, 3), (13, 3)])
def test_filters_lose_nothing(shard_bits, id_bytes):
    rng = np.random.default_rng(2)
    rows = rng.choice(rng.integers(0, 1 << (8 * id_bytes - 1), (3000, 3), np.uint64), 9000)
    rows[:9] = rows[0]
    rows[:600, 1:] = rows[0, 1:]
    # two made-up entries with one address
    entries = [np.append(n, n[:1] + np.uint64(i > 0)) for i, n in enumerate(quotient_filter.permute(list(rows.T), id_bytes))]
    counts = rng.integers(1, 400, len(entries[0]))
    expected = Counter()
    for row, n in zip(zip(*(e.tolist() for e in entries)), counts.tolist()):
        expected[row] += n
    packed = list(quotient_filter.pack(*quotient_filter.add_up(entries, counts), shard_bits, id_bytes))
    found = {}
    for shard, data in packed:
        numbers, n = quotient_filter.unpack(data, 3, shard, shard_bits, id_bytes)
        found |= dict(zip(zip(*(e.tolist() for e in numbers)), n.tolist()))
    assert found == expected
    assert all(np.array_equal(a, b) for a, b in zip(quotient_filter.permute(quotient_filter.permute(list(rows.T), id_bytes), id_bytes), rows.T))
