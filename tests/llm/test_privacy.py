"""Words that give a person away are removed wherever they stand."""

import hashlib
import re

from tidewater.llm.privacy import privacy_job, redact


def test_telling_name_is_removed_in_every_text(spark):
    # Made up for the test: a person, an address and filler texts.
    filler = "plain words without any meaning " * 5
    texts = [f"Quillon wrote from q@example.org on day {day}. {filler} Later QUILLON left." for day in ("one", "two", "three", "four")]
    texts += ["Nobody but Quillon knew; Quillonson did not."] + [f"{filler} number {i} wrote on one day from here" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert clean[0] == f"<term> wrote from <email> on day one. {filler} Later <term> left."
    assert clean[4] == "Nobody but <term> knew; Quillonson did not."
    assert all(clean[i] == texts[i] for i in range(5, len(texts)))


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda text, digits: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda text, digits: all(int(part) <= 255 for part in text.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda text, digits: 14 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def test_personal_data_is_found_as_by_plain_patterns(spark, odd, data_root):
    for folder in (odd, f"{data_root}/sf0.001"):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = {r.doc_id: r for r in privacy_job(spark, folder).collect()}
        assert len(found) == len(docs)
        some = 0
        for doc in docs:
            spans = []
            for order, (kind, (pattern, holds)) in enumerate(KINDS.items()):
                for m in re.finditer(pattern, doc.text or ""):
                    if holds(m[0], re.sub("[^0-9]", "", m[0])):
                        spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
            row, text = found[doc.doc_id], ",".join(span for *_, span in sorted(spans))
            assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), (doc.doc_id, text)
            assert [row[f"n_{kind}"] for kind in KINDS] == [sum(o == i for _, o, _ in spans) for i in range(4)]
            some += bool(spans)
        assert some
