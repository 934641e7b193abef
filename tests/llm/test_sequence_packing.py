"""Packed sequences hold every token of every row."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.sequence_packing import pack_documents, sequence_packing_job, whole_sequences
from tidewater.llm.token_ids import encoder, tokenizer_path


def test_sequences_give_back_the_ids_of_rows_with_one_doc_id(spark):
    texts = ["one two three " * 40, "four five " * 9, "six"]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    packed = pack_documents(spark, docs, capacity=64)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in whole_sequences(packed).collect()}
    rows = {}
    for r in packed.orderBy("row_id", "piece").collect():
        rows.setdefault(r["row_id"], []).extend(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tolist())
    encode = lambda t: encoder(tokenizer_path(None)).encode(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0].tolist()
    assert sorted(rows.values()) == sorted([*encode(t), 0] for t in texts)
    assert max(map(len, sequences.values())) <= 64


def test_pieces_are_those_of_the_tokenizer(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in sequence_packing_job(spark, odd).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc_id, found in pieces.items():
        start = 0
        for number, r in enumerate(sorted(found, key=lambda r: r.piece)):
            own = np.array(ids[doc_id][start : start + r.length], "<u4")
            assert (r.piece, r.start, r.ids_crc32) == (number, start, zlib.crc32(own.tobytes()))
            start += r.length
        assert start == len(ids[doc_id])
        # only longer documents are cut, and only their first piece may be short
        assert all(r.length == 2048 for r in found if r.piece > 0) and (len(found) == 1) == (start <= 2048)
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(map(len, ids.values()))
    assert len(places) <= 1.02 * total / 2048 + 1
