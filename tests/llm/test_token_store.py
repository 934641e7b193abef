"""Stored token ids against the tokenizer itself."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm import token_store


def test_same_as_encoding_every_text(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected, start = [], 0
    for row in sorted(docs, key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_store_job(spark, odd).collect())) == expected


def test_any_token_is_read_alone():
    ids = np.random.default_rng(4).choice([0, 2, 127, 128, 300, 16_383, 16_384, 50_000, 3_000_000], 5_000)
    shard = token_store.Shard(token_store.pack_ids(ids))
    assert shard.ids().tolist() == ids.tolist()
    for at in (0, 1, 63, 64, 511, 512, 2_047, 4_999):
        assert shard[at] == ids[at]
