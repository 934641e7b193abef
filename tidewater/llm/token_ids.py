"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never joins a word with the white space after it, so a text can
be cut there without changing a single id.  Each task encodes every distinct
piece once and looks the others up, which is several times faster than encoding
the running text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from tidewater.llm import text_bytes as tb

DEFAULT_FILE = "byte_bpe_50k.json"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# An added token such as <|endoftext|> must stay whole, so no cut before a bar.
_MARK = np.zeros(256, bool)
_MARK[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "|"]] = True


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@lru_cache(2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; its memory is reused from batch to batch."""
    return _encoder(path)


class Encoder:
    """Encodes blocks of texts; remembers up to ``remembered`` pieces."""

    def __init__(self, path: str, remembered: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        # Byte-level vocabularies write one character for each byte of a token.
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted piece hashes
        self.places = np.zeros(0, np.int64)  # where a piece's ids start in ids
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces and each one's number of ids.

        Pieces that start with white space and end firmly are encoded as one
        running text; the bytes that each id stands for tell where they end.
        """
        raw = data.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
        last = data[ends - 1]
        joined = tb.IS_SPACE[data[starts]] & (last > 32) & (last < 127) & (last != ord("|"))
        alone = np.flatnonzero(~joined)
        text = b"".join(raw[a:b] for (a, b), ok in zip(spans, joined.tolist(), strict=True) if ok).decode()
        run = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.ids.dtype)
        encoded = self.tokenizer.encode_batch_fast([raw[slice(*spans[i])].decode() for i in alone], add_special_tokens=False)
        sizes = np.zeros(len(starts), np.int64)
        sizes[alone] = [len(x.ids) for x in encoded]
        piece_ends = np.cumsum((ends - starts)[joined])
        until = np.searchsorted(np.cumsum(self.id_bytes[run]), piece_ends, "left") + 1
        sizes[joined] = np.diff(until, prepend=0)
        ids = np.zeros(int(sizes.sum()), self.ids.dtype)
        of_run = np.repeat(joined, sizes)
        ids[of_run] = run
        ids[~of_run] = [i for x in encoded for i in x.ids]
        return ids, sizes

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ids, sizes = self._encode_pieces(data, starts, ends)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a block, one after the other, and each document's number of ids."""
        n = len(offsets) - 1
        if not len(data):
            return np.zeros(0, self.ids.dtype), np.zeros(n, np.int64)
        space = tb.IS_SPACE[data]
        before = np.concatenate((data[:1], data[:-1]))
        # The character before a cut must surely be no white space: printable
        # ASCII, or a two-byte character beyond U+00BF.
        lead = np.concatenate((before[:1], before[:-1]))
        firm = ((before > 32) & (before < 127)) | ((before >= 0x80) & (before < 0xC0) & (lead >= 0xC3) & (lead < 0xE0))
        cut = (space & firm) | (_MARK[data] & _LETTER[before])
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys = tb.span_hashes(tb.running_hash(data), starts, ends)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > self.remembered:
            self._forget()
        near = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = self.keys[near] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            self._learn(distinct[new], data, starts[first[new]], ends[first[new]])
        known = np.searchsorted(self.keys, distinct)[which]
        sizes, places = self.sizes[known], self.places[known]
        ends_at = np.cumsum(sizes)
        ids = self.ids[np.repeat(places - (ends_at - sizes), sizes) + np.arange(ends_at[-1])]
        return ids, np.bincount(tb.document_of(offsets, starts), weights=sizes, minlength=n).astype(np.int64)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document; returns all ids and the document bounds."""
    bounds = np.concatenate(([0], np.cumsum(counts + 1)))
    out = np.full(bounds[-1], end_id, np.uint32)
    inner = np.ones(len(out), bool)
    inner[bounds[1:] - 1] = False
    out[inner] = ids
    return out, bounds
