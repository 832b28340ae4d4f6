"""Encoding whole texts with a byte-level tokenizer, each distinct word once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spendlens.llm.arrays import SPACES, signed, span_hashes, text_bytes

CACHE_WORDS = 1_000_000  # about 50 MB
JOINED_WORDS = 500  # encoded in one call

# Byte classes. With the usual word pattern of byte-level tokenizers, no token reaches from a visible character into the
# white space after it, or from a letter into the punctuation after it. Texts may be cut there.
SPACE, VISIBLE, LETTER, MARK = 1, 2, 4, 8
LEAD, HIGH = 16, 32  # first bytes of two-byte characters, none of which is white space, and all bytes outside ASCII


def byte_classes(whole: list[bytes]) -> np.ndarray:
    """Each byte's classes; punctuation that follows a letter in a string of ``whole`` is no place to cut."""
    classes = np.where(SPACES, SPACE, 0).astype(np.uint8)
    classes[0x21:0x7F] |= VISIBLE | MARK
    for first, last in ((48, 58), (65, 91), (97, 123)):
        classes[first:last] &= ~np.uint8(MARK)
    classes[65:91] |= LETTER
    classes[97:123] |= LETTER
    classes[0x80:] |= HIGH
    classes[0xC3:0xE0] |= LEAD
    for text in whole:
        letters = np.frombuffer(text, np.uint8)
        classes[letters[1:][(classes[letters[:-1]] & LETTER) > 0]] &= ~np.uint8(MARK)
    return classes


def word_bounds(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where texts can be cut into pieces that are encoded alone, the texts' own bounds among them."""
    classes = table[data]
    before, own = classes[:-1], classes[1:]
    cut = np.zeros(len(data), bool)
    cut[1:] = ((own & SPACE) * (before & VISIBLE) | (own & MARK) * (before & LETTER)) > 0
    cut[2:] |= ((own[1:] & SPACE) & ((before[1:] & HIGH) >> 5) & ((classes[:-2] & LEAD) >> 4)) > 0
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class WordEncoder:
    """Remembers the ids of words by a 64-bit hash; the memory is emptied when it is full."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # A token of a byte-level vocabulary is written with one character for each byte.
        self.sizes = np.array([len(self.tokenizer.id_to_token(x) or "") for x in range(self.tokenizer.get_vocab_size())])
        # Special tokens stay whole.
        self.classes = byte_classes([token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()])
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted; the ids of word i are pool[starts[i] : starts[i] + lengths[i]]
        self.starts, self.lengths, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words. Those that start with a blank and end visibly are cut apart again after encoding many in one go."""
        if len(self.known) > CACHE_WORDS:
            self._clear()
        last, second = self.classes[data[ends - 1]], self.classes[data[ends - 2]]
        whole = (data[starts] == 32) & (((last & VISIBLE) > 0) | ((ends - starts > 2) & ((second & LEAD) > 0)))
        order, joined = np.argsort(~whole, kind="stable"), int(whole.sum())
        hashes, starts, ends, raw = hashes[order], starts[order], ends[order], data.tobytes()
        words = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
        texts = [b"".join(words[x : min(joined, x + JOINED_WORDS)]) for x in range(0, joined, JOINED_WORDS)] + words[joined:]
        encoded = self.tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in encoded])
        last = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(ends - starts)) + 1
        lengths = np.diff(last, prepend=0)
        order = np.argsort(hashes, kind="stable")
        places = np.searchsorted(self.known, hashes[order])
        self.starts = np.insert(self.starts, places, (len(self.pool) + last - lengths)[order])
        self.lengths = np.insert(self.lengths, places, lengths[order])
        self.known = np.insert(self.known, places, hashes[order])
        self.pool = np.concatenate([self.pool, ids])

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.known, hashes)
        inside = places < len(self.known)
        inside[inside] = self.known[places[inside]] == hashes[inside]
        return np.flatnonzero(~inside)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's bounds in them; null counts as empty."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        cuts = word_bounds(data, bounds, self.classes)
        distinct = pa.array(signed(span_hashes(data, cuts[:-1], cuts[1:]))).dictionary_encode()
        hashes = distinct.dictionary.to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        hashes, words = hashes[order], rank[distinct.indices.to_numpy()]
        example = np.zeros(len(hashes), np.int64)
        example[words] = np.arange(len(words))
        while len(new := self._missing(hashes)):  # once more if the memory was emptied
            self._learn(data, hashes[new], cuts[example[new]], cuts[example[new] + 1])
        places = np.searchsorted(self.known, hashes)
        starts, lengths = self.starts[places][words], self.lengths[places][words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.pool[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends[np.searchsorted(cuts, bounds)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder, so that a worker keeps its words from task to task."""
    return WordEncoder(path)
