"""Vectorized hashing of words, word runs and lines over Arrow text columns.

Texts are handled as the UTF-8 bytes of a whole record batch, so no Python
string is made per word. A substring's 64-bit hash comes from prefix sums of
``byte * BASE**position`` modulo 2**64, shifted back to position 0; equal
substrings have equal hashes wherever they stand, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 256 << 10  # of text hashed at once; work arrays take tens of times as much
BLOCK = 1 << 18

# Byte classes. Bytes of 0x80 and above belong to letters outside ASCII.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = ~SPACES
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array and each row's bounds in it; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=None)
def _powers(base: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below BLOCK."""
    steps = np.full(BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    for low in range(0, len(data), BLOCK):
        terms = data[low : low + BLOCK].astype(np.uint64)
        terms += np.uint64(1)
        terms *= _powers(BASE)[: len(terms)]
        if low:
            terms *= np.uint64(pow(BASE, low, 1 << 64))
            terms[:1] += sums[low]
        np.cumsum(terms, out=sums[low + 1 : low + 1 + len(terms)])
    values = sums[ends] - sums[starts]
    values *= _powers(INVERSE)[starts % BLOCK]
    if len(data) > BLOCK:
        blocks = range(0, len(data) + 1, BLOCK)
        values *= np.array([pow(INVERSE, low, 1 << 64) for low in blocks], np.uint64)[starts // BLOCK]
    return mix(values)


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes in class ``inside`` that do not cross rows: starts, ends, and each row's bounds in them."""
    member = inside[data]
    first = member.copy()
    first[1:] &= ~member[:-1]
    last = member.copy()
    last[:-1] &= ~member[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = member[edges]
    last[edges - 1] = member[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def pieces(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces of about SLICE_BYTES that cut no run of bytes in class ``inside``."""
    low = 0
    while low < len(data):
        high = low + SLICE_BYTES
        while high < len(data) and inside[data[high : high + 4096]].all():
            high += 4096
        high = min(len(data), high + int(np.argmin(inside[data[high : high + 4096]])) if high < len(data) else high)
        yield low, high
        low = high


def word_hashes(column: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased in A-Z, and each text's bounds in them.

    A word is a run of bytes in class ``inside``. Texts are read in pieces of
    about SLICE_BYTES that end between words, so that a long text takes little
    more memory than its words' hashes.
    """
    data, bounds = text_bytes(column)
    hashes, before, counts = [np.zeros(0, np.uint64)], 0, np.zeros(len(bounds), np.int64)
    for low, high in pieces(data, inside[LOWER]):
        piece, edges = LOWER[data[low:high]], np.clip(bounds, low, high) - low
        starts, ends, rows = words(piece, edges, inside)
        hashes.append(span_hashes(piece, starts, ends))
        reached = bounds > low
        counts[reached] = before + rows[reached]
        before += len(starts)
    return np.concatenate(hashes), counts


def run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of each run of ``length`` consecutive token hashes."""
    count = max(0, len(tokens) - length + 1)
    total = tokens[:count].copy()
    for offset in range(1, length):
        total *= STEP
        total += tokens[offset : offset + count]
    return mix(total)


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def hashes_at(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``run_hashes`` at the given starts only."""
    total = tokens[starts]
    for offset in range(1, length):
        total = total * STEP + tokens[starts + offset]
    return mix(total)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A text column cut like ``slices``."""
    for part in slices(pa.record_batch([column], ["text"]), limit=limit):
        yield part.column(0)


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """One array of all parts, also of none."""
    return pa.concat_arrays([part.cast(kind) for part in parts]) if parts else pa.array([], kind)
