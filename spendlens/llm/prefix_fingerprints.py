"""Document fingerprints from prefix polynomial hashes.

A text's characters are the coefficients of a polynomial whose partial sums
are kept modulo two primes. Any two spans are then compared in constant time,
and the longest common extension of two positions is found by binary search.
A fingerprint keeps the sums at marks that the characters around them choose,
so that equal passages have equal marks wherever they stand.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import text_slices
from spendlens.llm.tables import read_table, small_side

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1566083941)
MARKS = 32  # about so many to twice as many in a text of at least that length
WINDOW = 8  # characters that decide on a mark
BLOCK = 1 << 16  # characters of a text worked on at once
MARK = np.dtype([("levels", "<u4"), ("place", "<u4"), ("sums", "<u4", 2)])

RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


@lru_cache(maxsize=None)
def _power_table(base: int, prime: int) -> np.ndarray:
    """``base**i % prime`` for i below BLOCK."""
    table = np.ones(1, np.uint64)
    while len(table) < BLOCK:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
    return table


def _powers(base: int, prime: int, places: np.ndarray) -> np.ndarray:
    """``base**place % prime`` for each place."""
    powers = _power_table(base, prime)[places % BLOCK]
    if (blocks := int(places.max(initial=0)) // BLOCK) == 0:
        return powers
    return powers * np.array([pow(base, x * BLOCK, prime) for x in range(blocks + 1)], np.uint64)[places // BLOCK] % np.uint64(prime)


def _codes(text: str) -> np.ndarray:
    """The characters' numbers, from 1."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


class PrefixHashes:
    """The prefix sums of one text."""

    def __init__(self, text: str) -> None:
        self.text, self.size = text, len(text)
        self.sums = [np.zeros(self.size + 1, np.uint32) for _ in PRIMES]
        for low in range(0, self.size, BLOCK):
            chars = _codes(text[low : low + BLOCK])
            for sums, base, prime in zip(self.sums, BASES, PRIMES, strict=True):
                total = np.cumsum(chars * _power_table(base, prime)[: len(chars)] % np.uint64(prime)) % np.uint64(prime)
                if low:
                    total = (total * np.uint64(pow(base, low, prime)) + np.uint64(sums[low])) % np.uint64(prime)
                sums[low + 1 : low + 1 + len(chars)] = total

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span, the same wherever it stands."""
        out = np.zeros(len(starts), np.uint64)
        for sums, base, prime in zip(self.sums, BASES, PRIMES, strict=True):
            back = _powers(pow(base, -1, prime), prime, starts)
            value = (sums[ends] + np.uint64(prime) - sums[starts]) % np.uint64(prime) * back % np.uint64(prime)
            out = (out << np.uint64(32)) | value
        return out

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of one length are equal."""
        one = self.spans(np.array([start]), np.array([start + length]))
        return bool(one[0] == other.spans(np.array([other_start]), np.array([other_start + length]))[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from the two positions on are equal."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def _windows(self, zeros: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows whose hash ends in at least so many zero bits."""
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for low in range(0, self.size - WINDOW + 1, BLOCK):
            values, reach = _codes(self.text[low : low + BLOCK + WINDOW - 1]), 1
            while reach < WINDOW:
                values = _paired(values[:-reach], values[reach:])
                reach *= 2
            values ^= values >> np.uint64(32)
            found = np.flatnonzero((values & np.uint64((1 << zeros) - 1)) == 0)
            starts.append(found + low)
            hashes.append(values[found])
        return np.concatenate(starts), np.concatenate(hashes)

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Places between characters and the levels of each, one bit for each power of two as mark distance.

        A mark follows the first occurrence of a window whose hash ends in
        enough zero bits. Where none follows for long, as in repeated
        characters, marks stand at regular distances. Wider levels serve the
        comparison with longer texts.
        """
        least = mark_distance(self.size).bit_length() - 1
        found, hashes = self._windows(least)
        chosen, first = np.unique(hashes, return_index=True)
        order = np.argsort(first)
        places, levels = found[first[order]] + WINDOW, _zero_bits(chosen[order])
        inner = places < self.size
        places, levels = places[inner], levels[inner]
        found, bits = [], []
        for level in range(least, max(least + 1, self.size.bit_length())):
            before = np.concatenate([[0], places[levels >= level]])
            extra = np.maximum(0, np.diff(np.append(before, self.size)) - 1) // (2 << level)
            turns = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
            found += [before[1:], np.repeat(before, extra) + turns * (2 << level)]
            bits.append(np.full(len(before) - 1 + len(turns), 1 << level))
        places, owners = np.unique(np.concatenate(found), return_inverse=True)
        return places, np.bincount(owners, np.concatenate(bits), len(places)).astype(np.int64)

    def fingerprint(self) -> str:
        """The length, the whole text's sums, and levels, place and sums of each mark."""
        places, levels = self.marks()
        marks = np.zeros(len(places) + 1, MARK)
        marks["place"], marks["levels"] = np.append(places, self.size), np.append(levels, 0xFFFFFFFF)
        marks["sums"] = np.stack([sums[marks["place"]] for sums in self.sums], axis=1)
        return base64.b64encode(marks.tobytes()).decode()


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows as one."""
    value = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return value * np.uint64(0xBF58476D1CE4E5B9)


def _zero_bits(values: np.ndarray) -> np.ndarray:
    """How many zero bits each value ends in, at most 32."""
    low = (values | np.uint64(1 << 32)) & (~(values | np.uint64(1 << 32)) + np.uint64(1))
    return np.log2(low.astype(np.float64)).astype(np.int64)


def mark_distance(size: int) -> int:
    """A power of two, so that the marks of texts of different lengths coincide."""
    return 1 << max(0, (size // MARKS).bit_length() - 1)


def _spans(marks: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of each span between neighbouring marks of the level."""
    marks = marks[marks["levels"] >> level & 1 == 1]
    places = np.concatenate([[0], marks["place"].astype(np.int64)])
    hashes = np.zeros(len(marks), np.uint64)
    for side, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
        sums = np.concatenate([[0], marks["sums"][:, side]]).astype(np.uint64)
        back = _powers(pow(base, -1, prime), prime, places[:-1])
        hashes = (hashes << np.uint64(32)) | ((sums[1:] + np.uint64(prime) - sums[:-1]) % np.uint64(prime) * back % np.uint64(prime))
    return hashes, np.diff(places)


def likeness(one: str, other: str) -> float:
    """Share of the longer text that equal spans between marks cover, by two fingerprints; 1 for equal texts.

    Spans count wherever they stand, each as often as both texts have it. An
    edit costs the whole span that it lies in, so the share is low by about one
    span for each edit.
    """
    if one == other:
        return 1.0
    marks, other_marks = (np.frombuffer(base64.b64decode(x), MARK) for x in (one, other))
    longest = max(int(marks["place"][-1]), int(other_marks["place"][-1]))
    level = mark_distance(longest).bit_length() - 1
    (hashes, lengths), (other_hashes, _) = _spans(marks, level), _spans(other_marks, level)
    values, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    other_values, other_counts = np.unique(other_hashes, return_counts=True)
    _, left, right = np.intersect1d(values, other_values, assume_unique=True, return_indices=True)
    return int((lengths[first[left]] * np.minimum(counts[left], other_counts[right])).sum()) / longest


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited form and with the next row of its part; the part's last row only serves the one before."""
    held = None
    for batch in batches:
        rows, start = [], 0
        for texts in text_slices(batch.column("text")):
            parts, guests, ids = (batch.column(x).slice(start, len(texts)).to_pylist() for x in ("part", "guest", "doc_id"))
            start += len(texts)
            for part, guest, doc_id, text in zip(parts, guests, ids, texts.to_pylist(), strict=True):
                text = text or ""
                print_ = PrefixHashes(text).fingerprint()
                if held is not None and held[0] == part:
                    _, before_id, before, before_print = held
                    size = len(before)
                    edited = before[: size - size // 3] + text[: size // 3]
                    edited_print = PrefixHashes(edited).fingerprint()
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((before_id, size, digest, before_print, edited_print, likeness(before_print, edited_print), likeness(before_print, print_)))
                held = None if guest else (part, doc_id, text, print_)
        columns = zip(*rows, strict=True) if rows else [[] for _ in RESULT]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, RESULT.types, strict=True)], schema=RESULT)


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each row of ``documents(doc_id, text)`` and of an edited text, with their likeness.

    The edited text replaces the last third of the characters by the beginning
    of the next document in descending ``doc_id`` order, the first following
    the last. Null texts count as empty; two empty texts have likeness 1. Rows
    of the same id follow each other by text. A single row is its own next.
    Rows without an id come after all others.

    Texts are moved once, into parts of neighbouring ids. Each part also gets
    the first document of the part after it.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = documents.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [x / count for x in range(1, count)]
    found = documents.agg(F.percentile_approx("doc_id", shares or [0.5], max(10_000, 20 * count))).first()[0] or []
    cuts = spark.sparkContext.broadcast(np.unique(np.array(found if shares else [], np.int64)))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts.value, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)), pa.int32())

    heads = sorted(documents.select("doc_id").groupBy(part_of("doc_id").alias("part")).agg(F.max("doc_id")).collect())
    # In descending order a part is followed by the one with the next smaller ids.
    guests = [(heads[place - 1][1], heads[place][0]) for place in range(len(heads))]
    guests = small_side(spark.createDataFrame(guests, "guest_id long, guest_part int"), len(guests))
    rows = documents.select(part_of("doc_id").alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    rows = rows.union(documents.join(guests, F.col("doc_id").eqNullSafe(F.col("guest_id"))).select("guest_part", F.lit(True), "doc_id", "text"))
    rows = rows.repartitionById(count, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"), "text")
    return rows.mapInArrow(_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every row of ``documents``, each compared with an edited text and the next document."""
    return edit_fingerprints(read_table(spark, folder, "documents"))
