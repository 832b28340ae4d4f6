"""Benchmark passages in documents, found by winnowing.

Of every SPAN consecutive words, documents and benchmark items both keep the
word run of GRAM words with the smallest hash. A shared span therefore has a
kept run in common. Matches of kept runs are extended to whole spans and
compared there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import ALPHANUMERIC, hashes_at, joined, run_hashes, text_slices, word_hashes
from spendlens.llm.tables import read_table
from spendlens.session import checkpointed

SPAN = 13
GRAM = 7
WINDOW = SPAN - GRAM + 1  # runs in a span
SHARE_PERCENT = 5  # of a document's words, from which it counts as contaminated
BLOCK_BYTES = 16 << 20  # of benchmark text that is looked for in one pass
FILTER_BITS = 20

OVERLAP = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
OVERLAP_SQL = "struct<n_words:bigint,n_hit:bigint,spans:array<int>,items:array<string>>"


def winnow(grams: np.ndarray) -> np.ndarray:
    """Which run hashes are the smallest of some WINDOW neighbouring ones."""
    kept = np.zeros(len(grams), bool)
    count = len(grams) - WINDOW + 1
    if count > 0:
        smallest = grams[:count].copy()
        for offset in range(1, WINDOW):
            np.minimum(smallest, grams[offset : offset + count], out=smallest)
        for offset in range(WINDOW):
            kept[offset : offset + count] |= grams[offset : offset + count] == smallest
    return kept


class HashIndex:
    """Hashes with the item each stands for; most absent hashes are rejected by a bit table."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray) -> None:
        order = np.lexsort((items, hashes))
        self.hashes, self.items = hashes[order], items[order]
        self.table = np.zeros(1 << FILTER_BITS, bool)
        self.table[self._place(hashes)] = True

    @staticmethod
    def _place(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.intp)

    def present(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that the index holds."""
        if not len(self.hashes):
            return np.zeros(0, np.intp)
        likely = np.flatnonzero(self.table[self._place(hashes)])
        found = np.searchsorted(self.hashes, hashes[likely])
        return likely[self.hashes[np.minimum(found, len(self.hashes) - 1)] == hashes[likely]]

    def items_of(self, hashes: np.ndarray) -> np.ndarray:
        """All items behind any of the hashes."""
        hashes = np.unique(hashes)
        first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        return np.unique(np.concatenate([self.items[a:b] for a, b in zip(first, last, strict=True)] or [self.items[:0]]))


class BenchmarkIndex:
    """The spans of one block of benchmark items; an item shorter than a span is one span of its own length."""

    def __init__(self, names: list[str | None], texts: pa.Array) -> None:
        self.names = names
        tokens, rows = word_hashes(texts, ALPHANUMERIC)
        grams = run_hashes(tokens, GRAM)
        kept = winnow(grams)
        found: dict[int, list] = {}
        runs = [np.zeros(0, np.uint64)]
        for item, (low, high) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)):
            length = min(SPAN, high - low)
            if length:
                hashes = hashes_at(tokens, np.arange(low, high - length + 1), length)
                found.setdefault(length, []).append((hashes, np.full(len(hashes), item)))
            if length == SPAN:
                runs.append(grams[low : high - GRAM + 1][kept[low : high - GRAM + 1]])
        self.spans = {length: HashIndex(*map(np.concatenate, zip(*parts, strict=True))) for length, parts in found.items()}
        runs = np.concatenate(runs)
        self.runs = HashIndex(runs, np.zeros(len(runs), np.intp))

    def hits(self, tokens: np.ndarray, rows: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """``(length, starts, hashes)`` of the item spans that occur inside a text."""
        out = []
        for length, index in self.spans.items():
            if length == SPAN:
                grams = run_hashes(tokens, GRAM)
                kept = np.flatnonzero(winnow(grams))
                shared = kept[self.runs.present(grams[kept])]
                starts = np.unique(shared[:, None] - np.arange(WINDOW))
                starts = starts[(starts >= 0) & (starts + SPAN <= len(tokens))]
                hashes = hashes_at(tokens, starts, SPAN)
            else:
                hashes = run_hashes(tokens, length)
                starts = np.arange(len(hashes))
            found = index.present(hashes)
            starts, hashes = starts[found], hashes[found]
            inside = starts + length <= rows[np.searchsorted(rows, starts, "right")]
            out.append((length, starts[inside], hashes[inside]))
        return out

    def overlaps(self, texts: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
        """An OVERLAP value for each text, joined with what earlier blocks found."""
        tokens, rows = word_hashes(texts, ALPHANUMERIC)
        edges = np.zeros(len(tokens) + 1, np.int64)
        items: dict[int, set] = {}
        before = earlier.to_pylist() if earlier is not None else []
        for row, value in enumerate(before):
            if value["spans"]:
                np.add.at(edges, rows[row] + np.array(value["spans"][0::2]), 1)
                np.add.at(edges, rows[row] + np.array(value["spans"][1::2]), -1)
            items[row] = set(value["items"])
        for length, starts, hashes in self.hits(tokens, rows):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            owners = np.searchsorted(rows, starts, "right") - 1
            for row in np.unique(owners).tolist():
                found = self.spans[length].items_of(hashes[owners == row])
                items.setdefault(row, set()).update(self.names[x] for x in found.tolist() if self.names[x] is not None)
        hit = np.cumsum(edges)[: len(tokens)] > 0
        total = np.concatenate([[0], np.cumsum(hit)])
        spans: list[list[int]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(total[rows[1:]] - total[rows[:-1]]).tolist():
            turns = np.flatnonzero(np.diff(hit[rows[row] : rows[row + 1]].astype(np.int8), prepend=0, append=0))
            spans[row] = turns.tolist()
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(rows), pa.int64()), pa.array(total[rows[1:]] - total[rows[:-1]], pa.int64()),
             pa.array(spans, pa.list_(pa.int32())), pa.array([sorted(items.get(row, ())) for row in range(len(texts))], pa.list_(pa.string()))],
            fields=list(OVERLAP),
        )


def _finder(spark: SparkSession, block: pa.Table) -> Callable[..., Column]:
    texts = pa.concat_arrays(block.column("text").chunks) if block.num_rows else pa.array([], pa.string())
    index = spark.sparkContext.broadcast(BenchmarkIndex(block.column("item").to_pylist(), texts))

    @F.arrow_udf(OVERLAP_SQL)
    def first(texts: pa.Array) -> pa.Array:
        return joined([index.value.overlaps(part) for part in text_slices(texts)], OVERLAP)

    @F.arrow_udf(OVERLAP_SQL)
    def further(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        parts, start = [], 0
        for part in text_slices(texts):
            parts.append(index.value.overlaps(part, earlier.slice(start, len(part))))
            start += len(part)
        return joined(parts, OVERLAP)

    return lambda text, earlier=None: first(text) if earlier is None else further(text, earlier)


def with_benchmark_overlap(documents: DataFrame, benchmark: DataFrame, column: str = "overlap") -> DataFrame:
    """The documents with a struct ``column`` saying what they share with ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and all characters outside ASCII,
    lower-cased in A-Z. ``n_hit`` of the ``n_words`` words lie inside an
    occurrence of an item's SPAN consecutive words (the whole item if it is
    shorter), ``spans`` are their bounds in words, start and end in turn, and
    ``items`` the sorted ids of the items that occur. Null texts have no words,
    and an item without words occurs nowhere. Items without an id mark words
    but are not listed.

    The benchmark is read in blocks of about BLOCK_BYTES, each sent to all
    tasks for one pass over the documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        find = _finder(spark, rows)
        documents = documents.withColumn(column, find(F.col("text"), F.col(column)) if block else find(F.col("text")))
        if block + 1 < blocks:
            documents = checkpointed(documents)
    return documents


def is_contaminated(column: str = "overlap") -> Column:
    """Whether shared passages make up at least SHARE_PERCENT of a document's words."""
    hit, total = F.col(f"{column}.n_hit"), F.col(f"{column}.n_words")
    return (hit > 0) & (100 * hit >= SHARE_PERCENT * total)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each row of ``documents`` comes from the ``benchmark`` table, and from which items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_benchmark_overlap(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
