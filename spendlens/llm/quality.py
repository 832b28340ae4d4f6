"""A quality classifier with learned subword embeddings.

Words, pairs of equal neighbouring words and character runs each have a vector
found by hash. A document is the mean of its vectors; a softmax layer turns it
into the chance of each class. Vectors and layer are learned together by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import NOT_SPACE, joined, pieces, span_hashes, text_bytes, text_slices, words
from spendlens.llm.samples import labelled_sample
from spendlens.llm.tables import read_table

BUCKET_BITS = 18
DIMENSIONS = 8
SAMPLE_ROWS = 3_000  # of each class, about so many, to learn from
EPOCHS = 6
RATE = 2.0
THRESHOLD = 0.3
REPEATED_WORD = 0  # bucket of every pair of equal neighbouring words


def _within(edges: np.ndarray, count: int, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` bytes, out of ``count``, that no text edge cuts."""
    whole = np.ones(count, bool)
    for back in range(1, length):
        cut = edges - back
        whole[cut[(cut >= 0) & (cut < count)]] = False
    return np.flatnonzero(whole)


def features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words, word repeats and runs of two and three bytes, with the byte that each starts at.

    Upper and lower case differ. No feature reaches from one text into the next.
    Long texts are read in pieces; the last word and bytes of one meet those of
    the next.
    """
    spread = lambda values, step: ((values * np.uint32(step)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    last_hash, last_start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for low, high in pieces(data, NOT_SPACE):
        piece = data[low:high]
        starts, ends, _ = words(piece, np.clip(bounds, low, high) - low, NOT_SPACE)
        hashes = span_hashes(piece, starts, ends)
        starts += low
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), starts
        hashes, starts = np.concatenate([last_hash, hashes]), np.concatenate([last_start, starts])
        again = np.flatnonzero(hashes[1:] == hashes[:-1])
        again = again[np.searchsorted(bounds, starts[again], "right") == np.searchsorted(bounds, starts[again + 1], "right")]
        yield np.full(len(again), REPEATED_WORD, np.int32), starts[again + 1]
        last_hash, last_start = hashes[-1:], starts[-1:]
        wide = data[low : high + 2].astype(np.uint32)
        pairs = (wide[:-1] << 8) | wide[1:]
        triples = (pairs[:-1] << 8) | wide[2:]
        for runs, length, step in ((pairs[: high - low], 2, 2654435761), (triples, 3, 2246822519)):
            inner = _within(bounds[1:-1] - low, len(runs), length)
            yield spread(runs[inner], step), inner + low


def feature_counts(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of an array of one text, and how often each occurs."""
    found = [np.unique(buckets, return_counts=True) for buckets, _ in features(*text_bytes(text))]
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    buckets, places = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
    return buckets, np.bincount(places, np.concatenate([x for _, x in found])).astype(np.int64)


def text_means(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean table value of each text's features; 0 for texts without any."""
    data, bounds = text_bytes(texts)
    total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for buckets, positions in features(data, bounds):
        sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
        edges = np.searchsorted(positions, bounds)
        total += sums[edges[1:]] - sums[edges[:-1]]
        count += np.diff(edges)
    return total / np.maximum(count, 1)


class SubwordClassifier:
    """Fitted on texts of class 0 and 1; only the difference of the two classes is kept, one number per bucket."""

    def __init__(self, table: np.ndarray, bias: float) -> None:
        self.table, self.bias = table, bias

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 7) -> SubwordClassifier:
        """Learn from the texts in random order. Both classes weigh the same in the updates; the bias restores their shares."""
        size = 1 << BUCKET_BITS
        if not len(labels) or labels.min() == labels.max():
            share = (labels.sum() + 1) / (len(labels) + 2)
            return cls(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
        rows = []
        for text in range(len(texts)):
            buckets, counts = feature_counts(texts.slice(text, 1))
            rows.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)[:, None]))
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (size, DIMENSIONS)).astype(np.float32)
        layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
        weights = len(labels) / (2 * np.bincount(labels, minlength=2))
        for epoch in range(EPOCHS):
            rate = np.float32(RATE * (1 - epoch / EPOCHS))
            for row in random.permutation(len(rows)):
                buckets, shares = rows[row]
                own = vectors[buckets]
                mean = (own * shares).sum(axis=0)
                scores = np.exp((logits := mean @ layer + bias) - logits.max())
                error = (scores / scores.sum()).astype(np.float32)
                error[labels[row]] -= 1
                error *= np.float32(min(weights[labels[row]], 5.0))
                vectors[buckets] = own - rate * shares * (layer @ error) * len(buckets) ** 0.5
                layer -= np.float32(0.1) * rate * np.outer(mean, error)
                bias -= np.float32(0.01) * rate * error
        difference = layer[:, 1] - layer[:, 0]
        return cls(vectors @ difference, float(bias[1] - bias[0]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of class 1 for each text; null and empty texts get that of a text without features."""
        return 1 / (1 + np.exp(-np.clip(text_means(self.table, texts) + self.bias, -50, 50)))


def is_held_out() -> Column:
    """Rows kept for testing: a fifth of all, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality(documents: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Learn ``labels(doc_id, quality)`` from about SAMPLE_ROWS documents of each class that are not held out."""
    known = labels.where(~is_held_out() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = labelled_sample(documents, known, SAMPLE_ROWS).combine_chunks()
    texts = sample.column("text")
    texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return SubwordClassifier.fit(texts, sample.column("label").to_numpy().astype(np.int64))


def with_quality(documents: DataFrame, model: SubwordClassifier, column: str = "score") -> DataFrame:
    """The documents with the chance, 0 to 1, that ``text`` is of good quality."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return joined([pa.array(sent.value.scores(part)) for part in text_slices(texts)], pa.float64())

    return documents.withColumn(column, score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of ``documents``, learned from the ``labels`` table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, folder, "labels"))
    return with_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
