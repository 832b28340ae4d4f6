"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document is
given to the language whose profile its own list disagrees with least, counted
in places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import joined, text_slices
from spendlens.llm.samples import labelled_sample
from spendlens.llm.tables import read_table

PROFILE = 300  # n-grams in a list; one that a language lacks counts as so many places
SAMPLE_ROWS = 1_500  # of each language, about so many, to learn from
UNDETERMINED = "und"
PIECE_CHARS = 1 << 17  # of a text counted at once
BITS = 21  # of a character code, so that three fit into 64 bits

GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each character's lower-case letter code, 0 for everything but letters."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: str) -> np.ndarray:
    """Packed runs of one to three letters; words are set off by one empty place, which counts at the ends only."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    pairs = (codes[:-1] << BITS) | codes[1:]
    triples = (pairs[:-1] << BITS) | codes[2:]
    return np.concatenate([codes[codes != 0], pairs, triples[codes[1:-1] != 0] | (1 << 62)])


def _pieces(text: str) -> Iterator[str]:
    """Pieces of about PIECE_CHARS characters that end between words."""
    low = 0
    while low < len(text):
        high = low + PIECE_CHARS
        while high < len(text) and text[high].isalpha():
            high += 1
        yield text[low:high]
        low = high


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams, and how often each occurs."""
    return _summed([np.unique(ngrams(piece), return_counts=True) for piece in _pieces(text)])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of n-grams over several parts."""
    if len(parts) == 1:
        return parts[0]
    grams, back = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    return grams, np.bincount(back, np.concatenate([x for _, x in parts])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order, ties by code."""
    if len(grams) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE]


class LanguageProfiles:
    """The profiles of several languages, looked up together."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([profiles[x] for x in self.names] or [np.zeros(0, np.int64)]))
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for column, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), column] = np.arange(len(profiles[name]))

    @classmethod
    def fit(cls, texts: list[str | None], languages: list[str]) -> LanguageProfiles:
        """Count the n-grams of all texts of a language together."""
        profiles = {}
        for name in sorted(set(languages)):
            own = [counted(text) for text, other in zip(texts, languages, strict=True) if other == name and text]
            if own:
                profiles[name] = ranked(*_summed(own))
        return cls(profiles)

    def distances(self, grams: np.ndarray) -> np.ndarray:
        """Places by which a document's list is off, for each language."""
        found = np.searchsorted(self.grams, grams)
        known = found < len(self.grams)
        known[known] = self.grams[found[known]] == grams[known]
        places = self.places[np.where(known, found, len(self.grams))]
        return np.where(places < 0, PROFILE, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how far the second is off in proportion: 0.5 for a tie, up to 1."""
        grams = ranked(*counted(text)) if text else np.zeros(0, np.int64)
        if not len(grams) or not self.names or not grams.any():
            return UNDETERMINED, 0.0
        distances = self.distances(grams)
        order = np.argsort(distances, kind="stable")
        second = distances[order[1]] if len(order) > 1 else PROFILE * len(grams)
        total = distances[order[0]] + second
        return self.names[order[0]], float(second / total) if total else 0.5


def is_held_out() -> Column:
    """Rows kept for testing: a quarter of all, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_languages(documents: DataFrame) -> LanguageProfiles:
    """Learn from about SAMPLE_ROWS documents of each ``lang`` that are not held out."""
    known = documents.where(~is_held_out()).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(documents, known, SAMPLE_ROWS)
    return LanguageProfiles.fit(sample.column("text").to_pylist(), sample.column("label").to_pylist())


def with_language(documents: DataFrame, profiles: LanguageProfiles, column: str = "language") -> DataFrame:
    """The documents with a struct ``column`` of the likeliest ``lang`` of ``text`` and a ``score`` from 0 to 1.

    Null texts and texts without letters are UNDETERMINED with score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            found = [sent.value.guess(text) for text in part.to_pylist()]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(GUESS)))
        return joined(parts, GUESS)

    return documents.withColumn(column, guess("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``, learned from its other rows' ``lang``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = with_language(documents.drop("lang"), fit_languages(documents))
    return found.select("doc_id", is_held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
