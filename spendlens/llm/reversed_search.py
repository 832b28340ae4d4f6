"""Ranked search turned around: the documents stream past an index of the items.

The items' terms go to all tasks as an inverted index. Each document's term
counts are looked up in it and scored against every item that shares a term.
A task keeps only the best documents of each item, and these lists are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.arrays import ALPHANUMERIC, slices, word_hashes
from spendlens.llm.tables import read_table, small_side
from spendlens.session import checkpointed

BEST = 20
BLOCK_BYTES = 8 << 20  # of item texts that are searched for in one pass
MERGED = 1000  # lists of an item after the first merge, at most
CELLS = 1 << 20  # scores of documents and items held at once
SATURATION, LENGTH_PERCENT = 12, 25  # how soon repeats of a term stop to count, and how much long documents lose
NO_ID = np.iinfo(np.int64).min


class ItemIndex:
    """For each distinct term of some items, which items hold it and how often."""

    def __init__(self, texts: pa.Array) -> None:
        tokens, rows = word_hashes(texts, ALPHANUMERIC)
        owners = np.repeat(np.arange(len(texts)), np.diff(rows))
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        new_term = np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)]
        new = new_term | np.append(True, owners[1:] != owners[:-1])[: len(tokens)]
        first = np.flatnonzero(new)
        self.size = len(texts)
        self.terms = tokens[new_term]
        self.items = owners[first]
        self.repeats = np.diff(np.append(first, len(tokens)))
        self.starts = np.append(np.flatnonzero(new_term[first]), len(first))

    def counts(self, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, term, count)`` of the terms in each row that items hold."""
        if not len(self.terms):
            return (np.zeros(0, np.int64),) * 3
        places = np.minimum(np.searchsorted(self.terms, tokens), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[places] == tokens)
        owners = np.searchsorted(rows, known, "right") - 1
        cells, counts = np.unique(owners * len(self.terms) + places[known], return_counts=True)
        return cells // len(self.terms), cells % len(self.terms), counts


def _term_totals(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents hold each term; the two numbers after the terms count documents with terms, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        totals = np.zeros(len(index.terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch):
                tokens, rows = word_hashes(part.column("text"), ALPHANUMERIC)
                totals[:-2] += np.bincount(index.counts(tokens, rows)[1], minlength=len(index.terms))
                totals[-2:] += np.count_nonzero(np.diff(rows)), len(tokens)
        held = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(held), pa.array(totals[held])], ["term", "total"])

    return count


def term_weights(documents: int, holders: np.ndarray) -> np.ndarray:
    """``floor(1000 * ln((2N + 2) / (2n + 1)))`` for terms that n of N documents hold."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)


def _best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of each item's BEST highest scores, the smaller id first among equal ones."""
    order = np.lexsort((ids, -scores, items))
    starts = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - starts < BEST]


def _scorer(sent: Broadcast, figures: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, (weights, documents, words) = sent.value, figures.value
        best = [np.zeros(0, np.int64)] * 3  # item, score, doc_id
        least = np.ones(index.size, np.int64)  # that a document needs to enter an item's list
        rows_at_once = max(1, CELLS // max(1, index.size))
        for batch in batches:
            for part in slices(batch):
                tokens, bounds = word_hashes(part.column("text"), ALPHANUMERIC)
                ids = part.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                # Python's integers, since the product can pass 64 bits.
                lengths = [100 - LENGTH_PERCENT + LENGTH_PERCENT * size * documents // words for size in np.diff(bounds).tolist()] if words else []
                lengths = np.array(lengths, np.int64)
                rows, terms, counts = index.counts(tokens, bounds)
                gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * lengths[rows]))
                for low in range(0, len(ids), rows_at_once):
                    start, end = np.searchsorted(rows, [low, low + rows_at_once])
                    holders = index.starts[terms[start:end] + 1] - index.starts[terms[start:end]]
                    skipped = np.cumsum(holders) - holders
                    postings = np.arange(holders.sum()) + np.repeat(index.starts[terms[start:end]] - skipped, holders)
                    totals = np.zeros((min(rows_at_once, len(ids) - low), index.size), np.int64)
                    cells = np.repeat((rows[start:end] - low) * index.size, holders) + index.items[postings]
                    np.add.at(totals.ravel(), cells, np.repeat(gains[start:end], holders) * index.repeats[postings])
                    found, items = np.nonzero(totals >= least)
                    if len(found):
                        best = [np.concatenate(x) for x in zip(best, (items, totals[found, items], ids[low + found]), strict=True)]
                        kept = _best(*best)
                        best = [x[kept] for x in best]
                        full = np.flatnonzero(np.bincount(best[0], minlength=index.size) == BEST)
                        lowest = np.full(index.size, np.iinfo(np.int64).max)
                        np.minimum.at(lowest, best[0], best[1])
                        least[full] = lowest[full]
        items, scores, ids = best
        yield pa.record_batch([pa.array(items), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    return score


def _merged(lists: DataFrame, *group: str) -> DataFrame:
    order = Window.partitionBy("item", *group).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def best_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the BEST documents of ``documents(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of ASCII letters, digits and all characters outside ASCII,
    lower-cased in A-Z. Rare terms weigh more, repeats of a term in a document
    count less and less, and long documents need more of them. A term counts as
    often as the item has it. Scores are whole numbers, so every run ranks
    alike; equal ones rank by ``doc_id``, a null id first. Documents without a
    term of the item are not listed, nor are items without a match. Null texts
    have no terms. Repeated rows of ``items`` are one item, repeated documents
    stand one after the other.

    The items are read in blocks of about BLOCK_BYTES. For each, one pass over
    the documents counts the holders of its terms and one scores. Lists are
    merged in two steps, so that no task gets those of all partitions.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        index = ItemIndex(pa.concat_arrays(table.column("text").chunks) if table.num_rows else pa.array([], pa.string()))
        sent = spark.sparkContext.broadcast(index)
        counted = documents.select("text").mapInArrow(_term_totals(sent), "term long, total long").groupBy("term").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros(len(index.terms) + 2, np.int64)
        totals[counted.column("term").to_numpy()] = counted.column("total").to_numpy()
        figures = spark.sparkContext.broadcast((term_weights(int(totals[-2]), totals[:-2]), int(totals[-2]), int(totals[-1])))
        lists = documents.mapInArrow(_scorer(sent, figures), "item long, doc_id long, score long")
        lists = _merged(lists.withColumn("part", F.spark_partition_id() % MERGED), "part").drop("rank", "part")
        lists = _merged(lists)
        names = spark.createDataFrame(table.select(["item_id"]).append_column("item", pa.array(np.arange(table.num_rows))))
        found.append(checkpointed(lists.join(small_side(names, table.num_rows), "item").select("item_id", "rank", "doc_id", "score")))
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best rows of ``documents`` for each item of ``benchmark``."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
