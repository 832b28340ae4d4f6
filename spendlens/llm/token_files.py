"""Token ids of documents in grammar-compressed files with random access.

A file holds blocks of whole documents in ``doc_id`` order. In each block,
frequent neighbours are replaced by rules (see ``pair_grammar``); the rules and
the lengths they expand to are stored with it, so one document can be decoded
without the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.arrays import slices
from spendlens.llm.pair_grammar import compress, expand, rule_lengths
from spendlens.llm.tables import read_table, small_side
from spendlens.llm.token_encoder import word_encoder
from spendlens.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20  # of text encoded at once
END = 0  # id written after each document
BLOCK_TOKENS = 1_000_000
SYMBOLS = 1 << 16  # ids and rules of a block, unless the vocabulary is larger

# part and block number the blocks in document order; ends are the documents' bounds in the compressed sequence.
BLOCK = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("tokens", pa.int64()), ("first_rule", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("rules", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int32()), ("sequence", pa.binary()),
])
BLOCK_SQL = (
    "part long, block long, tokens long, first_rule long, doc_ids array<long>, ends array<long>, rules array<long>, "
    "lengths array<long>, width int, sequence binary"
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _block(part: int, number: int, doc_ids: list, pieces: list[np.ndarray], vocabulary: int) -> pa.RecordBatch:
    """In a block, 0 ends a document and an id is stored one higher."""
    plain = np.concatenate(pieces)
    first_rule = vocabulary + 1
    limit = SYMBOLS if first_rule < SYMBOLS else 1 << 31
    sequence, rules = compress(plain, first_rule, limit)
    width = 2 if limit == SYMBOLS else 4
    row = {
        "part": part, "block": number, "tokens": len(plain), "first_rule": first_rule, "doc_ids": doc_ids,
        "ends": (np.flatnonzero(sequence == 0) + 1).tolist(), "rules": rules.ravel().tolist(), "lengths": rule_lengths(rules, first_rule).tolist(),
        "width": width, "sequence": sequence.astype(f"<u{width}").tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], schema=BLOCK)


def _write_blocks(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        encoder, part = word_encoder(path), TaskContext.get().partitionId()
        doc_ids, pieces, size, number = [], [], 0, 0
        for batch in batches:
            for rows in slices(batch, limit=SLICE_BYTES):
                ids, bounds = encoder.encode(rows.column("text"))
                ends = bounds[1:] + np.arange(1, len(bounds))
                plain = np.zeros(len(ids) + len(ends), np.uint32)
                inside = np.ones(len(plain), bool)
                inside[ends - 1] = False
                plain[inside] = ids + np.uint32(1)
                doc_ids += rows.column("doc_id").to_pylist()
                pieces.append(plain)
                size += len(plain)
                if size >= BLOCK_TOKENS:
                    yield _block(part, number, doc_ids, pieces, len(encoder.sizes))
                    doc_ids, pieces, size, number = [], [], 0, number + 1
        if doc_ids:
            yield _block(part, number, doc_ids, pieces, len(encoder.sizes))

    return write


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode every text of ``documents(doc_id, text)`` and write the ids, END after each document, to a new folder.

    Documents stand in ascending ``doc_id`` order, null ids first, equal ids by
    text. A null text gives the end id only. ``tokenizer`` is the path of a
    byte-level vocabulary that all tasks can read.
    """
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_blocks(tokenizer or default_tokenizer()), BLOCK_SQL).write.parquet(folder)


def decode(block: dict, document: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of one document of a block by its place, or of all its documents, and where each ends."""
    sequence = np.frombuffer(block["sequence"], f"<u{block['width']}")
    if document is not None:
        sequence = sequence[block["ends"][document - 1] if document else 0 : block["ends"][document]]
    rules, lengths = np.array(block["rules"], np.int64).reshape(-1, 2), np.array(block["lengths"], np.int64)
    plain = expand(sequence, rules, lengths, block["first_rule"])
    return np.where(plain == 0, END, plain - np.uint32(1)).astype("<u4"), np.flatnonzero(plain == 0) + 1


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            ids, ends = decode(block)
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[low:high].data) for low, high in zip(starts.tolist(), ends.tolist(), strict=True)]
            columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"], pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of a folder, each with the number of ids before it, ``start``.

    The running sum goes over one row for each BLOCK_TOKENS ids.
    """
    blocks = spark.read.parquet(folder)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return blocks.join(small_side(starts, blocks.count()), ["part", "block"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, computed from its decoded ids."""
    return read_blocks(spark, folder).mapInArrow(_read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files into the shared scratch folder and read back where each document lies."""
    target = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), target)
    return token_index(spark, target)
