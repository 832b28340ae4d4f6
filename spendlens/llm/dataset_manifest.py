"""A manifest of all documents as hash trees, to prove which of them are unchanged.

Each source's documents are the leaves of a tree in which up to FANOUT
neighbours share a parent; the sources' roots are the leaves of one more tree.
Trees are cut into blocks of LEVELS levels above their leaves, and the roots of
the blocks are the leaves of the next tier of blocks. A block's nodes lie in
van Emde Boas order: the upper half of its levels, then each subtree below
them, every part laid out in the same way. The way from a leaf to the root thus
crosses few stretches of memory, whatever the size of a cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, small_side
from spendlens.session import checkpointed, scratch_path

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT**LEVELS  # leaves of a full block
DIGEST = 32  # bytes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATHS_AT_ONCE = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK_SQL = "tree string, number long, blocks long, leaves int, height int, root binary, nodes binary"
DOCUMENTS_SQL = BLOCK_SQL + ", doc_ids array<long>, received array<binary>"
PATH_SQL = "tree string, number long, before array<string>, after array<string>"
PROOF_SQL = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
KINDS = {
    "long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary()),
}


def arrow_rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as Arrow columns of a schema in SQL."""
    fields = [x.split(" ") for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.record_batch([pa.array(x, KINDS[kind]) for x, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def nodes_at(leaves: np.ndarray | int, level: int) -> np.ndarray | int:
    """Nodes of a tree at a level; its leaves are level 0."""
    return -(-leaves // FANOUT**level)


def address(level: int, index: np.ndarray, leaves: np.ndarray | int, levels: int) -> np.ndarray:
    """Places of a level's nodes in the van Emde Boas order of a tree of so many leaves and levels.

    Only the last nodes of a level can be missing, so all subtrees before a
    node's own are full and its place needs no look-up.
    """
    if levels == 1:
        return np.zeros_like(index)
    low = levels // 2  # levels of the subtrees below
    if level >= low:
        return address(level - low, index, nodes_at(leaves, low), levels - low)
    width, inner = FANOUT ** (low - 1), FANOUT ** (low - 1 - level)  # leaves of a full subtree, and its nodes at this level
    subtree = index // inner
    before = sum(nodes_at(leaves, x) for x in range(low, levels)) + subtree * sum(nodes_at(width, x) for x in range(low))
    return before + address(level, index % inner, np.minimum(width, leaves - subtree * width), low)


@lru_cache(maxsize=64)
def _places(leaves: int, height: int) -> list[list[int]]:
    return [address(x, np.arange(nodes_at(leaves, x)), leaves, height + 1).tolist() for x in range(height + 1)]


def combined(*hashes: str) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


class Block:
    """One block of a tree; its hashes are handed out as hexadecimal text."""

    def __init__(self, leaves: int, height: int, nodes: bytes | bytearray) -> None:
        self.leaves, self.height, self.nodes, self.places = leaves, height, nodes, _places(leaves, height)

    @classmethod
    def build(cls, leaves: list[bytes], height: int) -> Block:
        """Fill the levels from the leaves up."""
        size = sum(nodes_at(len(leaves), x) for x in range(height + 1))
        block = cls(len(leaves), height, bytearray(size * DIGEST))
        for index, leaf in enumerate(leaves):
            block._put(0, index, leaf)
        for level in range(1, height + 1):
            for index in range(nodes_at(len(leaves), level)):
                children = block.between(level - 1, index * FANOUT, (index + 1) * FANOUT)
                block._put(level, index, bytes.fromhex(combined(children)))
        return block

    def _put(self, level: int, index: int, digest: bytes) -> None:
        place = self.places[level][index] * DIGEST
        self.nodes[place : place + DIGEST] = digest

    def between(self, level: int, start: int, end: int) -> str:
        """The hashes of neighbouring nodes in a row, as far as there are any."""
        return b"".join([self.nodes[x * DIGEST : (x + 1) * DIGEST] for x in self.places[level][start:end]]).hex()

    def beside(self, leaf: int) -> tuple[list[str], list[str]]:
        """For each level on the way up, the siblings' hashes before and after the node passed."""
        before, after = [], []
        for level in range(self.height):
            node = leaf // FANOUT**level
            first = node - node % FANOUT
            before.append(self.between(level, first, node))
            after.append(self.between(level, node + 1, first + FANOUT))
        return before, after


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf gives with the siblings of its way up."""
    for left, right in zip(before, after, strict=True):
        leaf = combined(left, leaf, right)
    return leaf


def document_hash(text: Column) -> Column:
    """The hash of a document's FIELDS, each ``-`` if null, else its length in bytes, a colon and its value."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    marked = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """The leaves with their ``number``, from 0 in each ``tree``, and the tree's ``total``.

    Ranges of the order are numbered on their own; each adds what the ranges
    before it hold of the tree.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = checkpointed(ranged.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    starts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = checkpointed(starts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("total")))
    joined = ranged.join(small_side(starts, starts.count()), ["tree", "part"])
    return joined.withColumn("number", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block(rows: pa.Table) -> pa.Table:
    """One stored block from its leaves."""
    rows = rows.sort_by("number")
    total = rows.column("total")[0].as_py()
    height = LEVELS if total > BLOCK else next(x for x in range(LEVELS + 1) if FANOUT**x >= total)
    block = Block.build(rows.column("leaf").to_pylist(), height)
    number, root = rows.column("number")[0].as_py() // BLOCK, bytes.fromhex(block.between(height, 0, 1))
    values, schema = (rows.column("tree")[0].as_py(), number, nodes_at(total, LEVELS), len(rows), height, root, bytes(block.nodes)), BLOCK_SQL
    if "doc_id" in rows.column_names:
        values, schema = (*values, rows.column("doc_id").to_pylist(), rows.column("received").to_pylist()), DOCUMENTS_SQL
    return pa.Table.from_batches([arrow_rows([values], schema)])


def _write_tiers(leaves: DataFrame, folder: str, schema: str = BLOCK_SQL) -> list[str]:
    """Store the trees over numbered leaves, tier by tier, until each has one block on top; returns the tiers' folders."""
    spark, tiers = leaves.sparkSession, []
    while not tiers or not leaves.isEmpty():
        blocks = leaves.groupBy("tree", F.expr(f"number div {BLOCK}")).applyInArrow(_block, BLOCK_SQL if tiers else schema)
        tiers.append(f"{folder}/tier-{len(tiers)}")
        blocks.write.parquet(tiers[-1])
        leaves = spark.read.parquet(tiers[-1]).where("blocks > 1").select("tree", "number", F.col("blocks").alias("total"), F.col("root").alias("leaf"))
    return tiers


def _roots(spark: SparkSession, tiers: list[str]) -> DataFrame:
    """``(tree, root)`` of all trees."""
    found = [spark.read.parquet(tier).where("blocks = 1").select("tree", "root") for tier in tiers]
    for other in found[1:]:
        found[0] = found[0].union(other)
    return found[0]


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[dict, Block]]:
    for place in range(batch.num_rows):
        row = batch.slice(place, 1).to_pylist()[0]
        yield row, Block(row["leaves"], row["height"], row["nodes"])


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings beside the whole way up from each leaf."""
    for batch in batches:
        for row, block in _opened(batch):
            for start in range(0, block.leaves, PATHS_AT_ONCE):
                found = []
                for leaf in range(start, min(start + PATHS_AT_ONCE, block.leaves)):
                    before, after = block.beside(leaf)
                    found.append((row["tree"], row["number"] * BLOCK + leaf, before + row["before"], after + row["after"]))
                yield arrow_rows(found, PATH_SQL)


def _lowest_blocks(spark: SparkSession, tiers: list[str], tops: DataFrame) -> DataFrame:
    """The blocks of the first tier with the siblings ``before`` and ``after`` each node from their root up; ``tops`` has those above each tree."""
    paths = None
    for tier in reversed(tiers):
        blocks = spark.read.parquet(tier)
        found = blocks.where("blocks = 1").join(small_side(tops, 1000 * tops.count()), "tree")
        if paths is not None:
            lower = blocks.where("blocks > 1").join(small_side(paths, 1000 * paths.count()), ["tree", "number"])
            found = found.unionByName(lower)
        if tier != tiers[0]:
            paths = checkpointed(found.mapInArrow(_leaf_paths, PATH_SQL))
    return found


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in _opened(batch):
            found = []
            for place, (doc_id, received) in enumerate(zip(row["doc_ids"], row["received"], strict=True)):
                before, after = block.beside(place)
                before, after = before + row["before"], after + row["after"]
                leaf = block.between(0, place, place + 1)
                siblings = combined(*(x for pair in zip(before, after, strict=True) for x in pair))
                found.append((doc_id, leaf, row["subroot"].hex(), siblings, fold(received.hex() if received else leaf, before, after)))
            yield arrow_rows(found, PROOF_SQL)


def prove_documents(documents: DataFrame, received: Column, folder: str) -> DataFrame:
    """Store the manifest of ``documents`` in a new ``folder`` and check the texts ``received`` later against it.

    Gives ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``
    for each row: its hash, those of its source's and of the whole tree, the
    hash of all siblings on its way up, and the root that the received text
    gives with these siblings. It is verified if that is the root.

    Documents stand in the order of source (null first) and ``doc_id``. Null
    values differ from empty ones. Rows of one id, or without any, are leaves
    of their own, ordered by hash. Without documents there is no root.
    """
    spark = documents.sparkSession
    leaves = documents.select(
        # Marked, so that a null source comes first and differs from an empty one.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        document_hash(F.col("text")).alias("leaf"), F.when(~received.eqNullSafe(F.col("text")), document_hash(received)).alias("received"),
    )
    tiers = _write_tiers(numbered(checkpointed(leaves), "doc_id", "leaf"), f"{folder}/documents", DOCUMENTS_SQL)
    subroots = _roots(spark, tiers)
    sources = checkpointed(numbered(subroots.select(F.lit("sources").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf")), "source"))
    upper_tiers = _write_tiers(sources.drop("source"), f"{folder}/sources")
    root = _roots(spark, upper_tiers).first()

    nothing = F.array().cast("array<string>")
    top = spark.range(1).select(F.lit("sources").alias("tree"), nothing.alias("before"), nothing.alias("after"))
    paths = _lowest_blocks(spark, upper_tiers, top).mapInArrow(_leaf_paths, PATH_SQL)
    tops = checkpointed(sources.select("source", "number", F.col("leaf").alias("subroot")).join(paths, "number").select(F.col("source").alias("tree"), "before", "after"))
    blocks = _lowest_blocks(spark, tiers, tops)
    named = subroots.toDF("tree", "subroot")
    proofs = blocks.join(small_side(named, 1000 * sources.count()), "tree").mapInArrow(_proofs, PROOF_SQL)
    root = F.lit(root["root"].hex() if root else None).cast("string")
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for every row of ``documents``, a fifth of which arrive with their text in lower case."""
    documents = read_table(spark, folder, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    received = F.when(chosen, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return prove_documents(documents, received, scratch_path(spark, "manifest"))
