"""Removing lines that many documents repeat.

Lines are counted over all documents. Those that enough documents hold go into
an index cut into shards: a minimal perfect hash gives each line a slot
in compact arrays of fingerprints and last documents. The hashes of the
documents' lines are sent to their shards and looked up in these arrays; each
document then gets back which of its lines go. The texts are read three times,
however large the index is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import LOWER, NOT_SPACE, SLICE_BYTES, joined, mix, signed, slices, span_hashes, text_bytes, text_slices
from spendlens.llm.tables import read_table, small_side
from spendlens.session import checkpointed

MIN_CHARS = 20
MIN_DOCUMENTS = 3
NO_ID = np.iinfo(np.int64).min
SHARD_LINES = 100_000  # about 2 MB
SHARD_FINDS = 2_000_000  # lines found by one copy of a shard; shards of very common lines get more copies
ROOM = 2  # bits for each line at a level of the perfect hash
LEVEL_STEP = 0x9E3779B97F4A7C15

SHARD = pa.struct([("sizes", pa.binary()), ("bits", pa.binary()), ("fingerprints", pa.binary()), ("last_ids", pa.binary())])
SHARD_SQL = "shard long, finds long, arrays struct<sizes:binary,bits:binary,fingerprints:binary,last_ids:binary>"
KEPT = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
KEPT_SQL = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line starts and ends, and each text's bounds in the lines."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([bounds[1:], breaks]))
    return starts, ends, np.arange(len(bounds)) + np.searchsorted(breaks, bounds)


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines' bounds without white space at both ends; those of an empty line are 0."""
    solid = np.flatnonzero(NOT_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = last > first
    solid = np.append(solid, 0)
    return np.where(filled, solid[first], 0), np.where(filled, solid[last - 1] + 1, 0)


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of lines of about SLICE_BYTES: their places, their bytes in lower case, and their keys' bounds in these."""
    cuts = [0, *(np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist(), len(starts)]
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if first < last:
            low = starts[first]
            piece = LOWER[data[low : ends[last - 1]]]
            yield slice(first, last), piece, *stripped(piece, starts[first:last] - low, ends[first:last] - low)


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two independent hashes of each line's key, whether it is long enough, and each text's bounds in the lines."""
    data, bounds = text_bytes(texts)
    starts, ends, rows = line_bounds(data, bounds)
    keys, reading, long = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64), np.zeros(len(starts), bool)
    for lines, piece, lows, highs in _keys(data, starts, ends):
        chars = np.concatenate([[0], np.cumsum((piece & 0xC0) != 0x80)])
        long[lines] = chars[highs] - chars[lows] >= MIN_CHARS
        del chars  # before the hashes take as much
        keys[lines] = span_hashes(piece, lows, highs)
        reading[lines] = span_hashes(piece ^ np.uint8(0x5A), lows, highs)
    return keys, reading, long, rows


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            keys, prints, long, rows = line_keys(part.column("text"))
            chosen = np.flatnonzero(long)
            owners = np.searchsorted(rows, chosen, "right") - 1
            order = np.lexsort((prints[chosen], keys[chosen], owners))
            chosen, owners = chosen[order], owners[order]
            new = np.ones(len(chosen), bool)
            new[1:] = (owners[1:] != owners[:-1]) | (keys[chosen[1:]] != keys[chosen[:-1]]) | (prints[chosen[1:]] != prints[chosen[:-1]])
            chosen, owners = chosen[new], owners[new]
            holders = [part.column(x).take(pa.array(owners)) for x in ("id", "text_hash")]
            yield pa.record_batch([pa.array(signed(keys[chosen])), pa.array(signed(prints[chosen])), *holders], ["line", "fingerprint", "id", "text_hash"])


class PerfectHash:
    """Gives each of a set of distinct keys its own slot, without storing the keys.

    At each level the keys that meet no other take a bit; the others go on to
    the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits, dtype=np.int32) - 1

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * LEVEL_STEP % 2**64)) % np.uint64(size)).astype(np.intp)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bits = [], [np.zeros(0, bool)]
        while len(keys):
            size = ROOM * len(keys) + 1
            places = cls.places(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            keys = keys[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate(bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; an unknown key gets any slot, or -1."""
        out, open_keys, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = start + self.places(keys[open_keys], level, size)
            found = self.bits[places]
            out[open_keys[found]] = self.rank[places[found]]
            open_keys = open_keys[~found]
            start += size
        return out


def _shard_arrays(table: pa.Table) -> pa.Table:
    keys, prints = (table.column(x).to_numpy().view(np.uint64) for x in ("line", "fingerprint"))
    keys, first = np.unique(keys, return_index=True)
    index = PerfectHash.build(keys)
    slots = index.slots(keys)
    placed = []
    for values in (prints, table.column("last_id").to_numpy()):
        out = np.zeros(len(keys), values.dtype)
        out[slots] = values[first]
        placed.append(out.tobytes())
    arrays = dict(zip(SHARD.names, [index.sizes.tobytes(), np.packbits(index.bits).tobytes(), *placed], strict=True))
    return pa.table({
        "shard": table.column("shard")[:1], "finds": pa.array([pc.sum(table.column("documents")).as_py()], pa.int64()),
        "arrays": pa.array([arrays], SHARD),
    })


class LineShard:
    """One shard of the index, as the tasks use it."""

    def __init__(self, arrays: dict) -> None:
        sizes = np.frombuffer(arrays["sizes"], np.int64)
        self.index = PerfectHash(sizes, np.unpackbits(np.frombuffer(arrays["bits"], np.uint8), count=int(sizes.sum())).astype(bool))
        self.fingerprints, self.last_ids = np.frombuffer(arrays["fingerprints"], np.uint64), np.frombuffer(arrays["last_ids"], np.int64)

    def repeated(self, keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Places of the lines that the shard holds with a later document than their own."""
        slots = self.index.slots(keys)
        asked = np.flatnonzero(slots >= 0)
        slots = slots[asked]
        return asked[(self.fingerprints[slots] == prints[asked]) & (self.last_ids[slots] != ids[asked])]


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's arrays come first, then the lines to look up in them."""
    shard = None
    for batch in batches:
        arrays = batch.column("arrays")
        cuts = np.union1d([0, batch.num_rows], np.flatnonzero(arrays.is_valid())).tolist()
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if arrays[start].is_valid:
                shard, start = LineShard(arrays[start].as_py()), start + 1
            asked = batch.select(["line", "fingerprint", "id", "text_hash"]).slice(start, end - start)
            if asked.num_rows:
                keys, prints, ids = (asked.column(x).to_numpy() for x in ("line", "fingerprint", "id"))
                yield asked.take(pa.array(shard.repeated(keys.view(np.uint64), prints.view(np.uint64), ids))).select(["id", "text_hash", "line"])


def remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose keys its list in ``dropped`` holds, and its counts of lines."""
    data, bounds = text_bytes(texts)
    starts, ends, rows = line_bounds(data, bounds)
    owners = np.repeat(np.arange(len(texts)), np.diff(rows))
    keys = np.zeros(len(starts), np.uint64)
    for lines, piece, lows, highs in _keys(data, starts, ends):
        keys[lines] = span_hashes(piece, lows, highs)
    keys += owners.astype(np.uint64) * np.uint64(LEVEL_STEP)
    wanted = dropped.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    wanted = wanted + pc.list_parent_indices(dropped).to_numpy().astype(np.uint64) * np.uint64(LEVEL_STEP)
    kept = ~np.isin(keys, wanted)
    # A line goes with the line break before it. So does the break before the first line that stays.
    inner = np.arange(len(kept)) != rows[owners]
    before = np.cumsum(kept) - kept
    turns = np.zeros(len(data) + 1, np.int8)  # 1 where dropped bytes begin, -1 where they end
    np.add.at(turns, (starts - inner)[~kept], 1)
    np.subtract.at(turns, ends[~kept], 1)
    stays = np.cumsum(turns[:-1], dtype=np.int8) == 0
    stays[starts[kept & inner & (before == before[rows[owners]])] - 1] = False
    sizes = [np.count_nonzero(stays[low:high]) for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    offsets = np.cumsum([0, *sizes], dtype=np.int64)
    left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[stays]))
    gone = np.bincount(owners[~kept], minlength=len(texts))
    return pa.StructArray.from_arrays([left.cast(pa.string()), pa.array(np.diff(rows), pa.int64()), pa.array(gone, pa.int64())], fields=list(KEPT))


def _remaining(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    parts, start = [], 0
    for part in text_slices(texts):
        parts.append(remove_lines(part, dropped.slice(start, len(part))))
        start += len(part)
    return joined(parts, KEPT)


def _repeated_lines(lines: DataFrame) -> DataFrame:
    """``(id, text_hash, line)`` of the lines to drop, from each document's distinct ones."""
    spark = lines.sparkSession
    held = lines.groupBy("line", "fingerprint").agg(F.count("*").alias("documents"), F.max("id").alias("last_id"))
    held = checkpointed(held.where(F.col("documents") >= MIN_DOCUMENTS))
    # Lines that no shard knows are spread over all shards, so there are at least as many as tasks.
    shards = max(1 + held.count() // SHARD_LINES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    number = F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")
    index = checkpointed(held.select("*", number).groupBy("shard").applyInArrow(_shard_arrays, SHARD_SQL))
    copies = index.select("shard", (1 + F.floor(F.col("finds") / SHARD_FINDS)).alias("copies"))
    asked = lines.select("*", number).join(small_side(copies, shards), "shard")
    asked = asked.select("shard", F.pmod("text_hash", "copies").alias("copy"), "line", "fingerprint", "id", "text_hash")
    loaded = index.join(small_side(copies, shards), "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "arrays")
    both = asked.unionByName(loaded, allowMissingColumns=True).repartition("shard", "copy")
    return both.sortWithinPartitions("shard", "copy", F.col("arrays").isNull()).mapInArrow(_look_up, "id long, text_hash long, line long")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for each row of ``documents(doc_id, text)``, repeated lines removed.

    Lines count as equal when they are after stripping ASCII white space and
    lower-casing A-Z. A line of at least MIN_CHARS characters that at least
    MIN_DOCUMENTS rows hold stays only in those with its largest ``doc_id``.
    Null and empty texts are one empty line. The other lines stay as they are.
    Rows without an id count as documents before all others: they lose a
    repeated line unless only such rows hold it.
    """
    # Rows are told apart by id and text; equal ones lose the same lines.
    documents = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash"))
    lines = documents.mapInArrow(_distinct_lines, "line long, fingerprint long, id long, text_hash long")
    dropped = _repeated_lines(lines).groupBy("id", "text_hash").agg(F.collect_set("line").alias("dropped"))
    remaining = F.arrow_udf(_remaining, KEPT_SQL)
    found = documents.join(dropped, ["id", "text_hash"], "left").select("doc_id", remaining("text", "dropped").alias("kept"))
    return found.select("doc_id", "kept.text", "kept.n_lines", "kept.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every row of ``documents`` and the hash of the text that stays."""
    kept = without_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
