"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its distinct five-word shingles. Its sketch keeps the
smallest shingle hashes. Inverted lists of retained values bring similar
documents together, the sketch of two documents' union estimates their
similarity, and the full sets confirm it. Neighbours in the lists come first;
lists that still hold several components are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.arrays import NOT_SPACE, mix, run_hashes, signed, slices, word_hashes
from spendlens.llm.components import connected_components
from spendlens.llm.tables import read_table, small_side
from spendlens.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH = 32  # retained values
LISTS = 8  # retained values whose lists are searched for neighbours
NEIGHBOURS = 16  # partners that a document is compared with on either side in each list
ESTIMATE = 0.4  # of neighbours' similarity, to confirm it at once
OVERLAP = 9  # retained values that similar documents share; fewer have a chance of 4 in a billion
NO_VALUE = np.uint32(0xFFFFFFFF)
KNOWN = 100_000  # retained values whose frequency all tasks know, at most
SHORT = 64  # documents in a list whose pairs are written out
BLOCK = 1024  # documents of a long list; every two blocks are compared in one place
COLUMNS = 4096  # shingles counted at a time


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes; a text of fewer words is one shingle, without words none."""
    tokens, rows = word_hashes(batch.column("text"), NOT_SPACE)
    shingles = run_hashes(tokens, SHINGLE_WORDS)
    for low, high in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if high - low >= SHINGLE_WORDS:
            yield np.unique(shingles[low : high - SHINGLE_WORDS + 1])
        else:
            yield run_hashes(tokens[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def set_id(values: np.ndarray) -> int:
    """One number for a whole set."""
    return int(signed(np.bitwise_xor.reduce(mix(values), keepdims=True))[0]) if len(values) else 0


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sizes, ids, sketches = [], [], []
            for values in shingle_sets(part):
                sizes.append(len(values))
                ids.append(set_id(values))
                sketches.append(values[:SKETCH].tobytes())
            yield pa.record_batch(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each listed value: the value and the sketch read as a ring from there, to sort like by like."""
    for batch in batches:
        listed, rings, sources = [], [], []
        for row, sketch in enumerate(batch.column("sketch").to_pylist()):
            values = np.frombuffer(sketch, np.uint64)
            short = (values >> np.uint64(32)).astype(">u4")
            for start in range(min(LISTS, len(values))):
                rings.append(np.roll(short, -start).tobytes())
                sources.append(row)
            listed.append(values[:LISTS])
        taken = batch.select(["set_id", "n_shingles"]).take(pa.array(sources, pa.int64()))
        listed = signed(np.concatenate(listed)) if listed else np.zeros(0, np.int64)
        yield pa.record_batch([pa.array(listed), pa.array(rings, pa.binary()), *taken.columns], ["value", "ring", "set_id", "n_shingles"])


def _matrix(rings: pa.Array) -> np.ndarray:
    """Sketches as rows of equal length, filled up with NO_VALUE."""
    lengths = np.diff(np.frombuffer(rings.buffers()[1], np.int32)[rings.offset : rings.offset + len(rings) + 1]) // 4
    out = np.full((len(rings), SKETCH), NO_VALUE, np.uint32)
    out[np.arange(SKETCH) < lengths[:, None]] = np.frombuffer(b"".join(rings.to_pylist()), ">u4")
    return out


def union_estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of row pairs: the share of their union's smallest values that both sketches hold."""
    merged = np.sort(np.concatenate([left, right], axis=1), axis=1)
    real = merged != NO_VALUE
    again = np.zeros(merged.shape, bool)
    again[:, 1:] = (merged[:, 1:] == merged[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, axis=1)
    shared = (again & (rank <= SKETCH)).sum(axis=1)
    return shared / np.maximum(1, np.minimum(SKETCH, rank[:, -1]))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents close to each other in an inverted list whose estimate allows the similarity."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = (batch.column("value").to_numpy(), batch.column("set_id").to_numpy(), batch.column("n_shingles").to_numpy(), _matrix(batch.column("ring")))
        kept = 0 if held is None else len(held[0])
        values, ids, sizes, sketches = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
        for step in range(1, min(NEIGHBOURS, len(values) - 1) + 1):
            right = np.arange(max(step, kept), len(values))
            left = right - step
            alike = (values[left] == values[right]) & (100 * np.minimum(sizes[left], sizes[right]) >= SIMILARITY_PERCENT * np.maximum(sizes[left], sizes[right]))
            for some in np.array_split(np.flatnonzero(alike), 1 + alike.sum() // 50_000):
                a, b = left[some], right[some]
                estimate = union_estimate(sketches[a], sketches[b])
                good = estimate >= ESTIMATE
                a, b = ids[a[good]], ids[b[good]]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(estimate[good])], ["a", "b", "estimate"])
        held = tuple(x[-NEIGHBOURS:] for x in (values, ids, sizes, sketches))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingle hashes, and their first 16 bits."""
    for batch in batches:
        for part in slices(batch):
            ids, full, rough = [], [], []
            for values in shingle_sets(part):
                ids.append(set_id(values))
                full.append(values.tobytes())
                rough.append((values >> np.uint64(48)).astype(np.uint16).tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(full, pa.binary()), pa.array(rough, pa.binary())]
            yield pa.record_batch(columns, ["set_id", "full", "rough"])


def _sets_of(documents: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_id, full, rough)`` of the ``wanted(set_id)``, read from the first document of each."""
    holders = checkpointed(classes.join(wanted, "set_id", "left_semi").select(F.col("first_id").alias("holder")).distinct())
    texts = documents.join(small_side(holders, holders.count()), F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    return texts.mapInArrow(_full_sets, "set_id long, full binary, rough binary").dropDuplicates(["set_id"])


def _similar(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps pairs whose sets are similar enough. Shortened hashes can only raise the similarity found."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
                merged = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in (left, right)]))
                shared = int((merged[1:] == merged[:-1]).sum())
                good.append(100 * shared >= SIMILARITY_PERCENT * (len(merged) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return keep


def _confirm(pairs: DataFrame, sets: DataFrame, column: str, kind: type) -> DataFrame:
    """The pairs whose shingle sets in ``column`` are similar enough."""
    sets = sets.select("set_id", column)
    joined = pairs.join(sets.toDF("a", "left_set"), "a").join(sets.toDF("b", "right_set"), "b")
    return joined.select("a", "b", "left_set", "right_set").mapInArrow(_similar(kind), "a long, b long")


def _retained(batch: pa.RecordBatch) -> np.ndarray:
    """The retained values of each row in ascending order, filled up with the largest number."""
    lengths = np.diff(np.frombuffer(batch.column("sketch").buffers()[1], np.int32)[batch.column("sketch").offset :][: batch.num_rows + 1]) // 8
    out = np.full((batch.num_rows, SKETCH), np.iinfo(np.uint64).max, np.uint64)
    out[np.arange(SKETCH) < lengths[:, None]] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64)
    return out


def _all_retained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _retained(batch)
        yield pa.record_batch([pa.array(signed(values[values < np.iinfo(np.uint64).max]))], ["value"])


def _rarest(common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each set's rarest retained values, so many that two sets which share OVERLAP of all have one of them in common."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for batch in batches:
            values = _retained(batch)
            held = (values < np.iinfo(np.uint64).max).sum(axis=1)
            place = np.searchsorted(known[:-1], values)
            order = np.argsort(np.where(known[place] == values, counts[place], 0) + (values == np.iinfo(np.uint64).max) * (1 << 62), axis=1, kind="stable")
            shared = np.minimum(OVERLAP, -(-SIMILARITY_PERCENT * batch.column("n_shingles").to_numpy() // 100))
            taken = np.arange(SKETCH) < (held - shared + 1)[:, None]
            ids = np.repeat(batch.column("set_id").to_numpy(), taken.sum(axis=1))
            yield pa.record_batch([pa.array(signed(np.take_along_axis(values, order, axis=1)[taken])), pa.array(ids)], ["value", "set_id"])

    return first


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets have in common, as a square matrix."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    again = np.concatenate([[False], values[1:] == values[:-1], [False]])
    several = again[1:] | again[:-1]
    columns, owners = np.cumsum(~again[:-1][several]) - 1, owners[several]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        start, end = np.searchsorted(columns, [low, low + COLUMNS])
        holds = np.zeros((len(sets), int(columns[end - 1]) + 1 - low), np.float32)
        holds[owners[start:end], columns[start:end] - low] = 1
        shared += holds @ holds.T
    return shared


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each list, or pair of its blocks; they come sorted by it."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = np.stack([rows.column(x).to_numpy() for x in ("value", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield rows.slice(start, end - start)
        held = rows.slice(cuts[-1])
    if held is not None:
        yield held


def _likely_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of a list that share enough retained values with one of another component there."""
    for rows in _lists(batches):
        components = rows.column("component").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("sketch")]
        needed = np.minimum(OVERLAP, np.array([-(-SIMILARITY_PERCENT * len(x) // 100) for x in sets]))
        likely = (shared_counts(sets) >= np.minimum(needed[:, None], needed)) & (components[:, None] != components)
        yield rows.filter(pa.array(likely.any(axis=1))).drop_columns(["sketch"])


def _bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of similar sets that stand in one list."""
    for rows in _lists(batches):
        components = rows.column("component").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("full")]
        sizes, shared = np.array([len(x) for x in sets]), shared_counts(sets)
        left, right = np.nonzero(100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - shared))
        ends = np.stack([components[left], components[right]])
        ends = np.unique(ends[:, ends[0] < ends[1]], axis=1)
        yield pa.record_batch([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches share enough values."""
    for batch in batches:
        left, right = (_retained(batch.select([f"{side}_sketch"]).rename_columns(["sketch"])) for side in ("left", "right"))
        merged = np.sort(np.concatenate([left, right], axis=1), axis=1)
        shared = ((merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] < np.iinfo(np.uint64).max)).sum(axis=1)
        held = np.minimum(*((x < np.iinfo(np.uint64).max).sum(axis=1) for x in (left, right)))
        yield batch.select(["a", "b"]).filter(pa.array(shared >= np.minimum(OVERLAP, -(-SIMILARITY_PERCENT * held // 100))))


def _missing_links(documents: DataFrame, classes: DataFrame, reached: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the components of all similar sets that ``reached(set_id, component)`` has apart.

    Two sets whose sketches share OVERLAP values share one of the rarest of
    them, whatever order ranks these. Only lists of such values that hold
    several components are compared, each in full: short ones by their pairs,
    long ones by pairs of blocks. What the sketches let pass is confirmed on
    the full sets.
    """
    spark = documents.sparkSession
    values = classes.mapInArrow(_all_retained, "value long").groupBy("value").count()
    counts = values.where(F.col("count") >= max(2, classes.count() * SKETCH // KNOWN)).toArrow()
    known = counts.column("value").to_numpy().view(np.uint64)
    order = np.argsort(known)
    # The last entry stands for no value.
    common = spark.sparkContext.broadcast((np.append(known[order], np.uint64(0)), np.append(counts.column("count").to_numpy()[order], 0)))

    listed = classes.mapInArrow(_rarest(common), "value long, set_id long")
    listed = listed.join(small_side(reached, reached.count()), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = listed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    mixed = checkpointed(mixed.where("low < high").select("value", "size"))
    listed = checkpointed(listed.join(small_side(mixed, mixed.count()), "value"))

    short = listed.where(F.col("size") <= SHORT)
    left, right = (short.select("value", F.col("set_id").alias(name), F.col("component").alias(f"{name}_component")) for name in ("a", "b"))
    pairs = left.join(right, "value").where("a < b and a_component != b_component").select("a", "b").distinct()
    sketches = classes.select("set_id", "sketch")
    pairs = pairs.join(sketches.toDF("a", "left_sketch"), "a").join(sketches.toDF("b", "right_sketch"), "b")
    pairs = checkpointed(pairs.mapInArrow(_promising, "a long, b long"))

    blocks = F.when(F.col("size") <= 2 * BLOCK, 1).otherwise(F.ceil(F.col("size") / BLOCK)).cast("int")
    members = listed.where(F.col("size") > SHORT).withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block != other")
    members = members.select("set_id", "component", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    place = ["value", "low", "high"]
    together = lambda rows: rows.repartition(*place).sortWithinPartitions(*place)
    likely = together(members.join(sketches, "set_id")).mapInArrow(_likely_members, "set_id long, component long, value long, low int, high int")
    likely = checkpointed(likely)

    wanted = likely.select("set_id").union(pairs.select(F.explode(F.array("a", "b")))).distinct()
    sets = checkpointed(_sets_of(documents, classes, wanted))
    bridges = together(likely.join(sets.drop("rough"), "set_id")).mapInArrow(_bridges, "a long, b long")
    close = checkpointed(_confirm(pairs, sets, "rough", np.uint16))
    found = _confirm(close, sets, "full", np.uint64)
    found = found.join(reached.toDF("a", "left"), "a", "left").join(reached.toDF("b", "right"), "b", "left")
    return bridges.union(found.select(F.coalesce("left", "a"), F.coalesce("right", "b")))


def _first(column: str) -> Column:
    """The smallest value; null comes before all others."""
    return F.when(F.count(column) == F.count("*"), F.min(column))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents(doc_id, text)``.

    Documents are linked when at least 75 % of their joint shingles are common;
    a component holds what links reach and is named by its smallest ``doc_id``,
    the one document to keep. Null texts and texts without words have no
    shingles and link with nothing. Letters differ in case only outside A-Z.
    A null ``doc_id`` counts as the smallest: rows without an id are kept, and
    documents like them have a null ``component_id`` and are not.

    Documents with equal sets are linked first and go on as one. In an inverted
    list a set meets its NEIGHBOURS nearest rows on either side, ordered by the
    rest of their sketches. That finds nearly all links with little work, even
    where thousands share a passage; full comparison of the lists that still
    hold several components finds the rest.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = checkpointed(documents.mapInArrow(_signatures, "doc_id long, n_shingles long, set_id long, sketch binary"))
    filled = signatures.where("n_shingles > 0")
    classes = checkpointed(filled.groupBy("set_id", "n_shingles").agg(_first("doc_id").alias("first_id"), F.first("sketch").alias("sketch")))
    postings = classes.mapInArrow(_postings, "value long, ring binary, set_id long, n_shingles long")
    ordered = postings.repartitionByRange("value", "ring", "set_id").sortWithinPartitions("value", "ring", "set_id")
    pairs = ordered.mapInArrow(_neighbours, "a long, b long, estimate double")
    pairs = checkpointed(pairs.groupBy("a", "b").agg(F.max("estimate").alias("estimate")).where("a < b"))
    sets = checkpointed(_sets_of(documents, classes, pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()))

    # Each document's likeliest partner first; then only pairs that could still join two components.
    ends = pairs.select("a", "b", "estimate").union(pairs.select("b", "a", "estimate")).toDF("node", "partner", "estimate")
    best = ends.groupBy("node").agg(F.max(F.struct("estimate", "partner"))["partner"].alias("partner"))
    first = best.select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")).distinct()
    first = checkpointed(_confirm(first, sets, "full", np.uint64))
    reached = connected_components(first)
    open_pairs = (
        pairs.select("a", "b")
        .join(reached.toDF("a", "left"), "a", "left").join(reached.toDF("b", "right"), "b", "left")
        .where(F.coalesce("left", "a") != F.coalesce("right", "b")).select("a", "b")
    )
    likely = checkpointed(_confirm(open_pairs, sets, "rough", np.uint16))
    reached = connected_components(first.union(_confirm(likely, sets, "full", np.uint64))).toDF("set_id", "component")
    bridged = connected_components(_missing_links(documents, classes, reached)).toDF("component", "whole")

    named = classes.drop("sketch").join(reached, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = named.join(bridged, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    named = checkpointed(named.select("set_id", "n_shingles", "first_id", "component"))
    names = checkpointed(named.groupBy("component").agg(_first("first_id").alias("component_id")))
    named = named.drop("first_id").join(small_side(names, names.count()), "component")
    return (
        signatures.drop("sketch").join(named, ["set_id", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
