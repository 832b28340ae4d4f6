"""Mixing document sources to target weights by entropy balancing.

Each source gets a target number of words. The documents' rates, the expected
copies of each, are the ones closest to 1 in relative entropy that meet the
targets: ``min(MAX_COPIES, exp(tilt * length))`` with one tilt per source,
found by Newton's method on the dual problem. The rates are then rounded to
whole copies so that each source's words stay at its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, small_side
from spendlens.session import checkpointed

WEIGHTS = (5, 2, 1)  # by place in the sorted list of sources, repeating
TOTAL_SHARE = 1.5  # words of the mix for each word of the documents
MAX_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"

TOLERANCE = 1e-4  # of a target, for the tilts; rounding settles the rest
MAX_ROUNDS = 60
BINS = 4096  # of a source's rounding order; one of them is looked at row by row
FILLS = 5


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """``(source, place, source_size, target)`` from ``sizes(source, size)``, one row per source.

    Sources sort by code point, null last. They share ``total_share`` of all
    words by weight; what would exceed MAX_COPIES times a source's words goes
    to the others by weight. Everything after the first grouping has one row
    per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limited = totals.withColumn("place", place).withColumn("weight", weight).withColumn("limit", MAX_COPIES * F.col("source_size").cast("double"))

    # Sources in the order in which a rising common level reaches their limits. The level is highest where the first
    # source stays below its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = total_share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    leveled = limited.withColumn("level", level)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return leveled.select("source", "place", "source_size", "documents", target.alias("target"))


def _rate(tilt: str = "tilt") -> Column:
    """Copies asked of a document by its length relative to its source's mean; a null tilt means the limit."""
    return F.coalesce(F.least(F.lit(float(MAX_COPIES)), F.exp(F.col(tilt) * F.col("length"))), F.lit(float(MAX_COPIES)))


def solve_tilts(lengths: DataFrame, sources: DataFrame) -> DataFrame:
    """``(place, tilt)``: for each source the tilt whose rates give its target.

    ``lengths(place, size, length, documents)`` holds how many documents of a
    source share a size, which is all that the dual needs. Every round is one
    grouping for all sources together. A step that leaves the known bounds is
    replaced by their middle.
    """
    shortest = lengths.where("size > 0").groupBy("place").agg(F.min("length").alias("shortest"))
    ratio = F.log(F.col("target") / F.col("source_size")) / F.col("shortest")
    state = sources.join(shortest, "place").where(F.col("target") < MAX_COPIES * F.col("source_size") * (1 - 1e-9)).select(
        "place", "target", F.lit(0.0).alias("tilt"),
        F.least(ratio, F.lit(0.0)).alias("low"), (F.lit(math.log(MAX_COPIES)) / F.col("shortest")).alias("high"), F.lit(1.0).alias("error"),
    )
    state = checkpointed(state)
    for _ in range(MAX_ROUNDS):
        free = F.exp(F.col("tilt") * F.col("length"))
        words = F.col("documents") * F.col("size")
        sums = lengths.join(small_side(state, state.count()), "place").groupBy("place", "target", "tilt", "low", "high").agg(
            F.sum(words * _rate()).alias("reached"),
            F.sum(F.when(free < MAX_COPIES, words * F.col("length") * free).otherwise(0.0)).alias("slope"),
        )
        below = F.col("reached") < F.col("target")
        sums = sums.withColumn("low", F.when(below, F.col("tilt")).otherwise(F.col("low")))
        sums = sums.withColumn("high", F.when(below, F.col("high")).otherwise(F.col("tilt")))
        error = F.log(F.col("reached") / F.col("target"))
        step = F.when(F.col("slope") > 0, F.col("tilt") - error * F.col("reached") / F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        following = F.when(F.abs(error) < TOLERANCE, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        state = checkpointed(sums.select("place", "target", following.alias("tilt"), "low", "high", F.abs(error).alias("error")))
        if (state.agg(F.max("error")).first()[0] or 0) < TOLERANCE:
            break
    return state.select("place", "tilt")


def _one_more_copy() -> Column:
    """Whether one of its source's fills reaches a document."""
    reached = F.exists("fills", lambda x: (F.col("turn") > x["after"]) & (F.col("turn") <= x["until"]) & (F.col("size") <= x["room"]))
    return F.coalesce(reached, F.lit(False))


def _fill(rows: DataFrame, state: DataFrame, sources: int) -> DataFrame:
    """Follow each source's rounding order until the next copy would not fit into its room.

    ``rows(place, size, turn)`` are the documents whose rate is not whole. The
    words up to each of BINS sections of the order show where the room ends;
    only that section is read row by row. ``state(place, room, after, fills)``
    comes back with the fill added and the room left.
    """
    fitting = rows.join(small_side(state.drop("fills"), sources), "place").where("turn > after and size <= room")
    fitting = fitting.withColumn("bin", F.floor(F.col("turn") * BINS))
    bins = fitting.groupBy("place", "room", "bin").agg(F.sum("size").alias("words"))
    bins = checkpointed(bins.withColumn("running", F.sum("words").over(Window.partitionBy("place").orderBy("bin"))))
    totals = bins.groupBy("place").agg(F.max("running").alias("total"))
    section = bins.where("running > room and running - words <= room").select("place", "bin", (F.col("running") - F.col("words")).alias("earlier"))
    inside = fitting.join(small_side(section, sources), ["place", "bin"]).withColumn(
        "running", F.col("earlier") + F.sum("size").over(Window.partitionBy("place").orderBy("turn"))
    )
    last = inside.where("running <= room").groupBy("place").agg(F.max("turn").alias("last"), F.max("running").alias("reached"))
    found = state.join(totals, "place", "left").join(section, "place", "left").join(last, "place", "left")
    until = F.coalesce("last", F.greatest("after", F.col("bin") / BINS), F.lit(1.0))
    fill = F.struct("after", until.alias("until"), "room")
    return checkpointed(found.select(
        "place", (F.col("room") - F.coalesce("reached", "earlier", "total", F.lit(0))).alias("room"),
        until.alias("after"), F.concat("fills", F.array(fill)).alias("fills"),
    ))


def _closest(rows: DataFrame, state: DataFrame, sources: int) -> DataFrame:
    """Add the document left over in a source that brings it closest to its target, if any does."""
    left = rows.join(small_side(state, sources), "place").where(~_one_more_copy() & (F.col("size") < 2 * F.col("room")))
    nearest = left.groupBy("place").agg(F.min(F.struct(F.abs(F.col("size") - F.col("room")).alias("off"), "size", "turn")).alias("one"))
    fill = F.struct((F.col("one.turn") - 1e-15).alias("after"), F.col("one.turn").alias("until"), F.col("one.size").cast("double").alias("room"))
    fills = F.when(F.col("one").isNull(), F.col("fills")).otherwise(F.concat("fills", F.array(fill)))
    return checkpointed(state.join(nearest, "place", "left").select("place", fills.alias("fills")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` for each row of ``documents(doc_id, text, source)``.

    A document's size is its number of words, 0 for null texts. ``copies`` is
    how often the mix repeats it, 0 to MAX_COPIES, and ``taken`` the words that
    gives. A null source is a source of its own. The copies depend only on ids
    and sizes, so reruns agree; rows of the same id get the same turn. A
    source misses its target by no more than its smallest document left out.
    """
    sizes = checkpointed(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = checkpointed(source_targets(sizes, weights, total_share))
    count = sources.count()
    places = sources.select(F.col("source").alias("named"), "place", (F.col("source_size") / F.col("documents")).alias("mean"))
    placed = sizes.join(small_side(places, count), F.col("source").eqNullSafe(F.col("named"))).withColumn("length", F.col("size") / F.col("mean"))

    lengths = checkpointed(placed.where("size > 0").groupBy("place", "size", "length").agg(F.count("*").alias("documents")))
    tilts = solve_tilts(lengths, sources.where("source_size > 0").select("place", "source_size", "target"))
    tilted = small_side(sources.select("place", "source_size", "target").join(tilts, "place", "left"), count)

    # Sequential Poisson sampling: a document's turn comes early when a hash of its id is small for its part copy.
    part = F.col("rate") - F.floor("rate")
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) + 1) / float(1 << 53)
    rated = placed.join(tilted, "place").withColumn("rate", _rate()).select(
        "doc_id", "source", "place", "size", "source_size", "target", F.floor("rate").alias("whole"),
        F.when((part > 0) & (F.col("size") > 0), chance / (chance + part)).alias("turn"),
    )
    rated = checkpointed(rated)
    parts = rated.where("turn is not null").select("place", "size", "turn")
    fills = F.array().cast("array<struct<after:double,until:double,room:double>>")
    state = rated.groupBy("place", "target").agg(F.sum(F.col("whole") * F.col("size")).alias("whole"))
    state = checkpointed(state.select("place", (F.col("target") - F.col("whole")).alias("room"), F.lit(-1.0).alias("after"), fills.alias("fills")))
    for _ in range(FILLS):
        state = _fill(parts, state, count)
    state = _closest(parts, state, count)
    copies = F.col("whole") + _one_more_copy().cast("long")
    return rated.join(small_side(state, count), "place").withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the ``documents`` table's sources takes from each document."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
