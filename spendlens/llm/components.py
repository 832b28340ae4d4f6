"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpointed

ONE_TASK_LINKS = 1_000_000  # 16 MB; joins over so few links would mostly wait for tasks to start


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Up to ONE_TASK_LINKS links are followed in one task. More are joined:
    every node hands the smallest node it knows to its larger neighbours, then
    to its smaller ones, until nothing changes. The number of rounds grows with
    the logarithm of the longest chain. Null ends and self-links are ignored;
    no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpointed(links.where("a > b").distinct())
    state = _fingerprint(links)
    if state[0] <= ONE_TASK_LINKS:
        return checkpointed(links.repartition(1).mapInArrow(_followed, "node long, component long"))
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        links = _to_smallest(both, both.where("b > a"))
        links = checkpointed(_to_smallest(links, links).distinct())
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").union(roots)


def smallest_reachable(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links, and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends[: len(left)], ends[len(left) :]
    roots, before = np.arange(len(nodes)), None
    while before is None or (roots != before).any():
        before = roots.copy()
        one, other = before[left], before[right]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if parts:
        nodes, components = smallest_reachable(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        yield pa.record_batch([pa.array(nodes), pa.array(components)], ["node", "component"])


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Point the ``moved`` neighbours of each node, and the node itself, at its smallest neighbour."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    pointed = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return pointed.union(smallest.toDF("a", "b")).where("a > b")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
