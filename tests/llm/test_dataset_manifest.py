"""The manifest against hash trees built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.dataset_manifest import FANOUT, address, nodes_at, prove_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def levels_of(leaves):
    """All levels of a tree, the leaves first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[x : x + 16]) for x in range(0, len(below), 16)])
    return levels


def way_up(levels, place):
    """The siblings before and after each node from a leaf to the root."""
    for level in levels[:-1]:
        first = place - place % 16
        yield level[first:place], level[place + 1 : first + 16]
        place //= 16


def expected(rows, received):
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append((row.doc_id is not None, row.doc_id or 0, leaf_of(row, row.text), leaf_of(row, received(row)), row.doc_id))
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: levels_of([x[2] for x in sorted(sources[name], key=lambda x: x[:3])]) for name in names}
    top = levels_of([trees[name][-1][0] for name in names])
    found = []
    for number, name in enumerate(names):
        for place, (_, _, leaf, other, doc_id) in enumerate(sorted(sources[name], key=lambda x: x[:3])):
            path = [*way_up(trees[name], place), *way_up(top, number)]
            for before, after in path:
                other = digest(*before, other, *after)
            siblings = digest(*(x for pair in path for side in pair for x in side))
            found.append((doc_id, leaf, trees[name][-1][0], top[-1][0], siblings, other, other == top[-1][0]))
    return sorted(found, key=str)


def test_addresses_fill_a_tree_without_gaps():
    for leaves, levels in ((1, 1), (1, 4), (2, 2), (17, 3), (300, 4), (4096, 4), (5000, 5)):
        places = [address(x, np.arange(nodes_at(leaves, x)), leaves, levels) for x in range(levels)]
        assert sorted(np.concatenate(places).tolist()) == list(range(sum(map(len, places))))
    # The 16 leaves of one parent and the parent itself lie side by side.
    leaves, parents = (address(x, np.arange(4096 // FANOUT**x), 4096, 4) for x in (0, 1))
    assert (leaves.reshape(-1, FANOUT) == parents[:, None] + np.arange(1, FANOUT + 1)).all()


def test_proofs_of_unusual_documents(make_documents, texts, tmp_path):
    names = [None, "", "b", "B", "é", "b b"]
    documents = make_documents(texts, source=lambda key: names[0 if key % 3 == 0 else key % 6])
    documents = documents.union(documents.where("doc_id < 9")).union(make_documents({None: "no id"}, str))
    documents = documents.withColumn("n_chars", F.when(F.col("n_chars") > 3, F.col("n_chars")))
    rows = prove_documents(documents, F.lower("text"), str(tmp_path / "manifest")).collect()
    assert sorted(map(tuple, rows), key=str) == expected(documents.collect(), lambda row: row.text and row.text.lower())
    assert 0 < sum(row.verified for row in rows) < len(rows)


@pytest.mark.parametrize("sources", [1, 4500])
def test_trees_of_several_tiers(spark, tmp_path, sources):
    documents = spark.range(9000).selectExpr(
        "id as doc_id", f"cast(id % {sources} as string) source", "'en' lang", "cast(3 as int) n_chars", "concat('Text ', id) text"
    )
    received = F.when(F.col("doc_id") % 7 == 0, F.lit("other")).otherwise(F.col("text"))
    rows = prove_documents(documents, received, str(tmp_path / "manifest")).collect()
    assert sorted(map(tuple, rows), key=str) == expected(documents.collect(), lambda row: row.text if row.doc_id % 7 else "other")


def test_no_documents(make_documents, texts, tmp_path):
    assert prove_documents(make_documents(texts).where("doc_id < 0"), F.col("text"), str(tmp_path / "manifest")).count() == 0
