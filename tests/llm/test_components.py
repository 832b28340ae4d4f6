import random

import pytest

from spendlens.llm.components import connected_components


@pytest.mark.parametrize("one_task", [1_000_000, 0])
def test_components_of_chains_stars_and_pairs(spark, monkeypatch, one_task):
    monkeypatch.setattr("spendlens.llm.components.ONE_TASK_LINKS", one_task)
    pick = random.Random(2)
    names = pick.sample(range(-1000, 1000), 400)
    links = list(zip(names[:150], names[1:151], strict=True)) + [(names[200], x) for x in names[201:300]]
    links += [(names[x], names[x + 1]) for x in range(300, 398, 2)] + [(None, 5), (7, None), (8, 8)] + links_of_ring(names[152:190])
    expected = {x: min(part) for part in (names[:151], names[200:300], names[152:190]) for x in part}
    expected |= {names[x + side]: min(names[x], names[x + 1]) for x in range(300, 398, 2) for side in (0, 1)}
    pick.shuffle(links)
    rows = connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()
    assert {row.node: row.component for row in rows} == expected and len(rows) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def links_of_ring(names):
    return list(zip(names, names[1:] + names[:1], strict=True))
