"""The reversed search against scores computed in plain Python."""

import math
import re
from collections import Counter

import pytest

from spendlens.llm.reversed_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def ranking(documents, items):
    """``documents`` are pairs of id and text."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    count, total = sum(bool(x) for _, x in counted), sum(sum(x.values()) for _, x in counted)
    holders = Counter(term for _, x in counted for term in x)
    found = set()
    for item_id, text in items:
        scores = []
        for place, (doc_id, held) in enumerate(counted):
            length = 75 + 25 * sum(held.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1))) * (10**9 * held[term] // (1000 * held[term] + 12 * length))
                for term in terms(text) if held[term]
            )
            scores.append((-score, doc_id is not None, doc_id or 0, place, doc_id))
        best = [x for x in sorted(scores) if x[0]][:20]
        found |= {(item_id, rank, x[-1], -x[0]) for rank, x in enumerate(best, 1)}
    return found


@pytest.fixture
def items(texts):
    found = [(place, " ".join((texts[doc_id] or "").split()[1:25])) for place, doc_id in enumerate((3, 8, 21, 95, 110))]
    return found + [(5, None), (6, ""), (7, "no such terms here"), (8, "one one TWO"), (None, texts[4]), (9, "日本語 a1 é")]


@pytest.mark.parametrize("block_bytes", [1 << 23, 300])
def test_ranks_and_scores(spark, make_documents, texts, items, monkeypatch, block_bytes):
    monkeypatch.setattr("spendlens.llm.reversed_search.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("spendlens.llm.reversed_search.CELLS", 40)
    rows = best_documents(make_documents(texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {tuple(row) for row in rows} == ranking(texts.items(), items)
    assert len(rows) > 100


def test_repeated_rows_and_rows_without_id(spark, make_documents, texts, items):
    some = {key: texts[key] for key in list(texts)[:40]}
    documents = make_documents(some).union(make_documents({1: texts[1], 2: texts[2]})).union(make_documents({None: texts[3]}, str))
    rows = best_documents(documents, spark.createDataFrame(items + items[:3], "item_id int, text string")).collect()
    expected = ranking([*some.items(), (1, texts[1]), (2, texts[2]), (None, texts[3])], items)
    assert {tuple(row) for row in rows} == expected
    assert len(rows) == len(expected)


def test_no_documents_or_items(spark, make_documents, texts, items):
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert best_documents(make_documents(texts).where("doc_id < 0"), benchmark).count() == 0
    assert best_documents(make_documents(texts), benchmark.where("item_id > 100")).count() == 0
