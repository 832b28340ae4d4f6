"""Text operators against plain Python over small tables of made-up texts."""

import re
import zlib
from collections import defaultdict

import pytest

from corpus_pipeline import mixed_documents
from spendlens.llm.balanced_shards import balanced_shards
from spendlens.llm.benchmark_overlap import is_contaminated, with_benchmark_overlap
from spendlens.llm.near_duplicates import near_duplicates
from spendlens.llm.repeated_lines import without_repeated_lines
from spendlens.llm.source_mix import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def components(sets):
    """The smallest id that chains of similar sets reach from each id."""
    names = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for one in sets:
            for other in sets:
                shared = len(sets[one] & sets[other])
                if shared and 100 * shared >= 75 * len(sets[one] | sets[other]) and names[one] < names[other]:
                    names[other] = names[one]
                    changed = True
    return names


def test_near_duplicates_are_the_components_of_similar_sets(make_documents, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(lower(text))
        runs = [tuple(words[x : x + 5]) for x in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    expected = {key: (len(sets[key]), name, key == name) for key, name in components(sets).items()}
    rows = near_duplicates(make_documents(texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows} == expected
    assert sum(not row.kept for row in rows) > 20


def test_near_duplicates_missed_by_the_sketches_are_found(make_documents, texts, monkeypatch):
    documents = make_documents(texts)
    expected = sorted(near_duplicates(documents).collect())
    monkeypatch.setattr("spendlens.llm.near_duplicates.ESTIMATE", 2.0)  # no pair looks likely
    monkeypatch.setattr("spendlens.llm.near_duplicates.SHORT", 4)
    monkeypatch.setattr("spendlens.llm.near_duplicates.BLOCK", 2)
    assert sorted(near_duplicates(documents).collect()) == expected


def test_near_duplicates_of_rows_without_id_are_dropped(make_documents, texts):
    long = [x for x in texts if len((texts[x] or "").split()) > 40][:3]
    rows = make_documents({None: texts[long[0]]}, str).union(make_documents({None: texts[long[1]]}, str))
    rows = rows.union(make_documents({1: texts[long[0]], 2: texts[long[1]] + " end", 3: "quite another text", 4: None}))
    found = sorted(near_duplicates(rows).select("doc_id", "component_id", "kept").collect(), key=lambda row: row.doc_id or 0)
    assert found == [(None, None, True), (None, None, True), (1, None, False), (2, None, False), (3, 3, True), (4, 4, True)]


def test_mixing_keeps_rows_without_id(spark, make_documents):
    documents = make_documents({None: "one two three", 1: "four five six", 2: "seven eight nine"}, lambda doc_id: "b")
    assert None in {row.doc_id for row in mixed_documents(spark, documents, "").collect()}


@pytest.mark.parametrize(("shard_lines", "shard_finds"), [(100_000, 2_000_000), (1, 7)])
def test_repeated_lines_stay_in_the_last_document_only(make_documents, texts, monkeypatch, shard_lines, shard_finds):
    monkeypatch.setattr("spendlens.llm.repeated_lines.SHARD_LINES", shard_lines)
    monkeypatch.setattr("spendlens.llm.repeated_lines.SHARD_FINDS", shard_finds)
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    drops = lambda line, doc_id: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != doc_id
    expected = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not drops(line, doc_id)]
        expected[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    rows = without_repeated_lines(make_documents(texts)).collect()
    assert {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in rows} == expected
    assert sum(row.n_dropped for row in rows) > 10


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_benchmark_spans_are_found_wherever_they_stand(spark, make_documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr("spendlens.llm.benchmark_overlap.BLOCK_BYTES", block_bytes)
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    long = [words_of(texts[x]) for x in (3, 5, 8, 13, 21)]
    items = [(place, ", ".join(words[2:22])) for place, words in enumerate(long)]
    items += [(10, "one two three four"), (11, None), (12, "--"), (None, " ".join(long[0][:15])), (1, " ".join(long[2][-14:]))]
    spans = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        length = min(13, len(words))
        for start in range(len(words) - length + 1) if words else ():
            spans[tuple(words[start : start + length])].add(item)
    expected = {}
    for doc_id, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for length in {len(span) for span in spans}:
            for start in range(len(words) - length + 1):
                if names := spans.get(tuple(words[start : start + length])):
                    hit.update(range(start, start + length))
                    found |= names
        found = sorted(str(x) for x in found - {None})
        expected[doc_id] = (len(words), len(hit), found, bool(hit) and 20 * len(hit) >= len(words))
    found = with_benchmark_overlap(make_documents(texts), spark.createDataFrame(items, "item_id int, text string"))
    rows = found.select("doc_id", "overlap.*", is_contaminated().alias("contaminated")).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"], row.contaminated) for row in rows} == expected
    assert sum(row.n_hit > 0 for row in rows) > 5


def test_shards_are_contiguous_and_even(make_documents, texts):
    rows = sorted(balanced_shards(make_documents(texts), 4).collect(), key=lambda row: row.doc_id)
    assert [(row.doc_id, row.size, row.text_crc32) for row in rows] == [
        (key, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for key, text in sorted(texts.items())
    ]
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    largest, share = max(row.size for row in rows), sum(row.size for row in rows) / 4
    for members in shards.values():
        assert [row.slot for row in members] == list(range(len(members)))
        assert abs(sum(row.size for row in members) - share) <= largest


def test_mixed_sources_come_near_their_targets(make_documents):
    texts = {key: "word " * (1 + key * 37 % 101) for key in range(3000)} | {5000: None, 5001: "  "}
    names = [None, "b", "a", "c", "é"]
    documents = make_documents(texts, source=lambda key: names[key % 5 if key % 3 else 1])
    rows = mix_sources(documents).collect()
    assert len(rows) == len(texts)
    sources = defaultdict(lambda: [0, 0, 0.0])
    for row in rows:
        assert row.size == len(WORD.findall(texts[row.doc_id] or "")) and row.taken == row.copies * row.size <= 2 * row.size
        sources[row.source][0] += row.size
        sources[row.source][1] += row.taken
        sources[row.source][2] = row.target
    # By code point a, b, c, é, null weigh 5, 2, 1, 5, 2.
    weights, budget = {"a": 5, "b": 2, "c": 1, "é": 5, None: 2}, 1.5 * sum(size for size, _, _ in sources.values())
    targets, open_names = {}, set(weights)
    while over := {x for x in open_names if budget * weights[x] / sum(weights[y] for y in open_names) > 2 * sources[x][0]}:
        targets |= {x: 2 * sources[x][0] for x in over}
        budget -= sum(targets[x] for x in over)
        open_names -= over
    targets |= {x: budget * weights[x] / sum(weights[y] for y in open_names) for x in open_names}
    for name, (_, taken, target) in sources.items():
        assert target == pytest.approx(targets[name])
        assert taken == pytest.approx(target, abs=51)  # half the longest document
    assert {row.doc_id: row.copies for row in mix_sources(documents).collect()} == {row.doc_id: row.copies for row in rows}


@pytest.mark.parametrize("operator", [near_duplicates, without_repeated_lines, balanced_shards, mix_sources])
def test_empty_tables_give_no_rows(make_documents, texts, operator):
    assert operator(make_documents(texts).where("doc_id < 0")).count() == 0


def test_repeated_rows_keep_their_number(make_documents, texts):
    documents = make_documents(texts)
    doubled = documents.union(documents.where("doc_id < 20"))
    for operator in (near_duplicates, without_repeated_lines, balanced_shards, mix_sources):
        assert operator(doubled).count() == len(texts) + 20
