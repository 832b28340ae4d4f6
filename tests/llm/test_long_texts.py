"""Text features against plain Python, read whole and in small pieces, and the memory that one long text takes."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import arrays, language, prefix_fingerprints, quality, repeated_lines

PICK = random.Random(9)
WORDS = ["".join(PICK.choices("abcdeéñßXY日.", k=PICK.randint(1, 9))) for _ in range(300)]
TEXTS = [
    "".join(PICK.choice(WORDS) * PICK.randint(1, 2) + PICK.choice([" ", "  ", "\n", "\t", " again again "]) for _ in range(count))
    for count in (0, 1, 2, 40, 700, 3000)
]
TEXTS += [None, "", "same", "same", " same ", "\n\n", "x" * 9000, "日" * 3000, "a " * 4000]


@pytest.fixture(params=["whole", "pieces"])
def reading(request, monkeypatch):
    if request.param == "pieces":
        for module, name in ((arrays, "SLICE_BYTES"), (repeated_lines, "SLICE_BYTES"), (language, "PIECE_CHARS")):
            monkeypatch.setattr(module, name, 64)


def plain_hash(word):
    value = sum((byte + 1) * pow(arrays.BASE, place, 1 << 64) for place, byte in enumerate(word)) % (1 << 64)
    return int(arrays.mix(np.array([value], np.uint64))[0])


def plain_buckets(text):
    data = (text or "").encode()
    hashes = [plain_hash(word) for word in re.findall(rb"[^\x20\x09-\x0d]+", data)]
    cut = lambda value, step: (value * step % (1 << 32)) >> (32 - quality.BUCKET_BITS)
    found = [value >> (64 - quality.BUCKET_BITS) for value in hashes]
    found += [quality.REPEATED_WORD for one, other in zip(hashes, hashes[1:]) if one == other]
    found += [cut(a << 8 | b, 2654435761) for a, b in zip(data, data[1:])]
    return found + [cut(a << 16 | b << 8 | c, 2246822519) for a, b, c in zip(data, data[1:], data[2:])]


def test_quality_features(reading):
    table = np.random.default_rng(3).normal(size=1 << quality.BUCKET_BITS)
    expected = [Counter(plain_buckets(text)) for text in TEXTS]
    means = [sum(table[x] * n for x, n in found.items()) / max(1, found.total()) for found in expected]
    assert quality.text_means(table, pa.array(TEXTS)) == pytest.approx(means, abs=1e-9)
    for text, found in zip(TEXTS, expected, strict=True):
        buckets, counts = quality.feature_counts(pa.array([text], pa.string()))
        assert dict(zip(buckets.tolist(), counts.tolist(), strict=True)) == found


def plain_profile(texts):
    found = Counter()
    for text in texts:
        for word in re.findall(r"[^\W\d_]+", text or ""):
            codes = [0, *(ord(x.lower()) for x in word), 0]
            found.update(codes[1:-1])
            found.update(a << 21 | b for a, b in zip(codes, codes[1:]))
            found.update(1 << 62 | a << 42 | b << 21 | c for a, b, c in zip(codes, codes[1:], codes[2:]))
    return sorted(found, key=lambda gram: (-found[gram], gram))[: language.PROFILE]


def test_language_distances(reading):
    learned = {"one": TEXTS[3:5], "two": [TEXTS[5], "x" * 9000]}
    profiles = language.LanguageProfiles.fit([*learned["one"], *learned["two"]], ["one", "one", "two", "two"])
    for text in TEXTS:
        own, distances = plain_profile([text]), {}
        for name, texts in learned.items():
            places = {gram: place for place, gram in enumerate(plain_profile(texts))}
            distances[name] = sum(abs(places[gram] - place) if gram in places else language.PROFILE for place, gram in enumerate(own))
        near, far = sorted(distances, key=lambda name: (distances[name], name))
        total = sum(distances.values())
        assert profiles.guess(text) == ((near, distances[far] / total if total else 0.5) if own else ("und", 0.0))


def test_line_keys(reading):
    keys, _, long, rows = repeated_lines.line_keys(pa.array(TEXTS))
    lower = lambda line: re.sub(rb"[A-Z]", lambda x: x[0].lower(), line.encode().strip(b" \t\n\r\v\f"))
    expected = [[lower(line) for line in (text or "").split("\n")] for text in TEXTS]
    assert np.diff(rows).tolist() == [len(lines) for lines in expected]
    lines = sum(expected, [])
    assert keys.tolist() == [plain_hash(line) for line in lines]
    assert long.tolist() == [len(line.decode()) >= repeated_lines.MIN_CHARS for line in lines]


def test_fingerprints_in_blocks(monkeypatch):
    whole = [prefix_fingerprints.PrefixHashes(text or "") for text in TEXTS]
    prints = [x.fingerprint() for x in whole]
    spans = [x.spans(np.array([x.size // 3]), np.array([x.size])) for x in whole]
    prefix_fingerprints._power_table.cache_clear()
    monkeypatch.setattr(prefix_fingerprints, "BLOCK", 64)
    parts = [prefix_fingerprints.PrefixHashes(text or "") for text in TEXTS]
    assert [x.fingerprint() for x in parts] == prints
    assert [x.spans(np.array([x.size // 3]), np.array([x.size])) for x in parts] == spans
    prefix_fingerprints._power_table.cache_clear()


def test_memory_for_one_long_text():
    text = "\n".join(" ".join(PICK.choices(WORDS, k=9)) for _ in range(150_000))
    column, size = pa.array([text]), len(text.encode())
    table = np.zeros(1 << quality.BUCKET_BITS)
    for work in (
        lambda: quality.text_means(table, column), lambda: language.counted(text), lambda: repeated_lines.line_keys(column),
        lambda: repeated_lines.remove_lines(column, pa.array([[1]])), lambda: arrays.word_hashes(column, arrays.NOT_SPACE),
        lambda: prefix_fingerprints.PrefixHashes(text).fingerprint(),
    ):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 10 * size + 30e6
