"""Re-Pair: frequent neighbours in a sequence are replaced by rules until none is frequent."""

from __future__ import annotations

import numpy as np

MIN_COUNT = 32
BUCKET_BITS = 18


def _frequent_pairs(sequence: np.ndarray, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that stand often enough at the given spots, where they do, and which one stands there."""
    lefts, rights = sequence[spots], sequence[spots + 1]
    # Pairs whose hashes are rare are left out before sorting.
    buckets = ((lefts * np.uint32(2654435761)) ^ (rights * np.uint32(2246822519))) >> np.uint32(32 - BUCKET_BITS)
    full = np.bincount(buckets, minlength=1 << BUCKET_BITS) >= MIN_COUNT
    asked = np.flatnonzero(full[buckets] & (lefts != 0) & (rights != 0))
    codes = lefts[asked].astype(np.uint64) << np.uint64(32) | rights[asked]
    codes, places, counts = np.unique(codes, return_inverse=True, return_counts=True)
    frequent = counts >= MIN_COUNT
    codes, found = codes[frequent], frequent[places]
    pairs = np.stack([codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
    return pairs, spots[asked[found]], (np.cumsum(frequent) - 1)[places[found]]


def _apart(pairs: np.ndarray, positions: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which occurrences to replace: all, but only every second one in a run of one symbol."""
    twins = np.flatnonzero(pairs[places, 0] == pairs[places, 1])
    spots = positions[twins]
    new = np.append(True, spots[1:] != spots[:-1] + 1)[: len(spots)]
    starts = np.maximum.accumulate(np.where(new, np.arange(len(spots)), 0))
    kept = np.ones(len(positions), bool)
    kept[twins] = (np.arange(len(spots)) - starts) % 2 == 0
    return kept


def _winners(size: int, pairs: np.ndarray, positions: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The occurrences that are replaced: where two overlap, that of the more frequent pair."""
    apart = _apart(pairs, positions, places)
    positions, places = positions[apart], places[apart]
    order = np.argsort(-np.bincount(places, minlength=len(pairs)), kind="stable")
    ranks = np.empty(len(pairs), np.int32)
    ranks[order] = np.arange(len(pairs))
    around = np.full(size + 2, len(pairs), np.int32)
    around[positions + 1] = ranks[places]
    won = (around[positions + 1] < around[positions]) & (around[positions + 1] < around[positions + 2])
    return positions[won], places[won]


def compress(sequence: np.ndarray, first_rule: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortened sequence and its rules, a pair of symbols each.

    Rule i is written as symbol ``first_rule + i``; symbols stay below
    ``limit``. Symbol 0 is never part of a rule. Each round replaces all pairs
    that still stand MIN_COUNT times beside more frequent ones, until none does
    or the symbols run out. After the first round only pairs with a new symbol
    and frequent ones that were left over are counted; no other can have become
    frequent.
    """
    sequence = sequence.astype(np.uint32)
    rules = np.zeros((0, 2), np.uint32)
    spots = np.arange(len(sequence) - 1)
    while first_rule + len(rules) < limit:
        pairs, positions, places = _frequent_pairs(sequence, spots)
        replaced, kinds = _winners(len(sequence), pairs, positions, places)
        counts = np.bincount(kinds, minlength=len(pairs))
        chosen = np.argsort(-counts, kind="stable")[: limit - first_rule - len(rules)]
        chosen = chosen[counts[chosen] >= MIN_COUNT]
        if not len(chosen):
            break
        symbols = np.zeros(len(pairs), np.uint32)
        symbols[chosen] = first_rule + len(rules) + np.arange(len(chosen))
        rules = np.concatenate([rules, pairs[chosen]])
        replaced, written = replaced[symbols[kinds] > 0], symbols[kinds[symbols[kinds] > 0]]
        sequence[replaced] = written
        kept = np.ones(len(sequence), bool)
        kept[replaced + 1] = False
        moved = np.cumsum(kept, dtype=np.int32) - 1
        sequence = sequence[kept]
        open_spots = np.zeros(len(sequence) + 1, bool)  # the last place takes the -1 before the first symbol
        for standing in (moved[positions[kept[positions]]], moved[replaced], moved[replaced] - 1):
            open_spots[standing] = True
        spots = np.flatnonzero(open_spots[: max(0, len(sequence) - 1)])
    return sequence, rules


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many plain symbols each rule stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if x < first_rule else lengths[x - first_rule] for x in pair))
    return np.array(lengths, np.int64)


def expand(sequence: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The plain symbols of any part of a compressed sequence."""
    starts = first_rule + np.cumsum(lengths) - lengths
    texts = np.arange(first_rule + int(lengths.sum()), dtype=np.uint32)  # each plain symbol, then each rule written out
    for start, pair in zip(starts.tolist(), rules.tolist(), strict=True):
        for symbol in pair:
            own = 1 if symbol < first_rule else int(lengths[symbol - first_rule])
            source = symbol if symbol < first_rule else int(starts[symbol - first_rule])
            texts[start : start + own] = texts[source : source + own]
            start += own
    sequence = sequence.astype(np.int64)
    is_rule = sequence >= first_rule
    sizes, sources = np.ones(len(sequence), np.int64), sequence.copy()
    sizes[is_rule] = lengths[sequence[is_rule] - first_rule]
    sources[is_rule] = starts[sequence[is_rule] - first_rule]
    ends = np.cumsum(sizes)
    return texts[np.repeat(sources - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
