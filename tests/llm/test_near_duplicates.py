"""Near-duplicate groups equal those of comparing every pair."""

from __future__ import annotations

import itertools
import random

import numpy as np

from snapcount.llm.near_duplicates import _parity, drop_near_duplicates, near_duplicate_groups
from snapcount.llm.words import spaced_words
from tests.llm.conftest import prose


def shingle_set(text):
    words = spaced_words((text or "").encode())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts, percent):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def changed(words, rng, share):
    return [w + "x" if rng.random() < share else w for w in words]


def test_groups_equal_all_pairs(spark, documents):
    rng = random.Random(5)
    texts = [" ".join(prose(i, rng.randrange(3, 300))) for i in range(120)]
    texts += [" ".join(changed(texts[i].split(), rng, rng.choice([0, .005, .01, .03]))) for i in range(100)]
    chain = prose(900, 200)
    for i in range(25):                     # each copy is close to the one before, not to the first
        chain = chain[3:] + prose(1000 + i, 3)
        texts.append(" ".join(chain))
    shared = prose(77, 60)                  # one passage in many otherwise different texts
    texts += [" ".join(shared + prose(2000 + i, 50)) for i in range(30)]
    texts += [None, "", " \n\t ", "One two", "one TWO", "one two three", "É a b c d e", "é a b c d e", "x " * 30000, "x " * 40000]
    want = expected(texts, 85)
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_groups(documents(texts).repartition(5), 85).collect()}
    assert got == want


def test_odd_tables(spark, documents):
    rows = [(None, "a b c d e f", None), (None, None, None), (3, "a b c d e f", "s"), (3, "a b c d e f", "s"), (1, "A b c d e f", "s")]
    got = sorted((tuple(r) for r in near_duplicate_groups(documents(rows)).collect()), key=str)
    assert got == [(1, 2, 1, True), (3, 2, 1, False), (3, 2, 1, False), (None, 0, None, True), (None, 2, None, True)]
    assert near_duplicate_groups(documents([])).count() == 0
    extra = documents(rows).selectExpr("*", "1 as id", "'k' as keys", "2 as parent", "3 as component_id")
    kept = drop_near_duplicates(extra)
    assert kept.columns == extra.columns and kept.count() == 3


def test_parity_maps_never_overstate_the_difference():
    rng = np.random.default_rng(3)
    for size, gone, new in ((1, 0, 1), (150, 20, 20), (150, 0, 3), (5000, 900, 400), (40000, 0, 40000)):
        left = rng.integers(0, 2 ** 63, size, np.uint64)
        right = np.concatenate([left[gone:], rng.integers(0, 2 ** 63, new, np.uint64)])
        differing = sum(int(x).bit_count() for x in (_parity(left) ^ _parity(right)).view(np.uint64))
        assert differing <= gone + new
        assert gone + new > 50 or differing >= 0.8 * (gone + new) - 1
