"""The trie equals one built by plain recursion, with small components as well as in one pass."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from snapcount.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in found if len(convs[c]) == len(node))
        out.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                    sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out)


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations with few different turns, so that many start alike; one is long, some are much repeated."""
    rng = random.Random(seed)
    convs = {i: [(rng.choice("ua"), rng.choice(("é", "no", "well", ""))) for _ in range(rng.randrange(7))] for i in range(120)}
    convs[5000] = [("u", str(i)) for i in range(150)]
    convs |= {5001 + i: convs[5000][:75] + [("u", "other")] for i in range(40)}
    return convs


@pytest.mark.parametrize("small", [10, 4096])
def test_equals_plain_recursion(spark, small):
    convs = made_up(1)
    rows = [(c, i, role or None, text or None) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "u", "no id")], TURNS).withColumn("depth", F.lit("x"))
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids, small=small).collect())) == expected(convs)


def test_odd_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()] \
        == [(4, 0, None, 1, 0, 1, 0)]
    rows = [(1, None, "u", "first"), (1, 0, "u", "x" * 50_000), (2, 7, "u", "first")]
    found = sorted(tuple(r)[:7] for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect())
    assert found == [(1, 0, None, 2, 1, 1, 5), (1, 1, 1, 2, 1, 1, 5), (1, 2, 1, 1, 0, 1, 0)]
