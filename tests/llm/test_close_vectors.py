"""Links and groups of vectors equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapcount.llm.close_vectors import close_vector_groups


def expected(rows: list[tuple[int, list | None]], size: int) -> list[tuple]:
    usable = [(i, np.array(v, float)) for i, v in rows if v is not None and len(v) == size and None not in v
              and np.isfinite(np.array(v, float)).all() and np.any(v)]
    links = {i: set() for i, _ in rows}
    for k, (i, x) in enumerate(usable):
        for j, y in usable[:k]:
            if x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= 0.95:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in links:
        seen, rest = {i}, [i]
        while rest:
            more = links[rest.pop()] - seen
            seen |= more
            rest += more
        out.append((i, len(links[i]), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("interval", [20, 8192])
def test_equals_all_pairs(spark, interval):
    """Made-up vectors: loose ones, chains, tight groups, scaled and exact copies, and unusable ones."""
    rng = np.random.default_rng(3)
    rows = [v for v in rng.normal(size=(150, 6))]
    rows += [rows[k % 9] * (1 + k) + rng.normal(size=6) * 0.15 for k in range(120)]
    angles = np.arange(0, 4, 0.25)
    rows += [np.array([np.cos(a), np.sin(a), 0, 0, 0, 0]) for a in angles]
    rows = [v.tolist() for v in rows] + [rows[0].tolist()] * 30
    rows += [None, [], [0.0] * 6, [1.0, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e150] * 6]
    rows = [(3 * i + 1, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    assert sorted(map(tuple, close_vector_groups(table, interval=interval).collect())) == expected(rows, 6)


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<float>"
    assert close_vector_groups(spark.createDataFrame([], kind)).collect() == []
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (4, [1.0, 0.0]), (9, None)]
    found = sorted(map(tuple, close_vector_groups(spark.createDataFrame(rows, kind)).collect()), key=str)
    assert found == [(4, 0, 4, True), (9, 0, 9, True), (None, 0, None, True), (None, 0, None, True)]
