"""The manifest equals one built by plain recursion, and finds changed records."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from snapcount.llm.manifest import dataset_manifest, folded, proof_digest, record_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf from the bottom up."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    pairs = [leaves[i:i + 2] for i in range(0, len(leaves), 2)]
    root, above = tree([digest("".join(p)) for p in pairs])
    return root, [[*(x for k, x in enumerate(leaves[i & ~1:(i | 1) + 1]) if k != i % 2), *above[i // 2]]
                  for i in range(len(leaves))]


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    """(id, leaf) -> (subroot, root, digest of the proof)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], digest("".join(map(field, row)))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append(tree([leaf for _, leaf in groups[name]]))
    root, above = tree([t[0] for t in trees])
    return sorted(((key, leaf, subroot, root, digest("".join(path + outer))) for name, (subroot, paths), outer
                   in zip(names, trees, above) for (key, leaf), path in zip(groups[name], paths)), key=str)


def result(spark, rows, height=10):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("rank", F.lit("x"))
    leaf = record_digest(*map(F.col, ("doc_id", "lang", "text")))
    copy = record_digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") % 5 == 0, "changed").otherwise(F.col("text")))
    return dataset_manifest(docs, leaf, copy, height=height).withColumn("proof_sha256", proof_digest("proof")).collect()


@pytest.mark.parametrize("height", [2, 10])
def test_equals_plain_recursion(spark, height):
    """With superblocks of four nodes the trees span several; odd rows: nulls, repeated ids and rows, long text."""
    rows = [(i, ("en", "de", "é", "")[(i % 7) % 4], f"text {i}") for i in range(150)]
    rows += [(3, "en", "other"), (3, "en", "text 3"), (3, "en", "text 3"), (None, "en", "x"), (None, None, None),
             (7, None, ""), (900, "one", "é" * 100_000), (2 ** 60 + 1, "en", "large id")]
    found = result(spark, rows, height)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found), key=str) == expected(rows)
    for r in found:
        changed = r.doc_id is not None and r.doc_id % 5 == 0
        assert r.verified == (r.folded_root == r.root) == (not changed)
        assert folded(r.leaf, r.proof) == r.root


def test_one_row_and_none(spark):
    row, = result(spark, [(1, None, "alone")])
    assert row.leaf == row.subroot == row.root and row.proof == [] and row.verified
    assert result(spark, []) == []
