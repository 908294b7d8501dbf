"""Merkle manifest of a dataset: one root digest, and for every document a proof that it belongs.

The documents of a group (a language, say) are the leaves of a binary hash tree
in ascending order of id; the groups' roots are the leaves of one more tree.  A
node is the SHA-256, as lowercase hex, of its children's digests put together.

Trees are cut into superblocks of 2 ** height consecutive nodes.  Going up, each
superblock is reduced to one node, and the nodes left form the next level.  Going
down, each superblock gets the digests it needs from outside itself and, in the
same step, reduces its nodes, completes their proofs and folds them to the root.
No task ever sees more of a tree than a superblock and one path.
"""

from __future__ import annotations

from hashlib import sha256
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from snapcount.llm.ranks import ranked
from snapcount.llm.store import stored

_NODES = "tree string, rank long, total long, digest string"
_PATHS = "tree string, rank long, path array<string>, subroot string, root string"
_PROOFS = "id string, leaf string, subroot string, root string, proof array<string>, folded_root string"


def _hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its text; a null as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _levels(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """The digests of a superblock (sorted by rank), level by level up to its single top node."""
    levels = [nodes["digest"].tolist()]
    whole = nodes["total"].iloc[0] <= 2 ** height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([_hashed("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _paths(levels: list[list[str]]) -> Iterator[list[str]]:
    """Per node, its siblings from the bottom up: '<' or '>' for their side and the digest, or nothing for an only child."""
    for i in range(len(levels[0])):
        path = []
        for level in levels[:-1]:
            other = i ^ 1
            path.append(("<" if other < i else ">") + level[other] if other < len(level) else "")
            i >>= 1
        yield path


def folded(digest: str, path: list[str]) -> str:
    """The root that a leaf's digest leads to along a proof."""
    for step in path:
        digest = _hashed(step[1:] + digest if step[:1] == "<" else digest + step[1:])
    return digest


def _reduce(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    nodes = nodes.sort_values("rank")
    first = nodes.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "rank": [first["rank"] >> height],
                         "total": [-(-first["total"] >> height)], "digest": [_levels(nodes, height)[-1][0]]})


def _extend(nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """The path to the root of every node of a superblock."""
    nodes, above = nodes.sort_values("rank"), outer.iloc[0]
    paths = [path + list(above["path"]) for path in _paths(_levels(nodes, height))]
    return pd.DataFrame({"tree": nodes["tree"], "rank": nodes["rank"], "path": paths, "subroot": above["subroot"],
                         "root": above["root"]})


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    leaves, above = leaves.sort_values("rank"), outer.iloc[0]
    proofs = [path + list(above["path"]) for path in _paths(_levels(leaves, height))]
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["digest"], "subroot": above["subroot"], "root": above["root"],
                         "proof": proofs, "folded_root": list(map(folded, leaves["presented"], proofs))})


def _blocks(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.shiftright("rank", height)).groupBy("tree", "block")


def _outer(paths: DataFrame):
    return paths.withColumnRenamed("rank", "block").groupBy("tree", "block")


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes and the superblocks' top nodes above them, level by level, until each tree is one node."""
    levels = [nodes]
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        blocks = _blocks(levels[-1].select("tree", "rank", "total", "digest"), height)
        levels.append(stored(blocks.applyInPandas(lambda nodes: _reduce(nodes, height), _NODES), "tree-level"))
    return levels


def _descend(levels: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """From the paths of the last level's superblocks to those of the first level's nodes."""
    for nodes in reversed(levels):
        paths = stored(_blocks(nodes.select("tree", "rank", "total", "digest"), height).cogroup(_outer(paths))
                       .applyInPandas(lambda nodes, outer: _extend(nodes, outer, height), _PATHS), "paths")
    return paths


def dataset_manifest(docs: DataFrame, leaf: Column, presented: Column | None = None,
                     group_col: str = "lang", id_col: str = "doc_id", height: int = 10) -> DataFrame:
    """Build the manifest of all documents and check a presented digest of each against it.

    ``leaf`` gives a document's digest, as :func:`record_digest` makes it.  ``presented`` gives the digest to be
    checked, for example of a copy that somebody holds; without it, the document's own.  A superblock spans ``height``
    levels of the tree.

    Returns one row per document: the id, ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (its siblings up to
    the root: '<' or '>' for the side and the digest, empty for an only child), ``folded_root`` (where the presented
    digest leads along the proof) and ``verified`` (whether that is the root).  Rows without a group form one that
    comes first, rows without an id come first in their group, and rows that share an id go by their digests, so equal
    tables have equal roots whatever the order of their rows.  An empty table gives no rows; other columns are ignored.
    """
    kind = dict(docs.dtypes)[id_col]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = stored(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"),
                              (leaf if presented is None else presented).alias("presented")), "leaves")
    forest = _climb(stored(ranked(rows, "tree", ["id", "digest", "presented"]), "leaves"), height)

    groups = forest[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = stored(ranked(groups, "tree", ["name"]), "groups")
    upper = _climb(groups, height)
    top = upper[-1].select("tree", "rank", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"),
                           F.col("digest").alias("root"))
    paths = _descend(upper[:-1], top, height).drop("tree", "subroot").join(groups, "rank")
    paths = paths.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), "path",
                         F.col("digest").alias("subroot"), "root")

    leaves = forest[0].withColumn("id", F.col("id").cast("string"))
    return (_blocks(leaves, height).cogroup(_outer(_descend(forest[1:-1], paths, height)))
            .applyInPandas(lambda leaves, outer: _prove(leaves, outer, height), _PROOFS)
            .withColumn("verified", F.col("folded_root") == F.col("root"))
            .select(F.col("id").cast(kind).alias(id_col), "leaf", "subroot", "root", "proof", "folded_root", "verified"))


def proof_digest(proof: Column) -> Column:
    """Digest of a proof: all its siblings put together, from the bottom up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
