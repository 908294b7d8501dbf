"""Grouping items that are linked by a verified similarity.

Items come with bucket keys: two items are candidates if they share a key.
Large groups of near copies make large buckets, so pairs are not listed bucket
by bucket.  First every item is compared with the smallest item of its bucket
only.  Most buckets then lie within one group and are done.  In the rest, only
items of different groups are still compared, which is enough to find every
link that joins two groups; a pair is compared in the first table it shares.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, functions as F

from snapcount.llm.store import stored


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``edges`` hold (id, parent) with parent < id.  Upward, all neighbours count
    and the greater ones are linked; otherwise the smaller ones and the node.
    """
    near = edges.select(F.col("id").alias("node"), F.col("parent").alias("other"))
    if upward:
        near = near.unionByName(edges.select(F.col("parent").alias("node"), F.col("id").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    out = near.join(least, "node")
    if upward:
        out = out.where("other > node").select(F.col("other").alias("id"), F.col("least").alias("parent"))
    else:
        out = (out.select(F.col("other").alias("id"), F.col("least").alias("parent"))
               .unionByName(least.select(F.col("node").alias("id"), F.col("least").alias("parent"))))
    return out.where("id != parent").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Connected groups of the links (a, b): one row (id, parent) per item but the smallest of its group.

    Alternates the two star steps until nothing changes; the number of rounds
    grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("parent"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "parent").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges
        before = state
        edges = stored(_star(_star(edges, True), False), "links")


def linked_groups(items: DataFrame, entries: DataFrame, first_table: Callable, close: Callable,
                  similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Groups of items joined by links, as rows (id, parent) like :func:`connected`.

    ``entries`` hold an item's bucket in every table, as rows (id, table, key).
    ``first_table(x, y)`` is the first table that puts two items
    in one bucket, and ``close(x, y)`` a cheap condition that every true link
    passes; both get the items as functions from a column name to a column.
    ``similar`` takes candidate pairs (a, b) and returns those that are links.
    """
    first = (entries.groupBy("table", "key").agg(F.min("id").alias("first"), F.count("*").alias("size"))
             .where("size > 1").drop("size"))
    members = stored(entries.join(first, ["table", "key"]), "buckets")

    def side(name: str):
        return lambda column: F.col(f"{name}_{column}")

    def facts(name: str) -> DataFrame:
        return items.select(*[F.col(c).alias(f"{name}_{c}") for c in items.columns])

    pairs = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    pairs = (pairs.join(facts("b"), F.col("b") == F.col("b_id")).join(facts("a"), F.col("a") == F.col("a_id"))
             .where(close(side("a"), side("b"))).select("a", "b"))
    links = stored(similar(pairs), "similar")
    groups = connected(links)

    placed = members.join(groups, "id", "left").withColumn("parent", F.coalesce("parent", "id"))
    split = (placed.groupBy("table", "key").agg(F.min("parent").alias("low"), F.max("parent").alias("high"))
             .where("low < high").select("table", "key"))
    apart = stored(placed.join(split, ["table", "key"], "left_semi").where("id != first").drop("first"), "apart")
    left, right = (apart.withColumnRenamed("parent", f"{s}_parent").join(facts(s), F.col("id") == F.col(f"{s}_id"))
                   .drop("id") for s in "ab")
    here = F.col("table") == first_table(side("a"), side("b"))
    pairs = (left.join(right, ["table", "key"]).where("a_parent != b_parent and a_id < b_id")
             .where(close(side("a"), side("b")) & here).select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    more = stored(similar(pairs), "similar")
    if more.isEmpty():
        return groups
    return connected(groups.select(F.col("parent").alias("a"), F.col("id").alias("b")).unionByName(more))
