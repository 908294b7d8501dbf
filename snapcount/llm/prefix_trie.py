"""The prefix trie of conversations: every shared beginning once, with totals over all that continues it.

A node is a distinct sequence of first turns.  Nodes are found by hashing every
prefix of every conversation.  Totals over a node's subtree then need sums along
a forest of parent edges that can be as deep as the longest conversation.

The sums are made by centroid decomposition.  Each round splits every large
component of the forest at its centroid, a node that leaves no part with more
than half of the component's weight.  The total at and below the centroid is added
to each node on the path from there to the component's top, and the parts become
components of their own.  After a number of rounds that grows with the logarithm
of the forest's weight all components are small, and one pass sums them bottom up.
"""

from __future__ import annotations

from hashlib import sha256
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from snapcount.llm.ranks import ranked
from snapcount.llm.store import stored

#: Turns of a conversation, and conversation ids in a row, that are handled as one piece.
PIECE = 4096

_KEY = ["depth", "high", "low"]
_TOP = ["top", "top_depth"]
_SUMS = ["leaves", "saved"]


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """(conv, depth, high, low, turn_high, turn_low, length, after) per turn; high and low hash all turns up to it.

    That hash joins those of the numbered turns by exclusive or, so a long conversation is hashed in pieces.
    ``after`` counts the turns that follow.
    """
    rows = ranked(turns, "conv", ["turn", "high", "low"]).withColumn("depth", F.col("rank") + 1)
    rows = stored(rows.select("conv", "depth", F.xxhash64("high", "depth", "low").alias("turn_high"),
                              F.xxhash64("low", "depth", "high").alias("turn_low"), "length",
                              (F.col("total") - F.col("depth")).alias("after"),
                              F.floor(F.col("rank") / PIECE).alias("piece")), "turns")
    earlier = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv", "piece").orderBy("depth")
    pieces = (rows.groupBy("conv", "piece").agg(F.bit_xor("turn_high").alias("high"), F.bit_xor("turn_low").alias("low"))
              .select("conv", "piece", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}")
                                         for c in ("high", "low")]))
    return (rows.join(pieces, ["conv", "piece"])
            .withColumns({c: F.bit_xor(f"turn_{c}").over(within).bitwiseXOR(F.col(f"before_{c}")) for c in ("high", "low")})
            .select("conv", *_KEY, "turn_high", "turn_low", "length", "after"))


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per distinct prefix, named by its smallest conversation and its depth."""
    found = stored(prefixes.groupBy(*_KEY).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum(F.col("after") + 1).alias("size"),
        *[F.max(c).alias(c) for c in ("turn_high", "turn_low", "length")]), "prefixes")
    parents = found.select(*[F.col(c).alias(f"parent_{c}") for c in ("conv", *_KEY)])
    nodes = found.join(parents, (F.col("depth") == F.col("parent_depth") + 1)
                       & (F.col("high").bitwiseXOR(F.col("turn_high")) == F.col("parent_high"))
                       & (F.col("low").bitwiseXOR(F.col("turn_low")) == F.col("parent_low")), "left")
    nodes = stored(nodes.select("conv", *_KEY, "parent_conv", "n_convs", "size", "length"), "nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv").alias("conv"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    return stored(nodes.join(stored(children, "children"), ["conv", "depth"], "left").fillna(0, ["n_children"]), "nodes")


def _split(large: DataFrame, steps: DataFrame) -> DataFrame:
    """Split each component at its centroid and carry the total from there up to the component's top."""
    centroids = stored(large.where("2 * size > whole").groupBy(*_TOP)
                       .agg(F.max_by(F.struct("conv", "depth", "size"), "depth").alias("c"))
                       .select(*_TOP, F.col("c.conv").alias("c_conv"), F.col("c.depth").alias("c_depth"),
                               F.col("c.size").alias("c_size")), "centroids")

    # A node's ancestor just below the centroid's depth tells whether the node lies below the centroid, and in which part.
    part = steps.select(F.col("conv").alias("p_conv"), F.col("depth").alias("p_depth"), F.col("node").alias("part"),
                        F.col("parent_conv").alias("part_parent"))
    placed = (large.join(centroids, _TOP)
              .join(part, (F.col("conv") == F.col("p_conv")) & (F.col("c_depth") + 1 == F.col("p_depth"))
                    & (F.col("depth") > F.col("c_depth")), "left")
              .withColumn("centre", (F.col("conv") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth")))
              .withColumn("below", F.coalesce(F.col("part_parent") == F.col("c_conv"), F.lit(False))))
    placed = stored(placed.drop("p_conv", "p_depth", "part_parent"), "placed")

    totals = placed.where("centre or below").groupBy(*_TOP).agg(*[F.sum(s).alias(f"all_{s}") for s in _SUMS])
    path = (steps.join(stored(centroids.join(totals, _TOP), "totals"), F.col("conv") == F.col("c_conv"))
            .where(F.col("depth").between(F.col("top_depth"), F.col("c_depth")))
            .select(F.col("node").alias("conv"), "depth", F.col("c_size").alias("cut"), *[f"all_{s}" for s in _SUMS]))

    def named(centre, below, above):
        return F.when(F.col("centre"), centre).when(F.col("below"), below).otherwise(above)

    return stored(placed.join(path, ["conv", "depth"], "left").select(
        "conv", "depth", "parent_conv", *_SUMS,
        named(F.col("conv"), F.col("part"), F.col("top")).alias("top"),
        named(F.col("depth"), F.col("c_depth") + 1, F.col("top_depth")).alias("top_depth"),
        named(F.lit(0), F.col("size"), F.col("size") - F.coalesce("cut", F.lit(0))).alias("size"),
        *[(F.col(f"cut_{s}") + F.coalesce(f"all_{s}", F.lit(0)) - F.when(F.col("centre"), F.col(s)).otherwise(0))
          .alias(f"cut_{s}") for s in _SUMS]), "components")


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of small components, whose rows follow each other, deepest first."""
    component, below = None, {}
    for batch in batches:
        sums = []
        for top, top_depth, conv, depth, parent, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
            if component != (top, top_depth):
                component, below = (top, top_depth), {}
            more = below.pop((conv, depth), (0, 0))
            leaves, saved = leaves + more[0], saved + more[1]
            sums.append((leaves, saved))
            other = below.get((parent, depth - 1), (0, 0))
            below[parent, depth - 1] = other[0] + leaves, other[1] + saved
        if sums:
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(3), *(pa.array(s, pa.int64()) for s in zip(*sums))],
                                             ["conv", "depth", *_SUMS])


def _subtree_sums(nodes: DataFrame, steps: DataFrame, small: int) -> DataFrame:
    """(conv, depth, leaves, saved) of every node, summed over its subtree."""
    root = nodes.where("depth = 0").select(F.col("conv").alias("top"), F.col("depth").alias("top_depth"))
    rest = stored(nodes.select(
        "conv", "depth", "parent_conv", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved"), "size", *[F.lit(0).cast("long").alias(f"cut_{s}") for s in _SUMS])
        .join(F.broadcast(root)), "components")   # one row: the root
    done = []
    while True:
        large = stored(rest.where(f"conv = top and depth = top_depth and size > {small}")
                       .select(*_TOP, F.col("size").alias("whole")), "large")
        done.append(rest.join(large, _TOP, "left_anti"))
        if large.isEmpty():
            break
        rest = _split(rest.join(large, _TOP), steps)
    parts = done[0]
    for more in done[1:]:
        parts = parts.unionByName(more)
    sums = (parts.select(*_TOP, "conv", "depth", "parent_conv", *_SUMS).repartition(*_TOP)
            .sortWithinPartitions(*_TOP, F.col("depth").desc())
            .mapInArrow(_sum_up, "conv long, depth long, leaves long, saved long"))
    return (parts.select("conv", "depth", *[f"cut_{s}" for s in _SUMS]).join(sums, ["conv", "depth"])
            .select("conv", "depth", *[(F.col(s) + F.col(f"cut_{s}")).alias(s) for s in _SUMS]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over its pieces of text, which follow each other in order."""
    last, state = None, None
    for batch in batches:
        ready = []
        for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key == last:
                state.update(b"," + text.encode())
                continue
            if last:
                ready.append((*last, state.hexdigest()))
            last, state = key, sha256(text.encode())
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ready)], [*_KEY, "ends_sha256"])
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*last, state.hexdigest())], [*_KEY, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per prefix that is a whole conversation, the digest of the ids of all such conversations, comma-joined in order.

    Ids are put together in pieces first, so the task that digests a much repeated conversation gets few rows.
    """
    pieces = (prefixes.where("after = 0").groupBy(*_KEY, F.floor(F.col("conv") / PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("text")))
    return (stored(pieces, "ends").repartition(*_KEY).sortWithinPartitions(*_KEY, "piece").select(*_KEY, "text")
            .mapInArrow(_digests, "depth long, high long, low long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = 4096, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    ``turns`` holds a row per turn, in the order of ``turn_col`` (null first; equal numbers in the order of a hash).  A
    null role or text counts as empty.  ``conversations`` may name further conversations that have no turns.  Rows
    without a conversation id are left out.  Components of the forest up to the weight ``small``, which counts each node
    once per conversation, are summed in one task.

    Returns conv_id (the smallest conversation that begins so), depth (turns), parent_conv_id (of the beginning one turn
    shorter; null for the empty one), n_convs (conversations that begin so), n_children (different next turns), n_leaves
    (beginnings at or below it that nothing continues), saved_tokens (characters of last turns at or below it that need
    not be stored or computed again, one copy of each being enough) and ends_sha256 (digest of the ids of conversations
    that end here, comma-joined in order).  Without conversations there are no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("high"),
        F.xxhash64(text, F.lit(1), role).alias("low"), F.length(text).cast("long").alias("length"))
    hashed = stored(_hashed_turns(rows), "hashed")
    starts = hashed.where("depth = 1").select("conv", (F.col("after") + 1).alias("after"))
    if conversations is not None:
        named = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")).distinct()
        starts = starts.unionByName(named.join(starts, "conv", "left_anti").withColumn("after", F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    prefixes = stored(hashed.unionByName(starts.withColumns(dict.fromkeys(
        ("depth", "high", "low", "turn_high", "turn_low", "length"), zero))), "prefixes")

    nodes = _nodes(prefixes)
    named = stored(nodes.select("conv").distinct(), "named")
    steps = stored(prefixes.select("conv", *_KEY).join(named, "conv", "left_semi")
                   .join(nodes.select(*_KEY, F.col("conv").alias("node"), "parent_conv"), _KEY)
                   .select("conv", "depth", "node", "parent_conv"), "steps")
    return (nodes.join(_subtree_sums(nodes, steps, small), ["conv", "depth"]).join(_ends(prefixes), _KEY, "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs",
                    "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
