"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are close in angle exactly if they are close in distance, and a
distance never grows when only some coordinates count.  So the vectors are turned
to their principal axes, and the leading ones are cut into cells as wide as the
greatest distance of interest.  Sorted by cell, the vectors form one sequence.
Its intervals are joined recursively: a pair of intervals whose bounding boxes lie
too far apart is skipped with all that it holds, any other pair is split further.
Spark splits down to intervals of a few thousand vectors; tasks go on from there
and compare what is left with matrix products.
"""

from __future__ import annotations

from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapcount.llm.groups import connected
from snapcount.llm.ranks import ranked
from snapcount.llm.store import landed, stored

#: Vectors that the principal axes are fitted on; the axes decide how much is skipped, not what is found.
FITTED = 4096
#: Leading axes that make up cells and boxes.
AXES = 8
#: Intervals that Spark splits an interval into.
FAN = 16
#: Vectors up to which a task compares two intervals in whole.
LEAF = 512
#: Error that single-precision products are allowed; pairs nearer to the threshold are computed again in double precision.
SLACK = 1e-4


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Unit vectors in double precision, one per row."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes (dimension x axis) of a fixed choice of at most FITTED vectors."""
    chosen = vectors.select("vector").orderBy(F.xxhash64("id")).limit(FITTED).toArrow()
    if not len(chosen):
        return np.zeros((1, 1))
    rows = _matrix(chosen.column(0).combine_chunks())
    _, directions = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(rows.shape[1], -1))
    return directions[:, ::-1][:, :AXES].copy()


def _place(batches: Iterator[pa.RecordBatch], axes: np.ndarray, width: float) -> Iterator[pa.RecordBatch]:
    """Add each vector's cell and its coordinates on the leading axes."""
    for batch in batches:
        if len(batch):
            at = _matrix(batch.column("vector")) @ axes
            yield (batch.append_column("cell", pa.array(list(np.floor(at / width).astype(np.int32)), pa.list_(pa.int32())))
                   .append_column("at", pa.array(list(at), pa.list_(pa.float64()))))


def _near_intervals(rows: DataFrame, axes: int, reach: float) -> DataFrame:
    """Pairs (a, b), a <= b, of the rows' intervals that may hold close vectors."""
    levels = [stored(rows.groupBy("interval").agg(F.array(*[F.min(F.col("at")[k]) for k in range(axes)]).alias("low"),
                                                  F.array(*[F.max(F.col("at")[k]) for k in range(axes)]).alias("high")), "boxes")]
    while levels[-1].agg(F.max("interval")).first()[0]:
        levels.append(stored(levels[-1].groupBy(F.floor(F.col("interval") / FAN).alias("interval")).agg(
            F.array(*[F.min(F.col("low")[k]) for k in range(axes)]).alias("low"),
            F.array(*[F.max(F.col("high")[k]) for k in range(axes)]).alias("high")), "boxes"))
    pairs = levels[-1].select(F.col("interval").alias("a"), F.col("interval").alias("b"))
    for level in reversed(levels[:-1]):
        a, b = (level.select(F.floor(F.col("interval") / FAN).alias(s), F.col("interval").alias(f"next_{s}"),
                             F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}")) for s in "ab")
        gaps = [F.greatest(F.lit(0.0), F.col("low_a")[k] - F.col("high_b")[k], F.col("low_b")[k] - F.col("high_a")[k])
                for k in range(axes)]
        pairs = stored(pairs.join(a, "a").join(b, "b").where("next_a <= next_b")
                       .where(sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach)
                       .select(F.col("next_a").alias("a"), F.col("next_b").alias("b")), "interval-pairs")
    return pairs


class _Join:
    """Links and groups among the vectors of one or two intervals, each sorted by rank."""

    def __init__(self, vectors: np.ndarray, at: np.ndarray, copies: np.ndarray, least: float, reach: float):
        self.vectors, self.at, self.copies, self.least, self.reach = vectors, at, copies.astype(np.float64), least, reach
        self.single = vectors.astype(np.float32)
        self.links = np.zeros(len(vectors))
        self.group = np.arange(len(vectors))

    def _distant(self, a: slice, b: slice) -> bool:
        x, y = self.at[a], self.at[b]
        gap = np.maximum(np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)), 0)
        return gap @ gap > self.reach * self.reach

    def run(self, a: slice, b: slice) -> None:
        """Join two intervals of the sequence, which are the same or don't overlap."""
        if a != b and self._distant(a, b):
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            return self._compare(a, b)
        halves = [[slice(s.start, m), slice(m, s.stop)] if s.stop - s.start > LEAF else [s]
                  for s in (a, b) for m in [(s.start + s.stop) // 2]]
        for x in halves[0]:
            for y in halves[1]:
                if a != b or x.start <= y.start:
                    self.run(x, y)

    def _compare(self, a: slice, b: slice) -> None:
        cosines = self.single[a] @ self.single[b].T
        close = cosines >= self.least + SLACK
        i, j = np.nonzero((cosines >= self.least - SLACK) & ~close)
        close[i, j] = (self.vectors[a][i] * self.vectors[b][j]).sum(axis=1) >= self.least
        if a == b:
            close |= close.T
            np.fill_diagonal(close, False)
        if not close.any():
            return
        self.links[a] += close @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a] @ close
        while True:     # unite groups, one link of each row at a time
            apart = close & (self.group[a][:, None] != self.group[b])
            rows = np.flatnonzero(apart.any(axis=1))
            if not len(rows):
                return
            self._unite(self.group[a][rows], self.group[b][apart[rows].argmax(axis=1)])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join groups, each named by its first member, and rename all members."""
        first = {}

        def top(g: int) -> int:
            while g in first:
                g = first[g]
            return g

        for x, y in zip(left.tolist(), right.tolist()):
            x, y = top(x), top(y)
            if x != y:
                first[max(x, y)] = min(x, y)
        names = np.arange(len(self.group))
        for g in first:
            names[g] = top(g)
        self.group = names[self.group]


def _join(key: tuple[pa.Scalar, ...], table: pa.Table, least: float, reach: float) -> pa.Table:
    """Links found between two intervals: (id, links, first), where ``first`` is an item of the same group."""
    table = table.combine_chunks().sort_by("rank")
    found = _Join(_matrix(table["vector"].combine_chunks()), np.array(table["at"].to_pylist()), table["copies"].to_numpy(),
                  least, reach)
    a, b = (k.as_py() for k in key)
    cut = int((table["interval"].to_numpy() == a).sum())
    found.run(slice(0, cut), slice(0, cut) if a == b else slice(cut, len(table)))
    linked = np.flatnonzero(found.links)
    ids = table["id"].to_numpy()
    return pa.table({"id": ids[linked], "links": found.links[linked].astype(np.int64), "first": ids[found.group[linked]]})


def close_vector_groups(vectors: DataFrame, least: float = 0.95, interval: int = 8192,
                        id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine similarity is ``least`` (above 0) or more, and group what is linked.

    Returns one row per input row: the id, ``n_links`` (other vectors linked with it directly), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether the row is that one).  Vectors that are null, empty or
    zero, that hold a null or a component that isn't finite, or that differ in length from most others have no links.
    Equal vectors are compared once and counted as often as they occur.  A row without an id stays alone, with a null
    component, and is kept.  Tasks join intervals of ``interval`` vectors.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = (F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    usual = sizes.orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("vector", F.when(F.size("vector") == (usual["n"] if usual else 0), F.col("vector")))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                      "distinct-vectors")

    reach = float(np.sqrt(2 - 2 * least)) + SLACK
    axes = _axes(distinct)
    kinds = ", ".join(f"{n} {t}" for n, t in distinct.dtypes)
    placed = (distinct.mapInArrow(partial(_place, axes=axes, width=reach), f"{kinds}, cell array<int>, at array<double>")
              .withColumn("all", F.lit(0)))
    placed = stored(ranked(placed, "all", ["cell", "id"]).select("id", "vector", "copies", "at", "rank",
                                                                F.floor(F.col("rank") / interval).alias("interval")), "sequence")
    pairs = _near_intervals(placed, axes.shape[1], reach)
    needed = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))
    found = stored(needed.join(placed, "interval").groupBy("a", "b")
                   .applyInArrow(lambda pair, table: _join(pair, table, least, reach), "id long, links long, first long"), "links")

    groups = connected(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = stored(distinct.join(links, "id", "left").join(groups, "id", "left")
                   .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("parent", "id").alias("component_id")), "answers")
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def close_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies among all embeddings."""
    return close_vector_groups(landed(spark, tables_dir, "embeddings"))
