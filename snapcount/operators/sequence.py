"""Per-key ordered sequences that stay balanced when one key is hot.

Most jobs need, for each snapshot, values from the rows just before it in its
entity's poll order (a lag), or the last known value of a column (a forward
fill).  A window partitioned by the entity key alone puts all rows of an entity
into one task, and one live video can hold a tenth or more of all rows.

:func:`previous_rows` and :func:`last_known` therefore work in two levels:

1. Each key's rows are cut into segments of fixed width in time, and the window
   runs per ``(key, segment)``.
2. What a segment needs from before its first row -- the last few raw rows, or
   each column's last non-NULL value -- is derived from a small per-segment tail
   table and injected as seed rows that sort ahead of the segment's own rows.

The result is that of a window partitioned by the key alone.  The plan is the
same at every size and for every key, and planning it runs no Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Segmenting:
    """How keys are split: width of a segment in seconds, a week by default; None for no split."""

    bucket_seconds: int | None = 7 * 86_400


DEFAULT_SEGMENTING = Segmenting()
#: For rows that already span less than a segment: one window per key, without the work for segments.
UNSPLIT = Segmenting(None)

_SEG, _POS, _HAS_PREV = "_seq_seg", "_seq_pos", "_seq_has_prev"


def _asc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _desc(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def with_segments(df: DataFrame, time: str, cfg: Segmenting | None = None) -> DataFrame:
    """Add the segment column; rows without a time form a segment of their own."""
    width = F.lit((cfg or DEFAULT_SEGMENTING).bucket_seconds).cast("long")
    return df.withColumn(_SEG, F.floor(F.unix_seconds(F.col(time)) / width))


def previous_rows(df: DataFrame, key: str, order: Sequence[str], lags: dict[str, int],
                  cfg: Segmenting | None = None) -> DataFrame:
    """Add the raw values of earlier rows of the same key.

    For each ``col: depth`` in ``lags`` the columns ``{col}__lag1`` ..
    ``{col}__lag{depth}`` hold that column from the 1st .. depth-th row before,
    in ``order`` (ascending, NULLs first); NULL when there is no such row.
    ``_seq_has_prev`` is true when the row has a predecessor.  NULL keys form
    one group, as in a window.
    """
    order = list(order)
    depth = max(lags.values())
    cols = sorted(lags)

    def add_lags(frame: DataFrame, w) -> DataFrame:
        exprs = {f"{c}__lag{i}": F.lag(c, i).over(w)
                 for c, d in lags.items() for i in range(1, d + 1)}
        exprs[_HAS_PREV] = F.lag(F.lit(1), 1).over(w).isNotNull()
        return frame.withColumns(exprs)

    if (cfg or DEFAULT_SEGMENTING).bucket_seconds is None:
        return add_lags(df, Window.partitionBy(key).orderBy(*_asc(order)))
    segd = with_segments(df, order[0], cfg)

    # Last `depth` rows of each segment; WindowGroupLimit trims them map-side.
    w_desc = Window.partitionBy(key, _SEG).orderBy(*_desc(order))
    tail = (segd.select(key, _SEG, *order, *[c for c in cols if c not in order])
            .withColumn("_rn", F.row_number().over(w_desc))
            .where(F.col("_rn") <= depth).drop("_rn"))
    # For the first tail row of each segment, the `depth` tail rows before it
    # are exactly the last `depth` rows before the segment.
    w_tail = Window.partitionBy(key).orderBy(F.col(_SEG).asc_nulls_first(), *_asc(order))
    vals = F.struct(*[F.col(c) for c in cols])
    starts = tail.withColumns({
        "_start": F.lag(F.lit(1)).over(w_tail).isNull()
        | ~F.lag(_SEG).over(w_tail).eqNullSafe(F.col(_SEG)),
        **{f"_s{i}": F.lag(vals, i).over(w_tail) for i in range(1, depth + 1)},
    }).where("_start")
    seeds = (
        starts.select(key, _SEG, F.explode(F.array(*[
            F.struct(F.lit(-i).alias("p"), F.col(f"_s{i}").alias("v"))
            for i in range(1, depth + 1)])).alias("_e"))
        .where(F.col("_e.v").isNotNull())
        .select(key, _SEG, F.col("_e.p").alias(_POS),
                *[F.col(f"_e.v.{c}").alias(c) for c in cols])
    )
    rows = segd.withColumn(_POS, F.lit(0)).unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy(key, _SEG).orderBy(F.col(_POS), *_asc(order))
    return add_lags(rows, w).where(F.col(_POS) == 0).drop(_POS, _SEG)


def last_known(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
               cfg: Segmenting | None = None) -> DataFrame:
    """Add, per column, its last non-NULL value up to each row.

    ``{col}__last`` covers earlier rows and the row itself; ``{col}__before``
    only earlier rows.  ``_seq_has_prev`` is true when the row has a
    predecessor.  However long a NULL run is, the value carries across it.
    """
    order, cols = list(order), list(cols)

    def add_fills(frame: DataFrame, w) -> DataFrame:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        exprs = {}
        for c in cols:
            exprs[f"{c}__last"] = F.last(c, ignorenulls=True).over(upto)
            exprs[f"{c}__before"] = F.last(c, ignorenulls=True).over(before)
        exprs[_HAS_PREV] = F.lag(F.lit(1), 1).over(w).isNotNull()
        return frame.withColumns(exprs)

    segd = with_segments(df, order[0], cfg)

    ord_struct = F.struct(*[F.col(c) for c in order])
    # Per segment: each column's last non-NULL value (partial aggregation).
    tails = segd.groupBy(key, _SEG).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ord_struct)).alias(c) for c in cols])
    w_seg = Window.partitionBy(key).orderBy(F.col(_SEG).asc_nulls_first())
    prior = w_seg.rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        tails.select(key, _SEG,
                     F.lag(F.lit(1)).over(w_seg).isNotNull().alias("_after"),
                     *[F.last(c, ignorenulls=True).over(prior).alias(c) for c in cols])
        .where("_after").drop("_after").withColumn(_POS, F.lit(-1))
    )
    rows = segd.withColumn(_POS, F.lit(0)).unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy(key, _SEG).orderBy(F.col(_POS), *_asc(order))
    return add_fills(rows, w).where(F.col(_POS) == 0).drop(_POS, _SEG)


HAS_PREV = _HAS_PREV
