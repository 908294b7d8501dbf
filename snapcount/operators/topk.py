"""Top-k, globally and per group.

A global top-k is a sort with a limit, which Spark runs as a per-partition
top-k followed by a merge (TakeOrderedAndProject) -- no full sort.  A per-group
top-k filters a row_number, which Spark trims map-side (WindowGroupLimit)
before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (a list of sort Columns)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ``rank_col`` holds the rank."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
