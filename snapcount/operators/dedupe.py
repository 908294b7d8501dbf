"""Dropping repeated snapshots.

A repeated delivery repeats a row exactly, and two fetches of one video can
land in the same second.  Both are reduced with an aggregate keyed by
(entity, poll time), so a group of copies is collapsed map-side however large
it is, instead of being ranked in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first_by(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per ``keys`` group (NULL is a value): the row with the smallest ``by``.

    All columns come unchanged from the kept row, in the input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(by)).alias("_r"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in df.columns])


def dedupe_snapshots(polls: DataFrame, key: str = "video_id", time: str = "extraction_time",
                     by: str = "fetch_id") -> DataFrame:
    """One snapshot per entity and poll time, keeping the smallest fetch id."""
    return keep_first_by(polls, [key, time], by)


def distinct_fetches(polls: DataFrame, fetch: str = "fetch_id") -> DataFrame:
    """One row per fetch id; rows of one fetch are copies, so any copy will do."""
    return polls.dropDuplicates([fetch])
