"""Leaving out judged rows of a table, also where ids are missing or shared.

A verdict is about a text.  It is matched by the id and a hash of the text, so
rows without an id are left out too, and rows that share an id each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def text_hash(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col).cast("binary"))


def without(docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with all columns, without the rows whose id and text hash are those of a row (id, text_hash) in ``rejected``."""
    gone = rejected.select(F.col("id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash")).distinct()
    return docs.join(gone, F.col(id_col).eqNullSafe(F.col("_gone_id")) & (text_hash(text_col) == F.col("_gone_hash")), "left_anti")
