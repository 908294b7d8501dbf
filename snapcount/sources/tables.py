"""Reading the landed tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcount.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table from a folder of ``<name>.parquet`` tables."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def video_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_polls")


def channel_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_polls")


def listing_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_responses")


def detail_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detail_responses")


def watched_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watched_channels")
