"""Intermediate tables, written to the cluster's shared folder and read back.

Writing cuts the lineage, so a lost executor costs a re-read and not a
re-computation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcount.session import new_run_dir


#: Deletes the shuffle files of a statement when it ends, instead of when the driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder with the schema that its files carry."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
