"""Places of rows within their groups, without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from snapcount.llm.store import stored


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``rank``, their place in the group from 0 on, and ``total``, the group's size.

    Groups are non-null strings or numbers; nulls in ``order`` come first, and strings go by their bytes.  The rows are
    sorted over all tasks, so a large group lies in many of them; one row per group and task then tells how many rows
    come before.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("task", F.shiftright("place", 33)), "sorted")
    runs = placed.groupBy(group, "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    runs = stored(runs.withColumn("before", F.sum("n").over(Window.partitionBy(group).orderBy("task")) - F.col("n"))
                  .withColumn("total", F.sum("n").over(Window.partitionBy(group))).drop("n"), "runs")
    return (placed.join(runs, [group, "task"]).withColumn("rank", F.col("place") - F.col("first") + F.col("before"))
            .select(*rows.columns, "rank", "total"))
