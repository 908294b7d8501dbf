"""Intermediate tables take no more disk than their own files."""

from __future__ import annotations

import time

from snapcount.llm.store import stored


def test_shuffle_files_go_once_the_table_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}

    before = shuffle_files()
    rows = stored(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert rows.count() == 1000
