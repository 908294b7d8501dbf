"""CSV and JDBC round trips with awkward text."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from snapcount.schemas import VIDEO_POLLS
from snapcount.sources import jdbc
from snapcount.streaming.incremental import BatchFolders

T0 = datetime(2026, 2, 1, 12, 0, 5, tzinfo=timezone.utc)

# Made-up titles with the characters that break naive CSV handling.
TITLES = ['comma, inside', 'doubled ""quotes""', '“curly” quotes', 'new\nline', '  outer  ',
          'emoji 🎧', 'é decomposed', None]


def rows(spark):
    data = [(i, T0, f"vid{i:08d}", "UC" + "x" * 22, t, T0, 2 ** 33 + i, i, 0, T0)
            for i, t in enumerate(TITLES)]
    return spark.createDataFrame(data, VIDEO_POLLS)


def test_jdbc_append_twice_doubles_rows(spark):
    df = rows(spark)
    df = df.unionByName(df.limit(1).withColumn("video_id", F.lit(None).cast("string")))
    opts = jdbc.connection_options(spark)
    jdbc.append_jdbc(df, "video_stats", opts)
    jdbc.append_jdbc(df, "video_stats", opts)
    back = jdbc.read_jdbc(spark, "video_stats", opts, "fetch_id", 0, 10, 4)
    assert back.count() == 2 * df.count()
    assert back.where("video_id = 'vid00000003'").count() == 2


def test_the_latest_batch_counts_even_if_empty(spark, tmp_path):
    folders = BatchFolders(str(tmp_path / "state"))
    assert folders.latest_id(spark) is None
    folders.write(spark.range(3), 9)
    folders.write(spark.range(0), 10)
    assert folders.latest_id(spark) == 10
