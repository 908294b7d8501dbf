"""Idempotent merge of landings into video_stats, keyed by fetch id.

Each landing is merged by fetch id: fetches the table already holds are
ignored (a batch delivered twice adds nothing); new fetches are inserted, and
stored rows whose fill or change a new row alters are stated anew.  A merge
writes only these rows, as one more part of the table; of a fetch that several
parts hold, the newest counts.

The parts keep the raw values beside the stats, since the stats have already
turned NULLs into defaults.  A merge reads from them the rows from the earliest
new row on and each video's two rows before it.  A merge that fails leaves the
parts before it as they were and is simply merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount.operators.dedupe import distinct_fetches
from snapcount.plans.batches import last_rows
from snapcount.plans.video_stats import VIDEO_FILL, VIDEO_ORDER, VIDEO_STATS_SQL, enrich_videos
from snapcount.schemas import VIDEO_POLLS, VIDEO_STATS_COLUMNS
from snapcount.streaming.incremental import BatchFolders

# Videos share this many groups when old rows are picked, so that the list of groups fits every executor.
VIDEO_GROUPS = 1 << 18


class StatsMerge:
    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.parts = BatchFolders(f"{self.base}/table")
        self.near = BatchFolders(f"{self.base}/near")

    def _rows(self) -> DataFrame | None:
        """The rows of all parts; ``restated`` marks those that replace a row of an earlier part."""
        return None if self.parts.latest_id(self.spark) is None else self.spark.read.parquet(self.parts.path)

    def table(self) -> DataFrame | None:
        rows = self._rows()
        if rows is None:
            return None
        newest = rows.where("restated").groupBy("fetch_id").agg(F.max("batch_id").alias("_newest"))
        return (rows.join(newest, "fetch_id", "left").where(F.col("_newest").isNull() | (F.col("batch_id") == F.col("_newest")))
                .select(*VIDEO_STATS_COLUMNS))

    def _altered(self, rows: DataFrame, new: DataFrame) -> DataFrame:
        """The stored polls that ``new`` ones may alter (``_kept``), and each video's two polls before those."""
        group = F.pmod(F.xxhash64("video_id"), F.lit(VIDEO_GROUPS))
        pos = F.struct(*VIDEO_ORDER)
        firsts = new.groupBy(group.alias("_group")).agg(F.min(pos).alias("_from"))
        polls = (rows.where("not restated")
                 .select(*[F.col(f"raw.{c}").alias(c) if c in VIDEO_FILL else F.col(c) for c in VIDEO_POLLS.fieldNames()])
                 .withColumn("_group", group).join(F.broadcast(firsts), "_group"))
        before = last_rows(polls.where(pos < F.col("_from")), "video_id", VIDEO_ORDER, 2)
        return (polls.where(pos >= F.col("_from")).withColumn("_kept", F.lit(True))
                .unionByName(before.withColumn("_kept", F.lit(False))).drop("_group", "_from"))

    def merge(self, landing: DataFrame, landing_id: int) -> int:
        """Merge one landing; returns the number of new fetches inserted."""
        rows = self._rows()
        new = distinct_fetches(landing.select(*VIDEO_POLLS.fieldNames()))
        if rows is not None:
            new = new.join(rows.where("not restated").select("fetch_id"), "fetch_id", "left_anti")
        stage = f"{self.base}/incoming/landing={landing_id}"
        new.select(*VIDEO_POLLS.fieldNames()).write.mode("overwrite").parquet(stage)
        new = self.spark.read.schema(VIDEO_POLLS).parquet(stage)
        inserted = new.count()
        if inserted == 0:
            return 0
        polls = new.withColumns({"_kept": F.lit(True), "restated": F.lit(False)})
        if rows is not None:
            # Stored first: the enrichment reads its polls twice, and these few are picked from the whole table.
            near = self.near.write_and_read(self._altered(rows, new), landing_id)
            polls = polls.unionByName(near.withColumn("restated", F.lit(True)))
        stats = enrich_videos(polls.withColumn("raw", F.struct(*VIDEO_FILL))).where("_kept").drop("_kept")
        last = self.parts.latest_id(self.spark)
        self.parts.write(stats, 0 if last is None else last + 1)
        return inserted


# The final table stated in SQL: video_stats over one row per fetch id.
MERGED_STATS_SQL = VIDEO_STATS_SQL.replace(
    "FROM video_polls", "FROM (SELECT DISTINCT * FROM video_polls) video_polls")
