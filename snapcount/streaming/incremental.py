"""Incremental loads of snapshot series with Structured Streaming.

Polls land as files; a file stream drives the load with ``foreachBatch`` and
a checkpoint, so every landed file is processed once and progress survives a
restart.  A landing batch is the set of rows that landed in one UTC hour; a
micro-batch may hold several such hours (after downtime, or when a backlog
is processed with ``availableNow``) and the rules below are applied hour by
hour inside it, so results do not depend on how hours fall into micro-batches.

An hour may also arrive in several files.  The newest hour is therefore held
back as raw rows until a row of a later hour arrives or :meth:`IncrementalLoad.close`
declares it complete; only complete hours are judged and stored.

Rules per entity (a video, or a channel):

* a row is *late* when an earlier landing hour already held a row of the same
  entity with a greater poll time (a NULL poll time is older than any time);
  rows of one hour never make each other late.  Late rows go to a late-rows
  output unchanged and never reach the table;
* the other rows are repaired (and, for videos, differenced) in the order
  poll time, landed time, fetch id, exactly as the batch job would over all
  non-late rows -- their predecessors may lie in earlier micro-batches.

Rows without an id form one series and are never late, so a later landing can
still change what they are filled from.  They are kept as they landed and are
repaired together whenever the table is read.

State between micro-batches is a small table: each entity's last two
non-late raw rows and the greatest poll time seen.  Outputs and state are
written under folders named by a step number that follows from the
micro-batch id, and overwritten when a batch is replayed, so a replay after a
failure gives the same files (exactly once).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapcount.functions import utc_hour
from snapcount.plans.batches import last_rows
from snapcount.plans.channels import clean_channel_polls
from snapcount.plans.video_stats import enrich_videos
from snapcount.schemas import CHANNEL_POLLS, VIDEO_POLLS

LANDING_ORDER = ("extraction_time", "landed_at", "fetch_id")
_PICK, _HOUR, _NEWER, _SEEN = "_pick", "_hour", "_newer", "_seen_max"


@dataclass(frozen=True)
class Series:
    """An entity kind: its key, landed schema and the batch transform to apply."""

    key: str
    schema: T.StructType
    transform: Callable[[DataFrame, Sequence[str]], DataFrame]


def _enrich(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return enrich_videos(rows, order=order)


def _clean(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return clean_channel_polls(rows, order=order)


VIDEOS = Series("video_id", VIDEO_POLLS, _enrich)
CHANNELS = Series("channel_id", CHANNEL_POLLS, _clean)


def state_schema(series: Series) -> T.StructType:
    return T.StructType(series.schema.fields + [T.StructField(_SEEN, T.TimestampType(), True)])


def flag_late_rows(rows: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """Add ``is_late`` and ``newer_time`` to the rows of one micro-batch.

    ``newer_time`` is the greatest poll time of the entity in earlier landing
    hours: those of this micro-batch (from a per-hour summary) and those of
    earlier micro-batches (the state's greatest poll time).
    """
    b = rows.withColumn(_HOUR, utc_hour("landed_at"))
    per_hour = (b.where(F.col(key).isNotNull()).groupBy(key, _HOUR)
                .agg(F.max("extraction_time").alias("_hmax")))
    earlier = Window.partitionBy(key).orderBy(_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    seen = (state.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(_SEEN).alias("_smax")))
    newer = (per_hour.withColumn("_prior", F.max("_hmax").over(earlier))
             .join(seen, key, "left")
             .select(key, _HOUR, F.greatest("_prior", "_smax").alias("newer_time")))
    flagged = b.join(newer, [key, _HOUR], "left")
    t, n = F.col("extraction_time"), F.col("newer_time")
    late = F.col(key).isNotNull() & n.isNotNull() & (t.isNull() | (t < n))
    return flagged.withColumn("is_late", late).drop(_HOUR)


def repaired(on_time: DataFrame, state: DataFrame, series: Series, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """The on-time rows of one step after the batch transform, which sees the state's rows before them."""
    both = (on_time.withColumn(_PICK, F.lit(True))
            .unionByName(state.select(*on_time.columns).withColumn(_PICK, F.lit(False))))
    return series.transform(both, order).where(F.col(_PICK)).drop(_PICK)


def next_state(rows: DataFrame, state: DataFrame, series: Series, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Each entity's last two on-time rows and greatest poll time, after the flagged ``rows`` of one step.

    A late row is older than an on-time one, so the greatest poll time is that of the last on-time row.
    """
    key, cols = series.key, series.schema.fieldNames()
    tail = last_rows(rows.where("not is_late").select(*cols).unionByName(state.select(*cols)), key, order, 2)
    seen = F.max("extraction_time").over(Window.partitionBy(key))
    return tail.withColumn(_SEEN, seen).select(*state_schema(series).fieldNames())


class BatchFolders:
    """Output folders written per micro-batch id, replaced when a batch replays."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def part(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.part(batch_id))

    def read_part(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.part(batch_id))

    def write_and_read(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store a part and return it as stored, so that what is built on it does not compute ``df`` again."""
        self.write(df, batch_id)
        return self.read_part(df.sparkSession, batch_id, df.schema)

    def latest_id(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The greatest id written so far (below ``before``), also if that batch left no rows."""
        try:
            files = spark.read.parquet(self.path).inputFiles()
        except AnalysisException:
            return None
        ids = {int(re.search(r"batch_id=([0-9]+)/", f)[1]) for f in files}
        return max((i for i in ids if before is None or i < before), default=None)

    def read_before(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        """The newest part older than ``batch_id``; no rows if there is none."""
        last = self.latest_id(spark, batch_id)
        return spark.createDataFrame([], schema) if last is None else self.read_part(spark, last, schema)

    def read_all(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame | None:
        """Every written batch, without the batch id; None when nothing was written."""
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        cols = schema.fieldNames() if schema is not None else [c for c in df.columns
                                                             if c != "batch_id"]
        return df.select(*[F.col(c) for c in cols])


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A stream of what landed in ``folder`` under names that match ``pattern``: Parquet files, or folders of them."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")    # braces: a plain name is a pattern too


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything landed so far (availableNow), then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class IncrementalLoad:
    """The incremental load of one entity kind into folders under ``base``.

    ``table`` holds the stored rows that have an id, ``flagged`` every judged
    row with its ``is_late`` flag, ``late`` the late ones, ``state`` the
    per-entity tail and ``open`` the raw rows of the newest landed hour.
    Consumers are called with the rows stored in each step and its number.
    """

    def __init__(self, spark: SparkSession, base: str, series: Series = VIDEOS,
                 consumers: Sequence[Callable[[DataFrame, int], None]] = ()):
        self.spark, self.series, self.base = spark, series, base.rstrip("/")
        self.consumers = list(consumers)
        self.table = BatchFolders(f"{self.base}/table")
        self.late = BatchFolders(f"{self.base}/late")
        self.flagged = BatchFolders(f"{self.base}/flagged")
        self.state = BatchFolders(f"{self.base}/state")
        self.open = BatchFolders(f"{self.base}/open")
        self.checkpoint = f"{self.base}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch of the stream.  Steps have even numbers; the odd ones between them are for closing an hour."""
        waiting = self.open.read_before(self.spark, 2 * batch_id, self.series.schema)
        rows = batch.select(*self.series.schema.fieldNames()).unionByName(waiting)
        newest = rows.agg(F.max(utc_hour("landed_at"))).first()[0]
        if newest is None:
            return
        complete = utc_hour("landed_at") < F.lit(newest)
        self._store(rows.where(complete), 2 * batch_id)
        self.open.write(rows.where(~complete), 2 * batch_id)

    def close(self) -> None:
        """Declare the newest landed hour complete: judge and store the rows held back."""
        last = self.open.latest_id(self.spark)
        if last is None or last % 2:
            return
        self._store(self.open.read_part(self.spark, last, self.series.schema), last + 1)
        self.open.write(self.spark.createDataFrame([], self.series.schema), last + 1)

    def _store(self, rows: DataFrame, step: int) -> None:
        spark, key = self.spark, self.series.key
        if rows.isEmpty():
            return
        state = self.state.read_before(spark, step, state_schema(self.series))
        flagged = flag_late_rows(rows, state, key)
        self.flagged.write(flagged, step)
        flagged = self.flagged.read_part(spark, step, flagged.schema)
        self.late.write(flagged.where("is_late").select(*rows.columns), step)
        named = flagged.where(F.col(key).isNotNull())
        stored = repaired(named.where("not is_late").select(*rows.columns), state, self.series)
        self.table.write(stored, step)
        self.state.write(next_state(named, state, self.series), step)
        if self.consumers:
            unnamed = self._without_id(step).where(F.col("batch_id") == step).drop("batch_id")
            written = self.table.read_part(spark, step, stored.schema).unionByName(unnamed)
            for consume in self.consumers:
                consume(written, step)

    def _without_id(self, up_to: int | None = None) -> DataFrame:
        """The repaired rows without an id, with the step that judged them."""
        rows = self.spark.read.parquet(self.flagged.path).where(F.col(self.series.key).isNull())
        if up_to is not None:
            rows = rows.where(F.col("batch_id") <= up_to)
        return self.series.transform(rows.select(*self.series.schema.fieldNames(), "batch_id"), LANDING_ORDER)

    def run(self, source_folder: str, pattern: str = "*.parquet",
            max_files: int | None = None, close: bool = True) -> None:
        """Load everything landed so far.  ``close`` says that no more rows of the newest landed hour will come."""
        stream = landing_stream(self.spark, source_folder, self.series.schema, pattern, max_files)
        run_until_caught_up(stream, self.handle, self.checkpoint, f"load_{self.series.key}")
        if close:
            self.close()

    def stored_rows(self) -> DataFrame:
        """The table: all complete hours' rows that were not late."""
        if self.flagged.latest_id(self.spark) is None:
            return self.series.transform(self.spark.createDataFrame([], self.series.schema), LANDING_ORDER)
        return self.table.read_all(self.spark).unionByName(self._without_id().drop("batch_id"))

    def late_rows(self) -> DataFrame | None:
        return self.late.read_all(self.spark)

    def flagged_rows(self) -> DataFrame | None:
        return self.flagged.read_all(self.spark)
