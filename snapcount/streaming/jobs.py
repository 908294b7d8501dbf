"""Streaming jobs over the landed tables.

Each job streams one landed table (``<name>.parquet`` in the tables folder)
with a file source and ``foreachBatch``, keeps its state in folders named by
micro-batch id under a fresh run folder, and returns the final result.  Run a
job again with the same ``out_dir`` and it resumes from its checkpoint: files
already processed are not read again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapcount.operators.payloads import classify, flatten_details, rejects
from snapcount.plans.channels import CLEANED_CHANNEL_ROWS_SQL
from snapcount.plans.dashboard import top_video_groups
from snapcount.plans.quality import POLL_RUN_SPANS_SQL, RUN_GAP_SECONDS, run_spans
from snapcount.plans.video_stats import DERIVED, VIDEO_STATS_SQL
from snapcount.schemas import RESPONSES, VIDEO_POLLS, VIDEO_STATS_COLUMNS
from snapcount.session import new_run_dir
from snapcount.streaming.incremental import (CHANNELS, VIDEOS, BatchFolders, IncrementalLoad,
                                             landing_stream, run_until_caught_up)
from snapcount.streaming.watermarks import (batch_max_time, close_runs, first_arrivals,
                                            keep_behind_watermark, landing_hours, merge_trend,
                                            next_watermark, open_run_rows, trend_rows, trend_sums)

_SEEN = T.StructType([T.StructField("seen_max", T.TimestampType(), True)])


class SeenMax:
    """The greatest poll time seen, kept per micro-batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.folders = spark, BatchFolders(path)

    def before(self, batch_id: int):
        row = self.folders.read_before(self.spark, batch_id, _SEEN).first()
        return None if row is None else row["seen_max"]

    def write(self, value, batch_id: int) -> None:
        self.folders.write(self.spark.createDataFrame([(value,)], _SEEN), batch_id)


def _load(spark: SparkSession, tables_dir: str, base: str, consumers=(), series=VIDEOS,
          pattern: str = "video_polls.parquet") -> IncrementalLoad:
    load = IncrementalLoad(spark, base, series, consumers)
    load.run(tables_dir, pattern)
    return load


# ---------------------------------------------------------------- incremental loads

def incremental_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     pattern: str = "video_polls.parquet") -> DataFrame:
    """video_stats loaded landing by landing; late rows go to their own output."""
    load = _load(spark, tables_dir, out_dir or new_run_dir(spark, "incremental_load"), pattern=pattern)
    return load.stored_rows().select(*VIDEO_STATS_COLUMNS)


def stream_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   pattern: str = "video_polls.parquet") -> DataFrame:
    """Every landed poll with ``is_late``: stored values for on-time rows, raw values
    with NULL changes and rates for late ones."""
    load = _load(spark, tables_dir, out_dir or new_run_dir(spark, "stream_changes"), pattern=pattern)
    stored = load.stored_rows().select(*VIDEO_STATS_COLUMNS).withColumn("is_late", F.lit(False))
    late = load.late_rows()
    if late is None:
        return stored
    late = late.withColumns({c: F.lit(None).cast("long" if c.endswith("change") else "double")
                             for c in DERIVED})
    return stored.unionByName(late.select(*VIDEO_STATS_COLUMNS).withColumn("is_late", F.lit(True)))


def stream_late_flags(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      pattern: str = "video_polls.parquet") -> DataFrame:
    load = _load(spark, tables_dir, out_dir or new_run_dir(spark, "stream_late_flags"), pattern=pattern)
    return load.flagged_rows().select("fetch_id", "video_id", "extraction_time", "landed_at",
                                      "is_late")


def stream_channel_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         pattern: str = "channel_polls.parquet") -> DataFrame:
    load = _load(spark, tables_dir, out_dir or new_run_dir(spark, "stream_channel_clean"),
                 series=CHANNELS, pattern=pattern)
    return load.stored_rows().select(*CHANNELS.schema.fieldNames())


# ---------------------------------------------------------------- trend and top videos

class TrendKeeper:
    """Hourly engagement trend over stored rows, closing hours behind a watermark.

    State: per-hour rate sums of hours not yet closed, and the greatest poll
    time seen.  An hour is emitted once the watermark passes its end; later
    rows of that hour would be behind the watermark, so it never changes again.
    """

    def __init__(self, spark: SparkSession, base: str, delay: timedelta = timedelta(hours=2)):
        self.spark, self.delay = spark, delay
        self.open = BatchFolders(f"{base}/trend_open")
        self.emitted = BatchFolders(f"{base}/trend_emitted")
        self.seen = SeenMax(spark, f"{base}/trend_seen")
        self.schema = T.StructType([
            T.StructField("time", T.TimestampType()), T.StructField("like_sum", T.DoubleType()),
            T.StructField("like_n", T.LongType()), T.StructField("comment_sum", T.DoubleType()),
            T.StructField("comment_n", T.LongType())])

    def __call__(self, stored: DataFrame, batch_id: int) -> None:
        seen = self.seen.before(batch_id)
        prior = self.open.read_before(self.spark, batch_id, self.schema)
        sums = merge_trend(prior, trend_sums(keep_behind_watermark(stored, seen, self.delay)))
        seen_after = batch_max_time(stored, seen)
        wm = next_watermark(seen_after, self.delay)
        if wm is None:
            closed = F.lit(False)
        else:
            closed = (F.unix_seconds("time") + F.lit(3600)
                      <= F.unix_seconds(F.lit(wm).cast("timestamp")))
        self.emitted.write(trend_rows(sums.where(closed)), batch_id)
        self.open.write(sums.where(~closed), batch_id)
        self.seen.write(seen_after, batch_id)

    def result(self) -> DataFrame:
        last = self.open.latest_id(self.spark)
        rest = trend_rows(self.open.read_part(self.spark, last, self.schema))
        return self.emitted.read_all(self.spark).unionByName(rest)


class TopVideosKeeper:
    """Peak counters per (video, title), merged per micro-batch; the top ten are
    rewritten after every batch."""

    def __init__(self, spark: SparkSession, base: str, k: int = 10):
        self.spark, self.k = spark, k
        self.peaks = BatchFolders(f"{base}/peaks")
        self.top = BatchFolders(f"{base}/top")

    def __call__(self, stored: DataFrame, batch_id: int) -> None:
        part = stored.select("video_id", "title", "view_count", "like_count", "comment_count")
        part = part.unionByName(self.peaks.read_before(self.spark, batch_id, part.schema))
        peaks = (part.groupBy("video_id", "title")
                 .agg(F.max("view_count").alias("view_count"), F.max("like_count").alias("like_count"),
                      F.max("comment_count").alias("comment_count")))
        self.peaks.write(peaks, batch_id)
        merged = self.peaks.read_part(self.spark, batch_id, part.schema)
        self.top.write(top_video_groups(merged, self.k), batch_id)

    def result(self) -> DataFrame:
        last = self.top.latest_id(self.spark)
        return self.spark.read.parquet(self.top.part(last))


def stream_trend(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 pattern: str = "video_polls.parquet") -> DataFrame:
    base = out_dir or new_run_dir(spark, "stream_trend")
    keeper = TrendKeeper(spark, base)
    _load(spark, tables_dir, base, consumers=[keeper], pattern=pattern)
    return keeper.result()


def stream_top_videos(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      pattern: str = "video_polls.parquet") -> DataFrame:
    base = out_dir or new_run_dir(spark, "stream_top_videos")
    keeper = TopVideosKeeper(spark, base)
    _load(spark, tables_dir, base, consumers=[keeper], pattern=pattern)
    return keeper.result()


# ---------------------------------------------------------------- dedupe, upsert, runs

def stream_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  delay: timedelta = timedelta(hours=4),
                  pattern: str = "video_polls.parquet") -> DataFrame:
    """First arrival of each (video, poll time); keys behind the watermark expire."""
    base = out_dir or new_run_dir(spark, "stream_dedupe")
    out, keys = BatchFolders(f"{base}/rows"), BatchFolders(f"{base}/keys")
    seen = SeenMax(spark, f"{base}/seen")
    key_schema = T.StructType([VIDEO_POLLS["video_id"], VIDEO_POLLS["extraction_time"]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = seen.before(batch_id)
        known = (keys.read_part(spark, batch_id - 1, key_schema) if batch_id
                 else spark.createDataFrame([], key_schema))
        fresh = first_arrivals(keep_behind_watermark(batch, before, delay), known)
        out.write(fresh, batch_id)
        after = batch_max_time(batch, before)
        wm = next_watermark(after, delay)
        written = out.read_part(spark, batch_id, VIDEO_POLLS)
        merged = known.unionByName(written.select("video_id", "extraction_time"))
        if wm is not None:
            merged = merged.where(F.col("extraction_time") >= F.lit(wm).cast("timestamp"))
        keys.write(merged, batch_id)
        seen.write(after, batch_id)

    stream = landing_stream(spark, tables_dir, VIDEO_POLLS, pattern)
    run_until_caught_up(stream, handle, f"{base}/checkpoint", "stream_dedupe")
    return out.read_all(spark, VIDEO_POLLS)


def stream_latest_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         pattern: str = "video_polls.parquet") -> DataFrame:
    """A current-state table keyed by video, upserted per micro-batch with each
    video's newest poll; a late poll never replaces a newer one."""
    base = out_dir or new_run_dir(spark, "stream_latest_upsert")
    table = BatchFolders(f"{base}/current")
    cols = ["video_id", "extraction_time", "fetch_id", "title", "view_count", "like_count",
            "comment_count"]
    schema = T.StructType([VIDEO_POLLS[c] for c in cols])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull())
        rows = rows.select(*cols)
        if batch_id:
            rows = rows.unionByName(table.read_part(spark, batch_id - 1, schema))
        rest = [c for c in cols if c != "video_id"]
        newest = (rows.groupBy("video_id")
                  .agg(F.max_by(F.struct(*rest), F.struct("extraction_time", "fetch_id")).alias("r"))
                  .select("video_id", *[F.col(f"r.{c}").alias(c) for c in rest]))
        table.write(newest, batch_id)

    stream = landing_stream(spark, tables_dir, VIDEO_POLLS, pattern)
    run_until_caught_up(stream, handle, f"{base}/checkpoint", "stream_latest_upsert")
    return table.read_part(spark, table.latest_id(spark), schema)


def stream_poll_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     delay: timedelta = timedelta(hours=1),
                     pattern: str = "video_polls.parquet") -> DataFrame:
    """Poll runs per channel as gap-separated sessions, closed behind a watermark.

    State holds only the rows of runs still open; closed runs are emitted.
    """
    base = out_dir or new_run_dir(spark, "stream_poll_runs")
    landed, hours = BatchFolders(f"{base}/landed"), BatchFolders(f"{base}/hours")
    closed_out, open_rows = BatchFolders(f"{base}/closed"), BatchFolders(f"{base}/open")
    seen = SeenMax(spark, f"{base}/seen")
    cols = ["fetch_id", "channel_id", "video_id", "extraction_time"]
    schema = T.StructType([VIDEO_POLLS[c] for c in cols])

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = seen.before(batch_id)
        # Every use of a micro-batch reads all columns of its files, so the few that are needed are stored once.
        rows = landed.write_and_read(batch.select(*cols, "landed_at"), batch_id)
        by_hour = hours.write_and_read(landing_hours(rows), batch_id)
        kept = (keep_behind_watermark(rows, before, delay, by_hour)
                .where(F.col("channel_id").isNotNull()).select(*cols))
        if batch_id:
            kept = kept.unionByName(open_rows.read_part(spark, batch_id - 1, schema))
        after = batch_max_time(by_hour, before)
        closed = closed_out.write_and_read(close_runs(kept, next_watermark(after, delay), RUN_GAP_SECONDS), batch_id)
        open_rows.write(open_run_rows(kept, closed), batch_id)
        seen.write(after, batch_id)

    stream = landing_stream(spark, tables_dir, VIDEO_POLLS, pattern)
    run_until_caught_up(stream, handle, f"{base}/checkpoint", "stream_poll_runs")
    last = open_rows.latest_id(spark)
    return closed_out.read_all(spark).unionByName(run_spans(open_rows.read_part(spark, last, schema)))


def stream_ingest_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            pattern: str = "detail_responses.parquet") -> DataFrame:
    """Detail responses parsed as they arrive; failures go to a reject output."""
    base = out_dir or new_run_dir(spark, "stream_ingest_responses")
    snaps, rejected = BatchFolders(f"{base}/snapshots"), BatchFolders(f"{base}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = classify(batch, "detail")
        snaps.write(flatten_details(parsed), batch_id)
        rejected.write(rejects(parsed, "detail"), batch_id)

    stream = landing_stream(spark, tables_dir, RESPONSES, pattern)
    run_until_caught_up(stream, handle, f"{base}/checkpoint", "stream_ingest_responses")
    return snaps.read_all(spark)


# ---------------------------------------------------------------- the same results in SQL
# Final results stated in SQL over the whole landed table, hour by hour.

def _late_flags_sql(table: str, key: str) -> str:
    return f"""
    WITH b AS (SELECT *, floor(epoch(landed_at) / 3600) AS hb FROM {table}),
    m AS (SELECT {key} AS k, hb, max(extraction_time) AS mt FROM b
          WHERE {key} IS NOT NULL GROUP BY 1, 2)
    SELECT b.*, coalesce({key} IS NOT NULL AND newer IS NOT NULL
                         AND (extraction_time IS NULL OR extraction_time < newer), false) AS is_late
    FROM (SELECT b.*, (SELECT max(mt) FROM m WHERE m.k = b.{key} AND m.hb < b.hb) AS newer
          FROM b) b"""


_ON_TIME_VIDEOS = (f"(SELECT * EXCLUDE (hb, newer, is_late) FROM ({_late_flags_sql('video_polls', 'video_id')}) f "
                   "WHERE NOT is_late) video_polls")

INCREMENTAL_LOAD_SQL = (VIDEO_STATS_SQL
                        .replace("FROM video_polls", f"FROM {_ON_TIME_VIDEOS}")
                        .replace("ORDER BY extraction_time ASC NULLS FIRST, fetch_id ASC",
                                 "ORDER BY extraction_time ASC NULLS FIRST, landed_at, fetch_id ASC"))

STREAM_LATE_FLAGS_SQL = f"""
SELECT fetch_id, video_id, extraction_time, landed_at, is_late
FROM ({_late_flags_sql('video_polls', 'video_id')}) f
"""

STREAM_CHANGES_SQL = f"""
SELECT *, false AS is_late FROM ({INCREMENTAL_LOAD_SQL}) s
UNION ALL
SELECT fetch_id, extraction_time, video_id, channel_id, title, publish_date, view_count,
       like_count, comment_count, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, landed_at, true
FROM ({_late_flags_sql('video_polls', 'video_id')}) f WHERE is_late
"""

STREAM_CHANNEL_CLEAN_SQL = (CLEANED_CHANNEL_ROWS_SQL
    .replace("FROM channel_polls",
             f"FROM (SELECT * EXCLUDE (hb, newer, is_late) FROM "
             f"({_late_flags_sql('channel_polls', 'channel_id')}) f WHERE NOT is_late) channel_polls")
    .replace("ORDER BY extraction_time ASC NULLS FIRST, fetch_id",
             "ORDER BY extraction_time ASC NULLS FIRST, landed_at, fetch_id"))

STREAM_TOP_VIDEOS_SQL = f"""
SELECT video_id, title, max(view_count) // 100 AS max_views_h, max(like_count) AS max_likes,
       max(comment_count) AS max_comments
FROM ({INCREMENTAL_LOAD_SQL}) s GROUP BY video_id, title
ORDER BY max_views_h DESC, video_id ASC NULLS LAST, title ASC NULLS LAST LIMIT 10
"""


def _behind_watermark_sql(source: str, delay_seconds: int) -> str:
    """Rows of ``source`` kept by the per-landing-hour watermark."""
    return f"""
    WITH b AS (SELECT *, floor(epoch(landed_at) / 3600) AS hb FROM {source}),
    h AS (SELECT hb, max(extraction_time) AS hmax FROM b GROUP BY hb),
    w AS (SELECT hb, max(hmax) OVER (ORDER BY hb ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL {delay_seconds} SECOND AS wm FROM h)
    SELECT b.* FROM b JOIN w USING (hb)
    WHERE extraction_time IS NOT NULL AND (wm IS NULL OR extraction_time >= wm)"""


STREAM_TREND_SQL = f"""
SELECT to_timestamp(floor(epoch(extraction_time) / 3600) * 3600) AS time,
       avg(like_rate) AS avg_like_rate, avg(comment_rate) AS avg_comment_rate
FROM ({_behind_watermark_sql(f'({INCREMENTAL_LOAD_SQL})', 7200)}) k GROUP BY 1
"""

STREAM_DEDUPE_SQL = f"""
SELECT fetch_id, extraction_time, video_id, channel_id, title, publish_date, view_count,
       like_count, comment_count, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, extraction_time ORDER BY hb, fetch_id) AS r
  FROM ({_behind_watermark_sql('video_polls', 14400)}) k) x WHERE r = 1
"""

STREAM_POLL_RUNS_SQL = POLL_RUN_SPANS_SQL.replace(
    "FROM video_polls WHERE channel_id IS NOT NULL",
    f"FROM ({_behind_watermark_sql('video_polls', 3600)}) video_polls WHERE channel_id IS NOT NULL")

STREAM_LATEST_UPSERT_SQL = """
SELECT video_id, extraction_time, fetch_id, title, view_count, like_count, comment_count FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY extraction_time DESC, fetch_id DESC)
         AS r FROM video_polls WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL) x
WHERE r = 1
"""
