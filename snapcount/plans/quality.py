"""Input-quality and coverage reports over the landed polls.

These jobs watch the poller rather than the videos: missing values, repeated
deliveries, late landings, invalid rows, polling cadence, poll runs, channels
outside the watch list, and title changes.  A "batch" is the set of rows that
landed in one UTC hour (hour-truncated ``landed_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount.functions import utc_date, utc_hour
from snapcount.operators.dedupe import dedupe_snapshots as dedupe_rows
from snapcount.operators.dedupe import distinct_fetches
from snapcount.operators.sequence import Segmenting, last_known, previous_rows
from snapcount.schemas import VIDEO_POLLS
from snapcount.session import new_run_dir
from snapcount.sources.files import append_table, overwrite_table, read_table_folder
from snapcount.sources.tables import video_polls, watched_channels

COUNTERS = ["view_count", "like_count", "comment_count"]
RUN_GAP_SECONDS = 20 * 60
VIDEO_ID_PATTERN = r"\A[A-Za-z0-9_-]{11}\z"


def quality_counts(polls: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, and zeros (counters only) -- one pass over the table."""
    cols = polls.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in cols]
    aggs += [F.count(F.when(F.col(c) == 0, 1)).alias(f"z_{c}") for c in COUNTERS]
    one = polls.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                     (F.col(f"z_{c}") if c in COUNTERS else F.lit(None).cast("bigint")).alias("zeros"))
            for c in cols]
    return (one.select("_rows", F.explode(F.array(*rows)).alias("r"))
            .select("r.column_name", F.col("_rows").alias("rows"), "r.nulls", "r.zeros"))


def duplicates(polls: DataFrame) -> DataFrame:
    """(video, poll time) pairs held by two or more rows, and whether copies disagree.

    Copies are compared as a struct of title and counters; min and max of that
    struct differ exactly when two copies differ (NULLs equal to each other).
    """
    content = F.struct("title", *COUNTERS)
    g = (polls.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull())
         .groupBy("video_id", "extraction_time")
         .agg(F.count(F.lit(1)).alias("copies"),
              F.count_distinct("fetch_id").alias("fetches"),
              F.min(content).alias("_lo"), F.max(content).alias("_hi")))
    return (g.where(F.col("copies") >= 2)
            .select("video_id", "extraction_time", "copies", "fetches",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def newest_before_batch(polls: DataFrame, key: str = "video_id") -> DataFrame:
    """Per (key, landed hour): the greatest poll time among the key's earlier batches.

    Works on one summary row per key and landed hour, so even a key with a
    third of all rows contributes only one row per hour to the window.
    """
    per_batch = (polls.where(F.col(key).isNotNull())
                 .groupBy(key, utc_hour("landed_at").alias("batch"))
                 .agg(F.max("extraction_time").alias("_max_t")))
    w = Window.partitionBy(key).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.withColumn("newer_time", F.max("_max_t").over(w)).drop("_max_t")


def flag_late(polls: DataFrame, key: str = "video_id") -> DataFrame:
    """Add ``batch``, ``newer_time`` and ``is_late`` to each row.

    A row with a non-NULL key is late when an earlier batch held a row of the
    same key with a greater poll time; a NULL poll time counts as older than
    any time.  Rows of one batch never make each other late.
    """
    newest = newest_before_batch(polls, key)
    rows = polls.withColumn("batch", utc_hour("landed_at"))
    joined = rows.join(newest, [key, "batch"], "left")
    t, n = F.col("extraction_time"), F.col("newer_time")
    late = F.col(key).isNotNull() & n.isNotNull() & (t.isNull() | (t < n))
    return joined.withColumn("is_late", late)


def validity(polls: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing rule, NULL when valid) and ``valid``."""
    vid, t = F.col("video_id"), F.col("extraction_time")
    negative = F.lit(False)
    for c in COUNTERS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    reason = (F.when(vid.isNull(), "null_video_id")
              .when(t.isNull(), "null_time")
              .when(~vid.rlike(VIDEO_ID_PATTERN), "bad_video_id")
              .when(negative, "negative_count")
              .when(F.coalesce(F.col("publish_date") > t, F.lit(False)), "published_after_poll"))
    return polls.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def poll_gaps(polls: DataFrame, cfg: Segmenting | None = None) -> DataFrame:
    """Per video: distinct poll times, first and last, and the longest gap in seconds."""
    times = (polls.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull())
             .select("video_id", "extraction_time").distinct())
    prev = previous_rows(times, "video_id", ["extraction_time"], {"extraction_time": 1}, cfg)
    gap = F.unix_seconds("extraction_time") - F.unix_seconds("extraction_time__lag1")
    return (prev.groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.min("extraction_time").alias("first_time"),
                 F.max("extraction_time").alias("last_time"),
                 F.max(gap).alias("max_gap_seconds")))


def assign_runs(rows: DataFrame, key: str, gap_seconds: int = RUN_GAP_SECONDS,
                cfg: Segmenting | None = None) -> DataFrame:
    """Add ``run_start``: rows of a key split where consecutive times are more than
    ``gap_seconds`` apart.  Rows must have non-NULL key and time."""
    time = "extraction_time"
    # Runs are found over distinct times, so that rows polled in one second cannot fall apart.
    times = previous_rows(rows.select(key, time).distinct(), key, [time], {time: 1}, cfg)
    gap = F.unix_seconds(time) - F.unix_seconds(f"{time}__lag1")
    starts = times.select(key, time, F.when(F.col(f"{time}__lag1").isNull() | (gap > gap_seconds), F.col(time)).alias("_start"))
    runs = last_known(starts, key, [time], ["_start"], cfg)
    return rows.join(runs.select(key, time, F.col("_start__last").alias("run_start")), [key, time])


def run_spans(rows: DataFrame, key: str = "channel_id", gap_seconds: int = RUN_GAP_SECONDS,
              cfg: Segmenting | None = None) -> DataFrame:
    """One row per poll run: start, end, span, polls and distinct videos."""
    runs = assign_runs(rows, key, gap_seconds, cfg)
    return (runs.groupBy(key, "run_start")
            .agg(F.max("extraction_time").alias("run_end"),
                 F.count(F.lit(1)).alias("polls"),
                 F.count_distinct("video_id").alias("videos"))
            .select(key, "run_start", "run_end",
                    (F.unix_seconds("run_end") - F.unix_seconds("run_start")).alias("span_seconds"),
                    "polls", "videos"))


def orphans(polls: DataFrame, watched: DataFrame) -> DataFrame:
    """Channels named by polls but missing from the watch list (exact comparison)."""
    per_channel = (polls.where(F.col("channel_id").isNotNull()).groupBy("channel_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("video_id").alias("videos")))
    return per_channel.join(watched.select("channel_id"), "channel_id", "left_anti")


def renames(polls: DataFrame) -> DataFrame:
    """Every title of each video that carried two or more distinct titles."""
    per_title = (polls.where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
                 .groupBy("video_id", "title")
                 .agg(F.min("extraction_time").alias("first_seen"),
                      F.max("extraction_time").alias("last_seen"),
                      F.count(F.lit(1)).alias("polls")))
    titles = Window.partitionBy("video_id")
    return (per_title.withColumn("_titles", F.count(F.lit(1)).over(titles))
            .where(F.col("_titles") >= 2).drop("_titles"))


def compact(polls: DataFrame) -> DataFrame:
    """One row per fetch id, plus its UTC poll date."""
    return distinct_fetches(polls).withColumn("poll_date", utc_date("extraction_time"))


# ---------------------------------------------------------------- jobs

def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_counts(video_polls(spark, tables_dir))


def duplicate_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates(video_polls(spark, tables_dir))


def dedupe_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot per video and poll time, the smallest fetch id kept."""
    return dedupe_rows(video_polls(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = flag_late(video_polls(spark, tables_dir))
    return flagged.where("is_late").select("fetch_id", "video_id", "extraction_time",
                                           "landed_at", "newer_time")


def validate_and_quarantine_polls(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Split polls into a clean table and a quarantine; return (fetch_id, valid, reason)."""
    checked = validity(video_polls(spark, tables_dir))
    base = out_dir or new_run_dir(spark, "validated")
    append_table(checked.where("valid").select(*VIDEO_POLLS.fieldNames()), f"{base}/clean")
    append_table(checked.where(~F.col("valid")).select(*VIDEO_POLLS.fieldNames(), "reason"),
                 f"{base}/quarantine")
    clean = read_table_folder(spark, f"{base}/clean").select(
        "fetch_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    held = read_table_folder(spark, f"{base}/quarantine").select(
        "fetch_id", F.lit(False).alias("valid"), "reason")
    return clean.unionByName(held)


def poll_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return poll_gaps(video_polls(spark, tables_dir))


def poll_run_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = video_polls(spark, tables_dir).where(
        F.col("channel_id").isNotNull() & F.col("extraction_time").isNotNull())
    return run_spans(polls)


def orphan_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans(video_polls(spark, tables_dir), watched_channels(spark, tables_dir))


def video_rename_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renames(video_polls(spark, tables_dir))


def compact_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the history as one row per fetch, partitioned by poll date, replacing any
    previous compaction at ``target`` as a whole."""
    path = target or new_run_dir(spark, "history_compact")
    compacted = compact(video_polls(spark, tables_dir))
    overwrite_table(compacted, path, ["poll_date"])
    return read_table_folder(spark, path, compacted.schema).select(*compacted.columns)


# ---------------------------------------------------------------- the same results in SQL
# The same reports in SQL over a ``video_polls`` view, for the tests.

SNAPSHOT_QUALITY_SQL = """
SELECT c.column_name, (SELECT count(*) FROM video_polls) AS rows,
  CASE c.column_name
    WHEN 'fetch_id' THEN count(*) FILTER (WHERE fetch_id IS NULL)
    WHEN 'extraction_time' THEN count(*) FILTER (WHERE extraction_time IS NULL)
    WHEN 'video_id' THEN count(*) FILTER (WHERE video_id IS NULL)
    WHEN 'channel_id' THEN count(*) FILTER (WHERE channel_id IS NULL)
    WHEN 'title' THEN count(*) FILTER (WHERE title IS NULL)
    WHEN 'publish_date' THEN count(*) FILTER (WHERE publish_date IS NULL)
    WHEN 'view_count' THEN count(*) FILTER (WHERE view_count IS NULL)
    WHEN 'like_count' THEN count(*) FILTER (WHERE like_count IS NULL)
    WHEN 'comment_count' THEN count(*) FILTER (WHERE comment_count IS NULL)
    WHEN 'landed_at' THEN count(*) FILTER (WHERE landed_at IS NULL) END AS nulls,
  CASE c.column_name
    WHEN 'view_count' THEN count(*) FILTER (WHERE view_count = 0)
    WHEN 'like_count' THEN count(*) FILTER (WHERE like_count = 0)
    WHEN 'comment_count' THEN count(*) FILTER (WHERE comment_count = 0) END AS zeros
FROM (VALUES ('fetch_id'), ('extraction_time'), ('video_id'), ('channel_id'), ('title'),
             ('publish_date'), ('view_count'), ('like_count'), ('comment_count'), ('landed_at'))
     AS c(column_name), video_polls
GROUP BY c.column_name
"""

DUPLICATES_SQL = """
SELECT video_id, extraction_time, count(*) AS copies, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT (title, view_count, like_count, comment_count)) > 1 AS conflicting
FROM video_polls WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL
GROUP BY video_id, extraction_time HAVING count(*) >= 2
"""

DEDUPE_SNAPSHOTS_SQL = """
SELECT fetch_id, extraction_time, video_id, channel_id, title, publish_date, view_count,
       like_count, comment_count, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, extraction_time ORDER BY fetch_id) AS rn
      FROM video_polls) d WHERE rn = 1
"""

_BATCH = "to_timestamp(floor(epoch(landed_at) / 3600) * 3600)"

LATE_ARRIVALS_SQL = f"""
WITH b AS (SELECT *, {_BATCH} AS batch FROM video_polls WHERE video_id IS NOT NULL),
m AS (SELECT video_id, batch, max(extraction_time) AS mt FROM b GROUP BY 1, 2)
SELECT fetch_id, video_id, extraction_time, landed_at, newer_time FROM (
  SELECT b.*, (SELECT max(m.mt) FROM m WHERE m.video_id = b.video_id AND m.batch < b.batch)
         AS newer_time FROM b) x
WHERE newer_time IS NOT NULL AND (extraction_time IS NULL OR extraction_time < newer_time)
"""

VALIDITY_SQL = """
SELECT fetch_id, reason IS NULL AS valid, reason FROM (
  SELECT fetch_id, CASE
    WHEN video_id IS NULL THEN 'null_video_id'
    WHEN extraction_time IS NULL THEN 'null_time'
    WHEN NOT regexp_full_match(video_id, '[A-Za-z0-9_-]{11}') THEN 'bad_video_id'
    WHEN coalesce(view_count < 0, false) OR coalesce(like_count < 0, false)
         OR coalesce(comment_count < 0, false) THEN 'negative_count'
    WHEN coalesce(publish_date > extraction_time, false) THEN 'published_after_poll'
  END AS reason FROM video_polls) v
"""

POLL_INTERVALS_SQL = """
SELECT video_id, count(*) AS polls, min(t) AS first_time, max(t) AS last_time,
       max(epoch(t) - epoch(p))::BIGINT AS max_gap_seconds
FROM (SELECT video_id, t, lag(t) OVER (PARTITION BY video_id ORDER BY t) AS p
      FROM (SELECT DISTINCT video_id, extraction_time AS t FROM video_polls
            WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL) d) g
GROUP BY video_id
"""

POLL_RUN_SPANS_SQL = """
WITH r AS (
  SELECT *, sum(CASE WHEN p IS NULL OR epoch(extraction_time) - epoch(p) > 1200 THEN 1 ELSE 0 END)
            OVER (PARTITION BY channel_id ORDER BY extraction_time, fetch_id
                  ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag(extraction_time) OVER (PARTITION BY channel_id
                  ORDER BY extraction_time, fetch_id) AS p
        FROM video_polls WHERE channel_id IS NOT NULL AND extraction_time IS NOT NULL) x)
SELECT channel_id, min(extraction_time) AS run_start, max(extraction_time) AS run_end,
       (epoch(max(extraction_time)) - epoch(min(extraction_time)))::BIGINT AS span_seconds,
       count(*) AS polls, count(DISTINCT video_id) AS videos
FROM r GROUP BY channel_id, run
"""

ORPHAN_CHANNELS_SQL = """
SELECT channel_id, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM video_polls WHERE channel_id IS NOT NULL
  AND channel_id NOT IN (SELECT channel_id FROM watched_channels)
GROUP BY channel_id
"""

RENAMES_SQL = """
SELECT video_id, title, min(extraction_time) AS first_seen, max(extraction_time) AS last_seen,
       count(*) AS polls
FROM video_polls WHERE video_id IS NOT NULL AND title IS NOT NULL
  AND video_id IN (SELECT video_id FROM video_polls WHERE title IS NOT NULL
                   GROUP BY video_id HAVING count(DISTINCT title) >= 2)
GROUP BY video_id, title
"""

COMPACT_HISTORY_SQL = """
SELECT fetch_id, extraction_time, video_id, channel_id, title, publish_date, view_count,
       like_count, comment_count, landed_at,
       CAST(to_timestamp(floor(epoch(extraction_time) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)
         AS poll_date
FROM (SELECT DISTINCT * FROM video_polls) d
"""
