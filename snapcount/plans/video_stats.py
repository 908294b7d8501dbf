"""The video_stats job: repair video snapshots and derive changes and rates.

Per video (NULL ids form one group), rows are ordered by poll time, NULL
first, then by fetch id.  In this order:

1. fill  -- a NULL title, publish date or counter takes the previous row's raw
   value, one step only (``fill="forward"`` carries the last known value
   across a gap of any length instead);
2. change -- view/like/comment change = filled count minus the previous row's
   filled count; the first row subtracts 0; NULL if either side is NULL;
3. default -- NULL counts become 0 and a NULL title 'unknown';
4. rates -- likes, comments and likes+comments per view, NULL at zero views.

One row out per row in; repeated deliveries are kept (see
:mod:`snapcount.operators.dedupe` to drop them first).
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount.functions import comment_rate, engagement_rate, like_rate, utc_date
from snapcount.operators.dedupe import dedupe_snapshots
from snapcount.operators.repair import fill_and_diff, fill_defaults
from snapcount.operators.sequence import Segmenting
from snapcount.session import new_run_dir
from snapcount.sources.files import append_table, read_table_folder
from snapcount.sources.tables import video_polls

VIDEO_KEY = "video_id"
VIDEO_ORDER = ("extraction_time", "fetch_id")
VIDEO_FILL = ["title", "publish_date", "view_count", "like_count", "comment_count"]
VIDEO_CHANGES = {"view_count": "view_change", "like_count": "like_change",
                 "comment_count": "comment_change"}
VIDEO_DEFAULTS = {"view_count": 0, "like_count": 0, "comment_count": 0, "title": "unknown"}
DERIVED = ["view_change", "like_change", "comment_change",
           "like_rate", "comment_rate", "engagement_rate"]


def _stats_columns(input_columns: Sequence[str]) -> list[str]:
    """Input columns in order, with the six derived columns after comment_count."""
    out = []
    for c in input_columns:
        if c in DERIVED:
            continue
        out.append(c)
        if c == "comment_count":
            out.extend(DERIVED)
    return out


def enrich_videos(polls: DataFrame, fill: str = "previous",
                  order: Sequence[str] = VIDEO_ORDER, cfg: Segmenting | None = None) -> DataFrame:
    """Fill, difference, default and rate video snapshots (the video_stats rows).

    ``order`` is the per-video order: poll time first (NULLs first), then
    tie-breakers.  Columns other than the snapshot columns pass through.
    """
    frame = fill_and_diff(polls, VIDEO_KEY, order, VIDEO_FILL, VIDEO_CHANGES, fill, cfg)
    frame = fill_defaults(frame, VIDEO_DEFAULTS)
    frame = frame.withColumns({
        "like_rate": like_rate(),
        "comment_rate": comment_rate(),
        "engagement_rate": engagement_rate(),
    })
    return frame.select(*_stats_columns(polls.columns))


def store_stats(stats: DataFrame, target: str) -> DataFrame:
    """Append rows to the video_stats table at ``target`` and return the table."""
    append_table(stats, target)
    return read_table_folder(stats.sparkSession, target, stats.schema)


# ---------------------------------------------------------------- jobs

def enrich_video_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """video_stats over the whole history, appended to ``target`` (a fresh folder by default)."""
    stats = enrich_videos(video_polls(spark, tables_dir))
    return store_stats(stats, target or new_run_dir(spark, "video_stats"))


def fill_forward_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """video_stats with gaps filled from the last known value, however far back."""
    return enrich_videos(video_polls(spark, tables_dir), fill="forward")


def dedupe_then_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """video_stats after dropping repeated polls (one row per video and poll time)."""
    return enrich_videos(dedupe_snapshots(video_polls(spark, tables_dir)))


def enrich_window(polls: DataFrame, start: datetime, end: datetime,
                  cfg: Segmenting | None = None) -> DataFrame:
    """video_stats rows with start <= poll time < end, as over the whole history.

    Only the window's rows and, per video, the two rows just before the window
    are enriched: those two rows are all the fill and change of the window's
    first row can reach.  The top-two is trimmed map-side, so the history
    before the window is scanned but never shuffled in full.
    """
    t = F.col("extraction_time")
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    inside = polls.where((t >= s) & (t < e))
    w = Window.partitionBy(VIDEO_KEY).orderBy(t.desc_nulls_last(), F.col("fetch_id").desc())
    before = (polls.where(t.isNull() | (t < s))
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2).drop("_rn"))
    stats = enrich_videos(inside.unionByName(before), cfg=cfg)
    return stats.where((t >= s) & (t < e))


def enrich_date_range(spark: SparkSession, tables_dir: str,
                      start: datetime = datetime(2026, 2, 10, tzinfo=timezone.utc),
                      end: datetime = datetime(2026, 2, 12, tzinfo=timezone.utc)) -> DataFrame:
    """Enriched stats for [start, end) only, fills and changes reaching back before start."""
    return enrich_window(video_polls(spark, tables_dir), start, end)


def counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls whose view, like or comment total fell from the previous poll."""
    stats = enrich_videos(video_polls(spark, tables_dir))
    fell = (F.col("view_change") < 0) | (F.col("like_change") < 0) | (F.col("comment_change") < 0)
    return stats.where(fell).select("fetch_id", "video_id", "extraction_time",
                                    "view_change", "like_change", "comment_change")


def daily_view_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and UTC day, the sums of per-poll changes and the poll count."""
    stats = enrich_videos(video_polls(spark, tables_dir))
    return (stats.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull())
            .groupBy("video_id", utc_date("extraction_time").alias("day"))
            .agg(F.sum("view_change").alias("view_gain"),
                 F.sum("like_change").alias("like_gain"),
                 F.sum("comment_change").alias("comment_gain"),
                 F.count(F.lit(1)).alias("polls")))


def latest_per_video(stats: DataFrame) -> DataFrame:
    """Each video's most recent row: greatest poll time, then greatest fetch id.

    An aggregate (max_by) rather than a ranking window, so a video with very
    many polls is reduced map-side instead of sorted in one task.
    """
    cols = ["channel_id", "extraction_time", "fetch_id", "title", "view_count",
            "like_count", "comment_count", "engagement_rate"]
    latest = (stats.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull())
              .groupBy("video_id")
              .agg(F.max_by(F.struct(*cols), F.struct("extraction_time", "fetch_id")).alias("r")))
    return latest.select("video_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_snapshot_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of each video: its most recent enriched poll."""
    return latest_per_video(enrich_videos(video_polls(spark, tables_dir)))


# ---------------------------------------------------------------- the same results in SQL
# The same rules written as one SQL query over a ``video_polls`` view, with a
# plain window per video; tests compare the DataFrame jobs with it.

VIDEO_STATS_SQL = """
WITH ordered AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(title) OVER w AS title_1, lag(publish_date) OVER w AS publish_1,
    lag(view_count) OVER w AS views_1, lag(view_count, 2) OVER w AS views_2,
    lag(like_count) OVER w AS likes_1, lag(like_count, 2) OVER w AS likes_2,
    lag(comment_count) OVER w AS comments_1, lag(comment_count, 2) OVER w AS comments_2
  FROM video_polls
  WINDOW w AS (PARTITION BY video_id ORDER BY extraction_time ASC NULLS FIRST, fetch_id ASC)
), filled AS (
  SELECT fetch_id, extraction_time, video_id, channel_id,
    coalesce(title, title_1) AS title, coalesce(publish_date, publish_1) AS publish_date,
    coalesce(view_count, views_1) AS v, coalesce(like_count, likes_1) AS l,
    coalesce(comment_count, comments_1) AS c,
    CASE WHEN rn = 1 THEN 0 ELSE coalesce(views_1, views_2) END AS pv,
    CASE WHEN rn = 1 THEN 0 ELSE coalesce(likes_1, likes_2) END AS pl,
    CASE WHEN rn = 1 THEN 0 ELSE coalesce(comments_1, comments_2) END AS pc,
    landed_at
  FROM ordered
)
SELECT fetch_id, extraction_time, video_id, channel_id,
  coalesce(title, 'unknown') AS title, publish_date,
  coalesce(v, 0) AS view_count, coalesce(l, 0) AS like_count, coalesce(c, 0) AS comment_count,
  v - pv AS view_change, l - pl AS like_change, c - pc AS comment_change,
  CAST(coalesce(l, 0) AS DOUBLE) / NULLIF(coalesce(v, 0), 0) AS like_rate,
  CAST(coalesce(c, 0) AS DOUBLE) / NULLIF(coalesce(v, 0), 0) AS comment_rate,
  CAST(coalesce(l, 0) + coalesce(c, 0) AS DOUBLE) / NULLIF(coalesce(v, 0), 0) AS engagement_rate,
  landed_at
FROM filled
"""

FILL_FORWARD_VIDEOS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS rn,
    last_value(title IGNORE NULLS) OVER wu AS tf, last_value(publish_date IGNORE NULLS) OVER wu AS pf,
    last_value(view_count IGNORE NULLS) OVER wu AS vf,
    last_value(like_count IGNORE NULLS) OVER wu AS lf,
    last_value(comment_count IGNORE NULLS) OVER wu AS cf,
    last_value(view_count IGNORE NULLS) OVER wb AS vb,
    last_value(like_count IGNORE NULLS) OVER wb AS lb,
    last_value(comment_count IGNORE NULLS) OVER wb AS cb
  FROM video_polls
  WINDOW w AS (PARTITION BY video_id ORDER BY extraction_time ASC NULLS FIRST, fetch_id),
         wu AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT fetch_id, extraction_time, video_id, channel_id, coalesce(tf, 'unknown') AS title,
  pf AS publish_date, coalesce(vf, 0) AS view_count, coalesce(lf, 0) AS like_count,
  coalesce(cf, 0) AS comment_count,
  vf - CASE WHEN rn = 1 THEN 0 ELSE vb END AS view_change,
  lf - CASE WHEN rn = 1 THEN 0 ELSE lb END AS like_change,
  cf - CASE WHEN rn = 1 THEN 0 ELSE cb END AS comment_change,
  CAST(coalesce(lf, 0) AS DOUBLE) / NULLIF(coalesce(vf, 0), 0) AS like_rate,
  CAST(coalesce(cf, 0) AS DOUBLE) / NULLIF(coalesce(vf, 0), 0) AS comment_rate,
  CAST(coalesce(lf, 0) + coalesce(cf, 0) AS DOUBLE) / NULLIF(coalesce(vf, 0), 0) AS engagement_rate,
  landed_at
FROM o
"""

DEDUPE_THEN_ENRICH_SQL = VIDEO_STATS_SQL.replace(
    "FROM video_polls",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, extraction_time "
    "ORDER BY fetch_id) AS dedupe_rank FROM video_polls) d WHERE dedupe_rank = 1) video_polls")

ENRICH_DATE_RANGE_SQL = f"""
SELECT * FROM ({VIDEO_STATS_SQL}) s
WHERE extraction_time >= TIMESTAMPTZ '2026-02-10 00:00:00+00'
  AND extraction_time < TIMESTAMPTZ '2026-02-12 00:00:00+00'
"""

COUNTER_REGRESSIONS_SQL = f"""
SELECT fetch_id, video_id, extraction_time, view_change, like_change, comment_change
FROM ({VIDEO_STATS_SQL}) s WHERE view_change < 0 OR like_change < 0 OR comment_change < 0
"""

DAILY_VIEW_GAINS_SQL = f"""
SELECT video_id,
  CAST(to_timestamp(floor(epoch(extraction_time) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(sum(view_change) AS BIGINT) AS view_gain, CAST(sum(like_change) AS BIGINT) AS like_gain,
  CAST(sum(comment_change) AS BIGINT) AS comment_gain, count(*) AS polls
FROM ({VIDEO_STATS_SQL}) s WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL
GROUP BY 1, 2
"""

LATEST_VIDEOS_SQL = f"""
SELECT video_id, channel_id, extraction_time, fetch_id, title, view_count, like_count,
       comment_count, engagement_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id
                               ORDER BY extraction_time DESC, fetch_id DESC) AS r
  FROM ({VIDEO_STATS_SQL}) s WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL) x
WHERE r = 1
"""
