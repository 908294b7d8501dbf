"""Channel snapshots: repair, changes, current state, top channels and timeline.

Channel rows are ordered per channel by poll time, then fetch id.  A NULL
counter, name, description or creation time takes the previous poll's raw
value (one step; ``fill="forward"`` carries the last known value), then NULL
counts become 0 and a NULL name or description 'unknown'.  Zero is a value,
not a gap.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount.functions import hundreds
from snapcount.operators.repair import fill_and_diff, fill_defaults
from snapcount.operators.sequence import Segmenting
from snapcount.operators.topk import top_k
from snapcount.session import new_run_dir
from snapcount.sources.files import append_table, read_table_folder
from snapcount.sources.tables import channel_polls

CHANNEL_KEY = "channel_id"
CHANNEL_ORDER = ("extraction_time", "fetch_id")
CHANNEL_COUNTERS = ["view_count", "subscriber_count", "video_count"]
CHANNEL_FILL = CHANNEL_COUNTERS + ["channel_name", "description", "published_at"]
CHANNEL_DEFAULTS = {"view_count": 0, "subscriber_count": 0, "video_count": 0,
                    "channel_name": "unknown", "description": "unknown"}
CHANNEL_CHANGES = {"view_count": "view_change", "subscriber_count": "subscriber_change",
                   "video_count": "video_change"}


def clean_channel_polls(polls: DataFrame, fill: str = "previous",
                        order: Sequence[str] = CHANNEL_ORDER,
                        cfg: Segmenting | None = None) -> DataFrame:
    """Repair channel snapshots; derives nothing, one row out per row in."""
    frame = fill_and_diff(polls, CHANNEL_KEY, order, CHANNEL_FILL, None, fill, cfg)
    return fill_defaults(frame, CHANNEL_DEFAULTS).select(*polls.columns)


def channel_changes(polls: DataFrame, cfg: Segmenting | None = None) -> DataFrame:
    """Per-poll changes of channel views, subscribers and video count."""
    frame = fill_and_diff(polls, CHANNEL_KEY, CHANNEL_ORDER, CHANNEL_COUNTERS,
                          CHANNEL_CHANGES, "previous", cfg)
    frame = fill_defaults(frame, {c: 0 for c in CHANNEL_COUNTERS})
    return frame.select("fetch_id", "extraction_time", "channel_id", *CHANNEL_COUNTERS,
                        *CHANNEL_CHANGES.values())


def latest_per_channel(clean: DataFrame) -> DataFrame:
    """Each channel's most recent cleaned row (greatest time, then fetch id)."""
    cols = ["extraction_time", "fetch_id", "channel_name", "description", "published_at",
            "view_count", "subscriber_count", "video_count"]
    latest = clean.groupBy("channel_id").agg(
        F.max_by(F.struct(*cols), F.struct("extraction_time", "fetch_id")).alias("r"))
    return latest.select("channel_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def top_channel_groups(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k (channel, name) pairs with the highest peak views, in hundreds."""
    peaks = (clean.groupBy("channel_id", "channel_name")
             .agg(F.max("view_count").alias("max_views"),
                  F.max("subscriber_count").alias("max_subscribers"),
                  F.max("video_count").alias("max_videos"))
             .withColumn("max_views_h", hundreds("max_views")))
    ranked = top_k(peaks, [F.col("max_views_h").desc_nulls_last(),
                           F.col("channel_id").asc_nulls_last(),
                           F.col("channel_name").asc_nulls_last()], k)
    return ranked.select("channel_id", "channel_name", "max_views_h",
                         "max_subscribers", "max_videos")


def channel_series(clean: DataFrame, channel_id: str) -> DataFrame:
    """Subscribers, views and video count over time for one channel."""
    return (clean.where(F.col("channel_id") == F.lit(channel_id))
            .select(F.col("extraction_time").alias("time"), "channel_id",
                    "subscriber_count", "view_count", "video_count")
            .orderBy(F.col("time").asc_nulls_last()))


def busiest_key(df: DataFrame, key: str) -> str | None:
    """The non-NULL key with the most rows, the smallest on a tie (one row collected)."""
    row = (df.where(F.col(key).isNotNull()).groupBy(key).count()
           .orderBy(F.col("count").desc(), F.col(key).asc()).first())
    return None if row is None else row[key]


# ---------------------------------------------------------------- jobs

def clean_channels(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Cleaned channel rows, written to the channel table at ``target``."""
    clean = clean_channel_polls(channel_polls(spark, tables_dir))
    path = target or new_run_dir(spark, "channel_stats")
    append_table(clean, path)
    return read_table_folder(spark, path, clean.schema)


def fill_forward_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_channel_polls(channel_polls(spark, tables_dir), fill="forward")


def channel_counter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_changes(channel_polls(spark, tables_dir))


def latest_snapshot_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_channel(clean_channel_polls(channel_polls(spark, tables_dir)))


def top_channels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_channel_groups(clean_channel_polls(channel_polls(spark, tables_dir)), k)


def channel_timeline(spark: SparkSession, tables_dir: str, channel_id: str | None = None) -> DataFrame:
    """Timeline of one channel; by default the channel with the most polls."""
    polls = channel_polls(spark, tables_dir)
    channel_id = channel_id if channel_id is not None else busiest_key(polls, "channel_id")
    # Cleaning is per channel, so filtering first gives the same rows and
    # lets the filter reach the Parquet scan.
    one = polls.where(F.col("channel_id") == F.lit(channel_id))
    return channel_series(clean_channel_polls(one), channel_id)


# ---------------------------------------------------------------- the same results in SQL
# The channel rules in SQL over a ``channel_polls`` view, for the tests.

CLEAN_CHANNELS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS rn,
    lag(view_count) OVER w AS v1, lag(view_count, 2) OVER w AS v2,
    lag(subscriber_count) OVER w AS s1, lag(subscriber_count, 2) OVER w AS s2,
    lag(video_count) OVER w AS n1, lag(video_count, 2) OVER w AS n2,
    lag(channel_name) OVER w AS name1, lag(description) OVER w AS desc1,
    lag(published_at) OVER w AS pub1
  FROM channel_polls
  WINDOW w AS (PARTITION BY channel_id ORDER BY extraction_time ASC NULLS FIRST, fetch_id)
)
SELECT fetch_id, extraction_time, channel_id,
  coalesce(channel_name, name1, 'unknown') AS channel_name,
  coalesce(description, desc1, 'unknown') AS description,
  coalesce(published_at, pub1) AS published_at,
  coalesce(view_count, v1, 0) AS view_count,
  coalesce(subscriber_count, s1, 0) AS subscriber_count,
  coalesce(video_count, n1, 0) AS video_count,
  landed_at,
  coalesce(view_count, v1) - CASE WHEN rn = 1 THEN 0 ELSE coalesce(v1, v2) END AS view_change,
  coalesce(subscriber_count, s1) - CASE WHEN rn = 1 THEN 0 ELSE coalesce(s1, s2) END
    AS subscriber_change,
  coalesce(video_count, n1) - CASE WHEN rn = 1 THEN 0 ELSE coalesce(n1, n2) END AS video_change
FROM o
"""

CLEANED_CHANNEL_ROWS_SQL = f"""
SELECT fetch_id, extraction_time, channel_id, channel_name, description, published_at,
       view_count, subscriber_count, video_count, landed_at
FROM ({CLEAN_CHANNELS_SQL}) c
"""

CHANNEL_CHANGES_SQL = f"""
SELECT fetch_id, extraction_time, channel_id, view_count, subscriber_count, video_count,
       view_change, subscriber_change, video_change
FROM ({CLEAN_CHANNELS_SQL}) c
"""

LATEST_CHANNELS_SQL = f"""
SELECT channel_id, extraction_time, fetch_id, channel_name, description, published_at,
       view_count, subscriber_count, video_count FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id
                               ORDER BY extraction_time DESC, fetch_id DESC) AS r
  FROM ({CLEAN_CHANNELS_SQL}) c) x WHERE r = 1
"""

TOP_CHANNELS_SQL = f"""
SELECT channel_id, channel_name, max(view_count) // 100 AS max_views_h,
       max(subscriber_count) AS max_subscribers, max(video_count) AS max_videos
FROM ({CLEAN_CHANNELS_SQL}) c GROUP BY channel_id, channel_name
ORDER BY max_views_h DESC, channel_id, channel_name LIMIT 10
"""

CHANNEL_TIMELINE_SQL = f"""
SELECT extraction_time AS time, channel_id, subscriber_count, view_count, video_count
FROM ({CLEAN_CHANNELS_SQL}) c
WHERE channel_id = (SELECT channel_id FROM channel_polls GROUP BY channel_id
                    ORDER BY count(*) DESC, channel_id LIMIT 1)
"""

FILL_FORWARD_CHANNELS_SQL = """
SELECT fetch_id, extraction_time, channel_id,
  coalesce(last_value(channel_name IGNORE NULLS) OVER w, 'unknown') AS channel_name,
  coalesce(last_value(description IGNORE NULLS) OVER w, 'unknown') AS description,
  last_value(published_at IGNORE NULLS) OVER w AS published_at,
  coalesce(last_value(view_count IGNORE NULLS) OVER w, 0) AS view_count,
  coalesce(last_value(subscriber_count IGNORE NULLS) OVER w, 0) AS subscriber_count,
  coalesce(last_value(video_count IGNORE NULLS) OVER w, 0) AS video_count,
  landed_at
FROM channel_polls
WINDOW w AS (PARTITION BY channel_id ORDER BY extraction_time ASC NULLS FIRST, fetch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
