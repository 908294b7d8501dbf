"""Watching the poller and its channels: growth per day, videos no longer polled, API quota spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapcount.functions import utc_date
from snapcount.plans.channels import CLEANED_CHANNEL_ROWS_SQL, clean_channel_polls
from snapcount.sources.tables import channel_polls, read_table, video_polls, watched_channels

PACIFIC = "America/Los_Angeles"


def growth_by_day(cleaned: DataFrame) -> DataFrame:
    """Each channel's totals at the end of every polled UTC day, and the gains since its polled day before.

    Totals of 0 stand for missing ones and are passed over; a gain is NULL if either total is.
    """
    newest = F.struct("extraction_time", "fetch_id")
    totals = {"subscribers": "subscriber_count", "views": "view_count"}
    days = (cleaned.groupBy("channel_id", utc_date("extraction_time").alias("day"))
            .agg(*[F.max_by(c, F.when(F.col(c) != 0, newest)).alias(name) for name, c in totals.items()]))
    so_far = Window.partitionBy("channel_id").orderBy("day")        # one row per day by now
    days = days.select("channel_id", "day", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in totals])
    return days.select("*", *[(F.col(name) - F.lag(name).over(so_far)).alias(gain)
                              for name, gain in (("subscribers", "subscriber_gain"), ("views", "view_gain"))])


def stale_videos(polls: DataFrame, watched: DataFrame, max_age_hours: int) -> DataFrame:
    """Videos of active channels whose newest poll is more than ``max_age_hours`` older than the newest of all."""
    polls = polls.where("video_id is not null and extraction_time is not null")
    newest = F.when(F.col("channel_id").isNotNull(), F.struct("extraction_time", "fetch_id"))
    videos = polls.groupBy("video_id").agg(F.max_by("channel_id", newest).alias("channel_id"),
                                           F.max("extraction_time").alias("last_polled"))
    now = polls.agg(F.max("extraction_time")).first()[0]
    age = F.unix_timestamp(F.lit(now)) - F.unix_timestamp("last_polled")
    return (videos.join(watched.where("active").select("channel_id"), "channel_id", "left_semi")
            .where(age > max_age_hours * 3600)
            .select("video_id", "channel_id", "last_polled", F.floor(age / 3600).alias("age_hours")))


def quota_by_day(attempts: DataFrame, daily_limit: int) -> DataFrame:
    """API units spent per quota day, which starts at midnight Pacific time, and when they reached the limit.

    Units are summed per minute first.  Only the minute in which a day reaches its limit is looked at
    attempt by attempt, so no task has to order a whole day.
    """
    once = (attempts.dropDuplicates(["attempt_id"]).withColumn("units", F.coalesce("quota_units", F.lit(0)).cast("long"))
            .withColumn("day", F.to_date(F.convert_timezone(F.current_timezone(), F.lit(PACIFIC), F.col("sent_at").cast("timestamp_ntz"))))
            .withColumn("minute", F.date_trunc("minute", "sent_at")))

    def units_of(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0))

    days = once.groupBy("day").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("attempt_no") > 1).alias("retries"),
        units_of(F.col("kind") == "listing").alias("listing_units"), units_of(F.col("kind") == "detail").alias("detail_units"),
        F.sum("units").alias("units"), units_of(F.col("attempt_no") > 1).alias("retry_units"),
        units_of(F.col("status") != 200).alias("failed_units"))
    minutes = once.groupBy("day", "minute").agg(F.sum("units").alias("spent"))
    minutes = minutes.withColumn("total", F.sum("spent").over(Window.partitionBy("day").orderBy("minute")))
    full = minutes.where((F.col("total") >= daily_limit) & (F.col("total") - F.col("spent") < daily_limit))
    running = F.sum("units").over(Window.partitionBy("day").orderBy("sent_at", "attempt_id").rowsBetween(Window.unboundedPreceding, 0))
    reached = (once.join(full.select("day", "minute", (F.col("total") - F.col("spent")).alias("before")), ["day", "minute"])
               .withColumn("running", F.col("before") + running).where(F.col("running") >= daily_limit)
               .groupBy("day").agg(F.min("sent_at").alias("limit_reached_at")))
    return days.join(reached, "day", "left")


def channel_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_by_day(clean_channel_polls(channel_polls(spark, tables_dir)))


def stale_videos_report(spark: SparkSession, tables_dir: str, max_age_hours: int = 12) -> DataFrame:
    return stale_videos(video_polls(spark, tables_dir), watched_channels(spark, tables_dir), max_age_hours)


def api_quota_daily(spark: SparkSession, tables_dir: str, daily_limit: int = 1000) -> DataFrame:
    return quota_by_day(read_table(spark, tables_dir, "request_attempts"), daily_limit)


# ---------------------------------------------------------------- the same results in SQL

GROWTH_BY_DAY_SQL = f"""
WITH days AS (
  SELECT channel_id, CAST(extraction_time AS DATE) AS day,
    arg_max(subscriber_count, (extraction_time, fetch_id)) FILTER (subscriber_count <> 0) AS s,
    arg_max(view_count, (extraction_time, fetch_id)) FILTER (view_count <> 0) AS v
  FROM ({CLEANED_CHANNEL_ROWS_SQL}) c GROUP BY ALL),
totals AS (
  SELECT channel_id, day, last_value(s IGNORE NULLS) OVER w AS subscribers, last_value(v IGNORE NULLS) OVER w AS views
  FROM days WINDOW w AS (PARTITION BY channel_id ORDER BY day))
SELECT *, subscribers - lag(subscribers) OVER w AS subscriber_gain, views - lag(views) OVER w AS view_gain
FROM totals WINDOW w AS (PARTITION BY channel_id ORDER BY day)
"""

STALE_VIDEOS_SQL = """
WITH polls AS (SELECT * FROM video_polls WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL),
videos AS (
  SELECT video_id, arg_max(channel_id, (extraction_time, fetch_id)) FILTER (channel_id IS NOT NULL) AS channel_id,
    max(extraction_time) AS last_polled, epoch((SELECT max(extraction_time) FROM polls)) - epoch(max(extraction_time)) AS age
  FROM polls GROUP BY video_id)
SELECT video_id, channel_id, last_polled, CAST(floor(age / 3600) AS BIGINT) AS age_hours FROM videos
WHERE age > 12 * 3600 AND channel_id IN (SELECT channel_id FROM watched_channels WHERE active)
"""

QUOTA_BY_DAY_SQL = """
WITH once AS (
  SELECT DISTINCT ON (attempt_id) *, coalesce(quota_units, 0) AS units,
    CAST(to_timestamp(epoch(sent_at)) AT TIME ZONE 'America/Los_Angeles' AS DATE) AS day FROM request_attempts),
running AS (SELECT *, sum(units) OVER (PARTITION BY day ORDER BY sent_at, attempt_id ROWS UNBOUNDED PRECEDING) AS spent FROM once)
SELECT day, count(*) AS attempts, count(*) FILTER (attempt_no > 1) AS retries,
  CAST(coalesce(sum(units) FILTER (kind = 'listing'), 0) AS BIGINT) AS listing_units,
  CAST(coalesce(sum(units) FILTER (kind = 'detail'), 0) AS BIGINT) AS detail_units, CAST(sum(units) AS BIGINT) AS units,
  CAST(coalesce(sum(units) FILTER (attempt_no > 1), 0) AS BIGINT) AS retry_units,
  CAST(coalesce(sum(units) FILTER (status <> 200), 0) AS BIGINT) AS failed_units,
  min(sent_at) FILTER (spent >= 1000) AS limit_reached_at
FROM running GROUP BY day
"""
