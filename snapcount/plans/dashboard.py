"""Dashboard panels over the enriched video stats.

* video_timeline  -- likes and comments over time for one video;
* top_videos      -- the ten (video, title) pairs with the highest peak views,
                     in hundreds, with their peak likes and comments;
* engagement_trend -- per hour, the mean of per-poll like and comment rates.

Plus their per-channel and daily variants, peak counters without the cut,
and approximate distributions (distinct videos, rate percentiles).

The trend is a mean of ratios, not a ratio of sums: a video polled more often
weighs more, and repeated rows count each time.  Rows with zero views have
NULL rates and contribute nothing; empty hours have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount.functions import hundreds, utc_date, utc_hour, utc_truncate
from snapcount.operators.topk import top_k, top_k_per_group
from snapcount.plans.channels import busiest_key
from snapcount.plans.video_stats import VIDEO_STATS_SQL, enrich_videos, latest_per_video
from snapcount.sources.tables import video_polls

def peak_order():
    """Ranking of peak groups: views in hundreds desc, then id (NULL last), then title."""
    return [F.col("max_views_h").desc_nulls_last(), F.col("video_id").asc_nulls_last(),
            F.col("title").asc_nulls_last()]


def timeline(stats: DataFrame, video_id: str) -> DataFrame:
    """One video's likes and comments per poll, by time (NULL times last)."""
    return (stats.where(F.col("video_id") == F.lit(video_id))
            .select(F.col("extraction_time").alias("time"), "video_id",
                    "like_count", "comment_count")
            .orderBy(F.col("time").asc_nulls_last()))


def peaks(stats: DataFrame, groups=("video_id", "title")) -> DataFrame:
    """Greatest views, likes and comments per group (each maximum independent)."""
    return (stats.groupBy(*groups)
            .agg(F.max("view_count").alias("max_views"),
                 F.max("like_count").alias("max_likes"),
                 F.max("comment_count").alias("max_comments"),
                 F.count(F.lit(1)).alias("polls")))


def top_video_groups(stats: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(peaks(stats).withColumn("max_views_h", hundreds("max_views")), peak_order(), k)
    return ranked.select("video_id", "title", "max_views_h", "max_likes", "max_comments")


def top_video_groups_per_channel(stats: DataFrame, k: int = 10) -> DataFrame:
    grouped = peaks(stats, ("channel_id", "video_id", "title")).withColumn(
        "max_views_h", hundreds("max_views"))
    ranked = top_k_per_group(grouped, ["channel_id"], peak_order(), k)
    return ranked.select("channel_id", "video_id", "title", "max_views_h",
                         "max_likes", "max_comments", "rank")


def trend(stats: DataFrame, grain: str = "hour", by: tuple[str, ...] = (),
          with_polls: bool = False) -> DataFrame:
    """Mean per-poll like and comment rates per UTC ``grain`` bucket (and ``by`` keys)."""
    aggs = [F.avg("like_rate").alias("avg_like_rate"),
            F.avg("comment_rate").alias("avg_comment_rate")]
    if with_polls:
        aggs.append(F.count(F.lit(1)).alias("polls"))
    out = stats.groupBy(*by, utc_truncate("extraction_time", grain).alias("time")).agg(*aggs)
    if by:
        return out
    return out.orderBy(F.col("time").asc_nulls_last())


# ---------------------------------------------------------------- jobs

def video_timeline(spark: SparkSession, tables_dir: str, video_id: str | None = None) -> DataFrame:
    """Likes and comments over time for one video; by default the most-polled video.

    Enrichment is per video, so the id filter is applied first and reaches
    the Parquet scan as a pushed filter.
    """
    polls = video_polls(spark, tables_dir)
    video_id = video_id if video_id is not None else busiest_key(polls, "video_id")
    one = polls.where(F.col("video_id") == F.lit(video_id))
    return timeline(enrich_videos(one), video_id)


def top_videos(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_video_groups(enrich_videos(video_polls(spark, tables_dir)), k)


def engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend(enrich_videos(video_polls(spark, tables_dir)), "hour")


def engagement_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend(enrich_videos(video_polls(spark, tables_dir)), "day")


def engagement_trend_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend(enrich_videos(video_polls(spark, tables_dir)), "hour", ("channel_id",),
                 with_polls=True)


def peak_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peaks(enrich_videos(video_polls(spark, tables_dir)))


def top_videos_per_channel(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_video_groups_per_channel(enrich_videos(video_polls(spark, tables_dir)), k)


# ---------------------------------------------------------------- approximate

def approx_distinct_videos_hourly(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Distinct videos polled per UTC hour, estimated with HyperLogLog++.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the error
    well inside 5% for nearly every hour.  Sketches merge map-side, so no
    hour's ids are ever gathered in one place.
    """
    polls = video_polls(spark, tables_dir).where(F.col("extraction_time").isNotNull())
    return (polls.groupBy(utc_hour("extraction_time").alias("time"))
            .agg(F.approx_count_distinct("video_id", rsd).alias("videos")))


def approx_active_videos_daily(spark: SparkSession, tables_dir: str,
                               rsd: float = 0.01) -> DataFrame:
    """Per channel and UTC day: estimated distinct videos, and the exact poll count."""
    polls = video_polls(spark, tables_dir).where(
        F.col("channel_id").isNotNull() & F.col("video_id").isNotNull()
        & F.col("extraction_time").isNotNull())
    return (polls.groupBy("channel_id", utc_date("extraction_time").alias("day"))
            .agg(F.approx_count_distinct("video_id", rsd).alias("videos"),
                 F.count(F.lit(1)).alias("polls")))


def approx_rate_percentiles_hourly(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-poll like rates per UTC hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per hour; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    stats = enrich_videos(video_polls(spark, tables_dir)).where(
        F.col("extraction_time").isNotNull() & F.col("like_rate").isNotNull())
    return (stats.groupBy(utc_hour("extraction_time").alias("time"))
            .agg(F.percentile_approx("like_rate", 0.5, accuracy).alias("p50_like_rate"),
                 F.percentile_approx("like_rate", 0.9, accuracy).alias("p90_like_rate"),
                 F.count(F.lit(1)).alias("rates")))


def approx_engagement_quantiles_per_channel(spark: SparkSession, tables_dir: str,
                                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the current engagement rate across each channel's videos."""
    latest = latest_per_video(enrich_videos(video_polls(spark, tables_dir))).where(
        F.col("channel_id").isNotNull() & F.col("engagement_rate").isNotNull())
    q = F.percentile_approx("engagement_rate", [0.25, 0.5, 0.75], accuracy)
    return (latest.groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("videos"), q.alias("_q"))
            .select("channel_id", "videos", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3")))


def newest_videos(polls: DataFrame, n: int = 15) -> DataFrame:
    """Each channel's n most recently published videos (ties by id), ranked from 1."""
    pairs = (polls.where(F.col("channel_id").isNotNull() & F.col("video_id").isNotNull())
             .groupBy("channel_id", "video_id")
             .agg(F.max("publish_date").alias("publish_date"))
             .where(F.col("publish_date").isNotNull()))
    ranked = top_k_per_group(pairs, ["channel_id"], [F.col("publish_date").desc(),
                                                     F.col("video_id").asc()], n)
    return ranked.select("channel_id", "video_id", "publish_date", "rank")


def most_recent_videos(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return newest_videos(video_polls(spark, tables_dir), n)


# ---------------------------------------------------------------- the same results in SQL
# The panels written in SQL over the video_stats SQL query; UTC hours
# and days are taken from epoch seconds so the session time zone is irrelevant.

_HOUR = "to_timestamp(floor(epoch(extraction_time) / 3600) * 3600)"
_DAY = "to_timestamp(floor(epoch(extraction_time) / 86400) * 86400)"

ENGAGEMENT_TREND_SQL = f"""
SELECT {_HOUR} AS time, avg(like_rate) AS avg_like_rate, avg(comment_rate) AS avg_comment_rate
FROM ({VIDEO_STATS_SQL}) s GROUP BY 1
"""

ENGAGEMENT_TREND_DAILY_SQL = f"""
SELECT {_DAY} AS time, avg(like_rate) AS avg_like_rate, avg(comment_rate) AS avg_comment_rate
FROM ({VIDEO_STATS_SQL}) s GROUP BY 1
"""

ENGAGEMENT_TREND_PER_CHANNEL_SQL = f"""
SELECT channel_id, {_HOUR} AS time, avg(like_rate) AS avg_like_rate,
       avg(comment_rate) AS avg_comment_rate, count(*) AS polls
FROM ({VIDEO_STATS_SQL}) s GROUP BY 1, 2
"""

PEAK_COUNTERS_SQL = f"""
SELECT video_id, title, max(view_count) AS max_views, max(like_count) AS max_likes,
       max(comment_count) AS max_comments, count(*) AS polls
FROM ({VIDEO_STATS_SQL}) s GROUP BY video_id, title
"""

TOP_VIDEOS_SQL = f"""
SELECT video_id, title, max(view_count) // 100 AS max_views_h, max(like_count) AS max_likes,
       max(comment_count) AS max_comments
FROM ({VIDEO_STATS_SQL}) s GROUP BY video_id, title
ORDER BY max_views_h DESC, video_id ASC NULLS LAST, title ASC NULLS LAST LIMIT 10
"""

TOP_VIDEOS_PER_CHANNEL_SQL = f"""
SELECT * FROM (
  SELECT channel_id, video_id, title, max_views_h, max_likes, max_comments,
         CAST(row_number() OVER (PARTITION BY channel_id ORDER BY max_views_h DESC,
              video_id ASC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT channel_id, video_id, title, max(view_count) // 100 AS max_views_h,
               max(like_count) AS max_likes, max(comment_count) AS max_comments
        FROM ({VIDEO_STATS_SQL}) s GROUP BY channel_id, video_id, title) g
) r WHERE rank <= 10
"""

VIDEO_TIMELINE_SQL = f"""
SELECT extraction_time AS time, video_id, like_count, comment_count
FROM ({VIDEO_STATS_SQL}) s
WHERE video_id = (SELECT video_id FROM video_polls WHERE video_id IS NOT NULL
                  GROUP BY video_id ORDER BY count(*) DESC, video_id LIMIT 1)
"""

MOST_RECENT_VIDEOS_SQL = """
SELECT channel_id, video_id, publish_date, rank FROM (
  SELECT channel_id, video_id, publish_date,
         CAST(row_number() OVER (PARTITION BY channel_id ORDER BY publish_date DESC, video_id)
              AS INTEGER) AS rank
  FROM (SELECT channel_id, video_id, max(publish_date) AS publish_date FROM video_polls
        WHERE channel_id IS NOT NULL AND video_id IS NOT NULL GROUP BY 1, 2) p
  WHERE publish_date IS NOT NULL
) r WHERE rank <= 15
"""
