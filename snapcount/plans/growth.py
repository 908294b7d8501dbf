"""Views at chosen moments, read between uneven polls, and what they say about uploads.

A video's known counts are its distinct poll times with a count (the greatest, if one
time has several).  Between neighbouring known counts the total changes evenly with
time; before the first and after the last it is unknown.  A zero view count after a
greater one is a misreading and is left out.

* :func:`hourly_series` puts every video on an even hourly grid;
* :func:`views_at_age` reads views at a given age after publication;
* :func:`first_day_report` compares uploads with earlier ones of their channel;
* :func:`week_forecast` forecasts a week's views from the first days';
* :func:`listing_order` checks that listings have the newest uploads first.
"""

from __future__ import annotations

from bisect import insort
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcount.operators.payloads import LISTING_CAP, classify, explode_listings
from snapcount.operators.sequence import last_known
from snapcount.plans.ingest import LISTED_IDS_SQL, USABLE_BODY_SQL
from snapcount.sources.tables import listing_responses, video_polls

HOUR, DAY, WEEK = 3600, 86_400, 7 * 86_400


def known_counts(polls: DataFrame, column: str, misread_zeros: bool = False) -> DataFrame:
    """(video_id, time, value) of each video's known counts."""
    known = (polls.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull() & F.col(column).isNotNull())
             .groupBy("video_id", F.col("extraction_time").alias("time")).agg(F.max(column).alias("value")))
    if not misread_zeros:
        return known
    # A zero is misread exactly if it comes after the video's first greater count.
    start = (polls.where((F.col(column) > 0) & F.col("extraction_time").isNotNull())
             .groupBy("video_id").agg(F.min("extraction_time").alias("_start")))
    return (known.join(start, "video_id", "left")
            .where((F.col("value") != 0) | F.col("_start").isNull() | (F.col("time") < F.col("_start"))).drop("_start"))


def between(moment: Column, start: str, end: str, first: str, last: str) -> Column:
    """The total at a moment, between the known counts ``first`` at ``start`` and ``last`` at ``end``; times in seconds."""
    begin, stop, low, high = (F.col(name) for name in (start, end, first, last))
    part = F.try_divide((moment - begin).cast("double"), (stop - begin).cast("double"))
    return F.when(moment == stop, high.cast("double")).otherwise(low + (high - low) * part)


def _with_known_before(polls: DataFrame) -> DataFrame:
    """One row per video and poll time, with each counter's known count then (``_to``) and the one before (``_start``, ``_from``).

    A video's first known count has itself before it.  Without a known count at that time, ``_to`` is NULL.
    """
    rows = (polls.where(F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull())
            .groupBy("video_id", F.col("extraction_time").alias("time"))
            .agg(F.max("view_count").alias("views"), F.max("like_count").alias("likes"), F.max("comment_count").alias("comments"))
            .withColumn("end", F.unix_seconds("time")))
    # Until a count above zero is seen, zero views are known too; after it they are misread.
    rows = rows.withColumns({"risen": F.when(F.col("views") > 0, True), "counted": F.when(F.col("views") != 0, F.col("views"))})
    values = ["views", "counted", "likes", "comments"]
    rows = rows.withColumns({f"{c}_at": F.when(F.col(c).isNotNull(), F.col("end")) for c in values})
    rows = last_known(rows, "video_id", ["time"], ["risen", *values, *[f"{c}_at" for c in values]])
    risen = F.col("risen__before").isNotNull()
    before = {c: (F.col(f"{c}_at__before"), F.col(f"{c}__before")) for c in ("likes", "comments")}
    before["views"] = tuple(F.when(risen, F.col(f"counted{s}__before")).otherwise(F.col(f"views{s}__before")) for s in ("_at", ""))
    now = {"views": F.when(~risen | (F.col("views") != 0), F.col("views")), "likes": F.col("likes"), "comments": F.col("comments")}
    return rows.select("video_id", "end", *[c for name, (start, first) in before.items() for c in (
        F.coalesce(start, "end").alias(f"{name}_start"), F.coalesce(first, now[name]).alias(f"{name}_from"),
        now[name].alias(f"{name}_to"))])


def hourly_series(polls: DataFrame) -> DataFrame:
    """One row per video and full UTC hour within its known views: views, views_gained, likes and comments then."""
    names, end, seconds = ("views", "likes", "comments"), F.col("end"), F.col("seconds")
    rows = _with_known_before(polls)
    # A known count gives the hours after the one before it up to its own time; the first one, its own moment.
    after = {c: F.when(F.col(f"{c}_to").isNotNull(), F.col(f"{c}_start") - (F.col(f"{c}_start") == end).cast("long")) for c in names}
    first = (F.floor(F.least(*after.values()) / HOUR) + 1) * HOUR
    hours = (rows.withColumn("seconds", F.explode(F.when(first <= end, F.sequence(first, end, F.lit(HOUR).cast("long")))))
             .select("video_id", "seconds", *[
                 F.when(seconds > after[c], between(seconds, start=f"{c}_start", end="end", first=f"{c}_from", last=f"{c}_to")).alias(c)
                 for c in names]))
    # Each hour also hands its views on to the next one, so no history has to be sorted again for the gain.
    none = F.lit(None).cast("double")
    both = hours.select("video_id", F.explode(F.array(
        F.struct("seconds", *names, none.alias("earlier")),
        F.struct((seconds + HOUR).alias("seconds"), *[none.alias(c) for c in names], F.col("views").alias("earlier")))).alias("r"))
    grid = both.select("video_id", "r.*").groupBy("video_id", "seconds").agg(*[F.max(c).alias(c) for c in (*names, "earlier")])
    return (grid.where(F.col("views").isNotNull())
            .select("video_id", F.timestamp_seconds("seconds").alias("time"), "views",
                    (F.col("views") - F.col("earlier")).alias("views_gained"), "likes", "comments"))


def published(polls: DataFrame) -> DataFrame:
    """(video_id, publish_date): the greatest publish time that was read for each video."""
    return (polls.where(F.col("video_id").isNotNull() & F.col("publish_date").isNotNull())
            .groupBy("video_id").agg(F.max("publish_date").alias("publish_date")))


def views_at_age(polls: DataFrame, ages: dict[str, int]) -> DataFrame:
    """(video_id, publish_date, one column per age in seconds) of videos with known views at one of these ages.

    An unknown age is NULL.
    """
    rows = (known_counts(polls, "view_count", misread_zeros=True).join(published(polls), "video_id")
            .withColumn("seconds", F.unix_seconds("time")))
    # Only the known counts next to each moment matter; aggregates find them without sorting a video's history.
    found = []
    for name, age in ages.items():
        moment, seconds = F.unix_seconds("publish_date") + age, F.col("seconds")
        before, after = seconds < moment, seconds > moment
        found += [F.max(F.when(seconds == moment, F.col("value"))).alias(f"{name}_at"),
                  F.max(F.when(before, seconds)).alias(f"{name}_start"), F.min(F.when(after, seconds)).alias(f"{name}_end"),
                  F.max_by("value", F.when(before, F.col("time"))).alias(f"{name}_from"),
                  F.min_by("value", F.when(after, F.col("time"))).alias(f"{name}_to")]
    near = rows.groupBy("video_id", "publish_date").agg(*found)
    views = {name: F.coalesce(F.col(f"{name}_at").cast("double"), between(
        F.unix_seconds("publish_date") + age, *[f"{name}_{part}" for part in ("start", "end", "from", "to")]))
             for name, age in ages.items()}
    return (near.select("video_id", "publish_date", *[v.alias(name) for name, v in views.items()])
            .where(reduce(or_, [F.col(name).isNotNull() for name in ages])))


def _running_median(uploads: pd.DataFrame) -> pd.DataFrame:
    """Number and median of the values with an earlier time, per upload of one channel."""
    seen, counts, medians = [], [], []
    uploads = uploads.sort_values("published")
    for _, same_time in uploads.groupby("published"):
        n = len(seen)
        counts += [n] * len(same_time)
        medians += [(seen[(n - 1) // 2] + seen[n // 2]) / 2 if n else None] * len(same_time)
        for value in same_time["first_day_views"]:
            insort(seen, value)
    return pd.DataFrame({"video_id": uploads["video_id"], "earlier_uploads": counts,
                         "typical_views": pd.array(medians, "Float64")})


def first_day_report(polls: DataFrame) -> DataFrame:
    """Each upload's views after 24 hours against the median of its channel's earlier uploads at that age."""
    named = polls.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull() & F.col("extraction_time").isNotNull())
    channel = named.groupBy("video_id").agg(F.max_by("channel_id", F.struct("extraction_time", "fetch_id")).alias("channel_id"))
    videos = views_at_age(polls, {"first_day_views": DAY}).join(channel, "video_id")
    # A task sees one number per upload of a channel, not its polls.
    earlier = (videos.select("channel_id", "video_id", F.unix_micros("publish_date").alias("published"), "first_day_views")
               .groupBy("channel_id").applyInPandas(_running_median, "video_id string, earlier_uploads long, typical_views double"))
    return (videos.join(earlier, "video_id")
            .select("video_id", "channel_id", "publish_date", "first_day_views", "earlier_uploads", "typical_views",
                    F.try_divide("first_day_views", "typical_views").alias("ratio")))


def week_forecast(polls: DataFrame) -> DataFrame:
    """Forecast the views one week after publication of uploads that are not a week old.

    The forecast is made as of a cutoff, a week before the newest poll, so that ``actual_views`` can be set beside it.
    From uploads that were a week old by then, a growth curve is learnt: the median factor from each whole day of age to
    the week's end.  An upload is carried on from the last whole day that its own polls reach; without anything to learn
    from it stays where it is.
    """
    newest = F.broadcast(polls.agg((F.max("extraction_time") - F.expr("INTERVAL 7 DAYS")).alias("cutoff")))    # one row
    days = {f"day_{d}": d * DAY for d in range(1, 8)}
    past = views_at_age(polls.join(newest).where("extraction_time <= cutoff").drop("cutoff"), days)
    curve = F.broadcast(past.agg(*[     # one row
        F.coalesce(F.median(F.when((F.col(d) > 0) & (F.col("day_7") > 0), F.col("day_7") / F.col(d))), F.lit(1.0)).alias(f"from_{d}")
        for d in list(days)[:6]]))
    recent = (past.where("day_1 is not null").join(newest)
              .where("publish_date >= cutoff - INTERVAL 7 DAYS and publish_date < cutoff").join(curve))
    reached = F.coalesce("day_7", *[F.col(d) * F.col(f"from_{d}") for d in reversed(list(days)[:6])])
    return (recent.join(views_at_age(polls, {"actual_views": WEEK}).drop("publish_date"), "video_id", "left")
            .select("video_id", "publish_date", F.col("day_1").alias("day_one_views"), reached.alias("predicted_views"),
                    "actual_views"))


def listing_order(listings: DataFrame, polls: DataFrame, cap: int = LISTING_CAP) -> DataFrame:
    """Whether each usable listing has its videos newest first, and how many newer ones the cap on positions loses."""
    usable = classify(listings, "listing").where("reason is null")
    videos = (explode_listings(usable, None).groupBy("response_id", "video_id").agg(F.min("pos").alias("pos"))
              .join(published(polls), "video_id", "left"))
    before = Window.partitionBy("response_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("response_id")
    oldest_kept = F.min(F.when(F.col("pos") < cap, F.col("publish_date"))).over(whole)
    videos = videos.withColumns({"later": F.col("publish_date") > F.min("publish_date").over(before),
                                 "cut": (F.col("pos") >= cap) & (F.col("publish_date") > oldest_kept)})
    counts = videos.groupBy("response_id").agg(F.count("*").alias("videos"), F.count("publish_date").alias("dated"),
                                               F.count_if("later").alias("later"), F.count_if("cut").alias("newer_cut"))
    return (usable.select("response_id", "run_id", F.col("request_key").alias("channel_id")).join(counts, "response_id", "left")
            .fillna(0, ["videos", "dated", "later", "newer_cut"])
            .select("response_id", "run_id", "channel_id", "videos", "dated", (F.col("later") == 0).alias("newest_first"),
                    "newer_cut"))


# ---------------------------------------------------------------- jobs

def hourly_video_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_series(video_polls(spark, tables_dir))


def first_day_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_day_report(video_polls(spark, tables_dir))


def forecast_week_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_forecast(video_polls(spark, tables_dir))


def listing_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_order(listing_responses(spark, tables_dir), video_polls(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL

def _known_sql(column: str, only: str = "") -> str:
    return f"""
  SELECT * FROM (SELECT video_id, epoch(extraction_time)::BIGINT AS t, max({column})::DOUBLE AS v FROM video_polls
                 WHERE video_id IS NOT NULL AND extraction_time IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL) {only}"""


_WELL_READ = """QUALIFY v > 0 OR coalesce(max(v) OVER (PARTITION BY video_id ORDER BY t
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0"""


def _at_sql(known: str, video: str, moment: str) -> str:
    """The total of a video at a moment in seconds, from the known counts on both sides."""
    return f"""(SELECT CASE WHEN b.t = {moment} THEN b.v ELSE a.v + (b.v - a.v) * (({moment} - a.t)::DOUBLE / (b.t - a.t)) END
  FROM (SELECT max_by(k.v, k.t) AS v, max(k.t) AS t FROM {known} k WHERE k.video_id = {video} AND k.t <= {moment}) a,
       (SELECT min_by(k.v, k.t) AS v, min(k.t) AS t FROM {known} k WHERE k.video_id = {video} AND k.t >= {moment}) b)"""


HOURLY_SERIES_SQL = f"""
WITH views AS MATERIALIZED ({_known_sql("view_count", _WELL_READ)}), likes AS MATERIALIZED ({_known_sql("like_count")}),
comments AS MATERIALIZED ({_known_sql("comment_count")}),
grid AS (SELECT video_id, unnest(range((ceil(min(t) / 3600) * 3600)::BIGINT, max(t) + 1, 3600)) AS s FROM views GROUP BY video_id),
x AS (SELECT video_id, s, {_at_sql("views", "grid.video_id", "grid.s")} AS views,
             {_at_sql("likes", "grid.video_id", "grid.s")} AS likes,
             {_at_sql("comments", "grid.video_id", "grid.s")} AS comments FROM grid)
SELECT video_id, to_timestamp(s) AS time, views, views - lag(views) OVER (PARTITION BY video_id ORDER BY s) AS views_gained,
       likes, comments FROM x
"""

FIRST_DAY_SQL = f"""
WITH views AS MATERIALIZED ({_known_sql("view_count", _WELL_READ)}),
d AS (SELECT video_id, max(publish_date) AS publish_date,
             max_by(channel_id, (extraction_time, fetch_id)) FILTER (WHERE channel_id IS NOT NULL AND extraction_time IS NOT NULL)
             AS channel_id
      FROM video_polls WHERE video_id IS NOT NULL GROUP BY video_id),
x AS (SELECT video_id, channel_id, publish_date,
             {_at_sql("views", "d.video_id", "(epoch(d.publish_date)::BIGINT + 86400)")} AS first_day_views FROM d),
u AS (SELECT * FROM x WHERE first_day_views IS NOT NULL AND channel_id IS NOT NULL),
m AS (SELECT u.*, (SELECT count(*) FROM u e WHERE e.channel_id = u.channel_id AND e.publish_date < u.publish_date) AS earlier_uploads,
             (SELECT median(e.first_day_views) FROM u e WHERE e.channel_id = u.channel_id AND e.publish_date < u.publish_date)
             AS typical_views FROM u)
SELECT *, first_day_views / nullif(typical_views, 0) AS ratio FROM m
"""

LISTING_ORDER_SQL = f"""
WITH p AS (SELECT video_id, max(publish_date) AS d FROM video_polls GROUP BY video_id),
l AS (SELECT response_id, video_id, min(pos) AS pos FROM ({LISTED_IDS_SQL.replace("pos < 15", "true")}) GROUP BY ALL),
x AS (SELECT l.*, p.d FROM l LEFT JOIN p USING (video_id))
SELECT response_id, run_id, request_key AS channel_id,
       (SELECT count(*) FROM x WHERE x.response_id = r.response_id) AS videos,
       (SELECT count(d) FROM x WHERE x.response_id = r.response_id) AS dated,
       NOT EXISTS (SELECT 1 FROM x a, x b WHERE a.response_id = r.response_id AND b.response_id = r.response_id
                   AND a.pos < b.pos AND b.d > a.d) AS newest_first,
       (SELECT count(*) FROM x b WHERE b.response_id = r.response_id AND b.pos >= 15
        AND b.d > (SELECT min(a.d) FROM x a WHERE a.response_id = r.response_id AND a.pos < 15)) AS newer_cut
FROM listing_responses r WHERE status = 200 AND {USABLE_BODY_SQL}
"""
