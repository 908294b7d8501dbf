"""Event-time watermarks per landing hour, and the operators that use them.

For the rows of one landing hour, the watermark is the greatest poll time
among rows of all earlier landing hours, minus a delay; the first hour has
none.  Rows with a NULL poll time or a poll time behind their hour's
watermark are dropped, and state older than the watermark can be forgotten.

A micro-batch may hold several landing hours; the watermark is still taken
per hour from a one-row-per-hour summary, so results are the same however the
hours are grouped into micro-batches.  The greatest poll time seen by earlier
micro-batches is carried as a one-row state table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcount.functions import utc_hour
from snapcount.operators.dedupe import keep_first_by
from snapcount.plans.quality import assign_runs

_HOUR = "_landing_hour"


def landing_hours(rows: DataFrame) -> DataFrame:
    """Each landing hour with the greatest poll time among its rows."""
    return rows.groupBy(utc_hour("landed_at").alias(_HOUR)).agg(F.max("extraction_time").alias("extraction_time"))


def keep_behind_watermark(rows: DataFrame, seen_max, delay: timedelta, hours: DataFrame | None = None) -> DataFrame:
    """Rows at or after their landing hour's watermark; adds ``_landing_hour``.

    ``seen_max`` is the greatest poll time of earlier micro-batches (a Python
    datetime or None).  ``hours`` are the :func:`landing_hours` of the rows, if
    they are stored already.  They have one row per landing hour in the
    micro-batch, so their un-partitioned window stays small.
    """
    b = rows.withColumn(_HOUR, utc_hour("landed_at"))
    hours = landing_hours(rows) if hours is None else hours
    earlier = Window.orderBy(_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("extraction_time").over(earlier)
    if seen_max is not None:
        prior = F.greatest(prior, F.lit(seen_max).cast("timestamp"))
    secs = int(delay.total_seconds())
    wm = hours.select(_HOUR, F.timestamp_seconds(F.unix_seconds(prior) - F.lit(secs)).alias("_wm"))
    kept = b.join(F.broadcast(wm), _HOUR, "left")
    t = F.col("extraction_time")
    return kept.where(t.isNotNull() & (F.col("_wm").isNull() | (t >= F.col("_wm")))).drop("_wm")


def next_watermark(seen_max, delay: timedelta):
    return None if seen_max is None else seen_max - delay


def batch_max_time(rows: DataFrame, seen_max):
    """Greatest poll time after this micro-batch (one aggregate row collected)."""
    m = rows.agg(F.max("extraction_time").alias("m")).first()["m"]
    if m is None:
        return seen_max
    return m if seen_max is None else max(m, seen_max)


def first_arrivals(kept: DataFrame, seen_keys: DataFrame, keys=("video_id", "extraction_time")):
    """Rows whose key was not seen before, one per key from its earliest landing hour."""
    first = keep_first_by(kept.withColumn("_order", F.struct(_HOUR, "fetch_id")),
                          list(keys), "_order").drop("_order")
    cond = None
    for k in keys:
        c = first[k].eqNullSafe(seen_keys[k])
        cond = c if cond is None else cond & c
    return first.join(seen_keys, cond, "left_anti").drop(_HOUR)


def trend_sums(kept: DataFrame) -> DataFrame:
    """Partial sums of per-poll rates per UTC hour, mergeable across micro-batches."""
    return (kept.groupBy(utc_hour("extraction_time").alias("time"))
            .agg(F.sum("like_rate").alias("like_sum"), F.count("like_rate").alias("like_n"),
                 F.sum("comment_rate").alias("comment_sum"),
                 F.count("comment_rate").alias("comment_n")))


def merge_trend(state: DataFrame, part: DataFrame) -> DataFrame:
    return (state.unionByName(part).groupBy("time")
            .agg(*[F.sum(c).alias(c) for c in ("like_sum", "like_n", "comment_sum", "comment_n")]))


def trend_rows(sums: DataFrame) -> DataFrame:
    return sums.select("time", F.try_divide("like_sum", "like_n").alias("avg_like_rate"),
                       F.try_divide("comment_sum", "comment_n").alias("avg_comment_rate"))


def close_runs(rows: DataFrame, watermark, gap_seconds: int) -> DataFrame:
    """Spans of the closed runs among ``rows`` (open-run rows from state plus new rows):
    a run is closed once the watermark is more than ``gap_seconds`` past its end, as no
    later row can then extend it."""
    runs = spans(assign_runs(rows, "channel_id", gap_seconds))
    if watermark is None:
        return runs.where(F.lit(False))
    return runs.where(F.unix_seconds("run_end") + F.lit(gap_seconds)
                      < F.unix_seconds(F.lit(watermark).cast("timestamp")))


def open_run_rows(rows: DataFrame, closed: DataFrame) -> DataFrame:
    """The rows of runs still open, given the spans of the closed ones.  A channel's runs
    close in the order of time, so these are all rows after its last closed run."""
    ends = closed.groupBy("channel_id").agg(F.max("run_end").alias("_closed_to"))
    return (rows.join(ends, "channel_id", "left")
            .where(F.col("_closed_to").isNull() | (F.col("extraction_time") > F.col("_closed_to")))
            .select(*rows.columns))


def spans(run_rows: DataFrame) -> DataFrame:
    return (run_rows.groupBy("channel_id", "run_start")
            .agg(F.max("extraction_time").alias("run_end"), F.count(F.lit(1)).alias("polls"),
                 F.count_distinct("video_id").alias("videos"))
            .select("channel_id", "run_start", "run_end",
                    (F.unix_seconds("run_end") - F.unix_seconds("run_start")).alias("span_seconds"),
                    "polls", "videos"))
