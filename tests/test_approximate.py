"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from snapcount.functions import utc_date, utc_hour
from snapcount.plans import dashboard
from snapcount.plans.video_stats import enrich_videos, latest_per_video
from snapcount.sources.tables import video_polls


def _within(estimates: dict, exact: dict, typical: float = 0.05, worst: float = 0.15):
    assert estimates.keys() == exact.keys()
    errors = [abs(estimates[k] - v) / v if v else float(estimates[k] != 0) for k, v in exact.items()]
    assert max(errors) <= worst
    assert sum(e <= typical for e in errors) >= 0.95 * len(errors)


def test_distinct_videos_per_hour(spark, small_dir):
    est = {r.time: r.videos for r in dashboard.approx_distinct_videos_hourly(spark, small_dir).collect()}
    polls = video_polls(spark, small_dir).where(F.col("extraction_time").isNotNull())
    exact = {r.time: r.n for r in polls.groupBy(utc_hour("extraction_time").alias("time"))
             .agg(F.count_distinct("video_id").alias("n")).collect()}
    _within(est, exact)


def test_distinct_videos_per_channel_day(spark, small_dir):
    out = dashboard.approx_active_videos_daily(spark, small_dir).collect()
    polls = video_polls(spark, small_dir).where(
        F.col("channel_id").isNotNull() & F.col("video_id").isNotNull()
        & F.col("extraction_time").isNotNull())
    exact = {(r.channel_id, r.day): (r.n, r.p) for r in polls.groupBy(
        "channel_id", utc_date("extraction_time").alias("day"))
        .agg(F.count_distinct("video_id").alias("n"), F.count(F.lit(1)).alias("p")).collect()}
    _within({(r.channel_id, r.day): r.videos for r in out}, {k: v[0] for k, v in exact.items()})
    assert {(r.channel_id, r.day): r.polls for r in out} == {k: v[1] for k, v in exact.items()}


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_rate_percentiles_per_hour(spark, small_dir):
    out = {r.time: r for r in dashboard.approx_rate_percentiles_hourly(spark, small_dir).collect()}
    stats = enrich_videos(video_polls(spark, small_dir)).where(
        F.col("extraction_time").isNotNull() & F.col("like_rate").isNotNull())
    groups = {r.time: r.rates for r in stats.groupBy(utc_hour("extraction_time").alias("time"))
              .agg(F.collect_list("like_rate").alias("rates")).collect()}
    assert out.keys() == groups.keys()
    for t, rates in groups.items():
        assert out[t].rates == len(rates)
        assert _rank_ok(out[t].p50_like_rate, rates, 0.5)
        assert _rank_ok(out[t].p90_like_rate, rates, 0.9)


def test_engagement_quartiles_per_channel(spark, small_dir):
    out = {r.channel_id: r for r in
           dashboard.approx_engagement_quantiles_per_channel(spark, small_dir).collect()}
    latest = latest_per_video(enrich_videos(video_polls(spark, small_dir))).where(
        F.col("channel_id").isNotNull() & F.col("engagement_rate").isNotNull())
    groups = {r.channel_id: r.rates for r in latest.groupBy("channel_id")
              .agg(F.collect_list("engagement_rate").alias("rates")).collect()}
    assert out.keys() == groups.keys()
    for c, rates in groups.items():
        assert out[c].videos == len(rates)
        for q, col in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert _rank_ok(out[c][col], rates, q)
