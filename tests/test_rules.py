"""Hand-worked cases for the repair, change, rate and report rules.

The rows are made up for the tests; times are on 2024-01-01 UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from snapcount.operators.sequence import Segmenting
from snapcount.plans.dashboard import top_video_groups, trend
from snapcount.plans.video_stats import enrich_videos
from snapcount.schemas import VIDEO_POLLS
from snapcount.sources.tables import video_polls
from tests.sqlcheck import normalize


def ts(h, m=0):
    return datetime(2024, 1, 1, h, m, tzinfo=timezone.utc)


LANDED = ts(23)
GOLDEN = [
    # fetch_id, time, video, title, views, likes, comments
    (1, ts(10), "a", "Alpha", 100, 10, 2),
    (2, ts(10, 30), "a", None, None, 20, 2),
    (3, ts(11), "a", None, None, None, 4),
    (4, ts(12), "a", "Alpha", 400, 16, 4),
    (5, ts(10), "b", "Beta", 0, 0, 0),
    (6, ts(12), "b", "Beta", 250, 25, 5),
    (6, ts(12), "b", "Beta", 250, 25, 5),
    (8, ts(14), "b", "Beta II", 480, 24, 12),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(f, t, v, "c1", title, None, vc, lc, cc, LANDED) for f, t, v, title, vc, lc, cc in GOLDEN]
    return spark.createDataFrame(rows, VIDEO_POLLS)


def test_golden_enrichment(golden):
    out = enrich_videos(golden).orderBy("video_id", "extraction_time", "fetch_id").collect()
    got = [(r.title, r.view_count, r.like_count, r.comment_count,
            r.view_change, r.like_change, r.comment_change) for r in out]
    assert got == [
        ("Alpha", 100, 10, 2, 100, 10, 2),
        ("Alpha", 100, 20, 2, 0, 10, 0),
        ("unknown", 0, 20, 4, None, 0, 2),
        ("Alpha", 400, 16, 4, None, -4, 0),
        ("Beta", 0, 0, 0, 0, 0, 0),
        ("Beta", 250, 25, 5, 250, 25, 5),
        ("Beta", 250, 25, 5, 0, 0, 0),
        ("Beta II", 480, 24, 12, 230, -1, 7),
    ]
    rates = [(r.like_rate, r.comment_rate, r.engagement_rate) for r in out]
    assert rates[2] == (None, None, None) and rates[4] == (None, None, None)
    assert rates[0] == pytest.approx((0.1, 0.02, 0.12))
    assert rates[7] == pytest.approx((0.05, 0.025, 0.075))


def test_golden_top_videos_and_trend(golden):
    top = [tuple(r) for r in top_video_groups(enrich_videos(golden)).collect()]
    assert top == [("a", "Alpha", 4, 20, 4), ("b", "Beta II", 4, 24, 12),
                   ("b", "Beta", 2, 25, 5), ("a", "unknown", 0, 20, 4)]
    rows = trend(enrich_videos(golden)).collect()
    assert [r.time.hour for r in rows] == [10, 11, 12, 14]
    assert rows[0].avg_like_rate == pytest.approx(0.15)
    assert rows[1].avg_like_rate is None and rows[1].avg_comment_rate is None
    assert rows[2].avg_comment_rate == pytest.approx(0.05 / 3)


def test_forward_fill_carries_across_gaps(spark):
    rows = [(i, ts(10 + i), "v", None, None, None, c, 1, 1, LANDED)
            for i, c in enumerate([10, None, None, 40])]
    out = enrich_videos(spark.createDataFrame(rows, VIDEO_POLLS), fill="forward") \
        .orderBy("extraction_time").collect()
    assert [r.view_count for r in out] == [10, 10, 10, 40]
    assert [r.view_change for r in out] == [10, 0, 0, 30]
    prev = enrich_videos(spark.createDataFrame(rows, VIDEO_POLLS)).orderBy("extraction_time").collect()
    assert [r.view_count for r in prev] == [10, 10, 0, 40]
    assert [r.view_change for r in prev] == [10, 0, None, None]


def test_null_keys_and_times_form_groups(spark):
    rows = [(1, None, None, None, "x", None, 5, 1, 1, LANDED),
            (2, ts(10), None, None, None, None, None, 1, 1, LANDED),
            (3, None, "v", None, "t", None, 7, 1, 1, LANDED),
            (4, ts(9), "v", None, None, None, None, 1, 1, LANDED)]
    out = {r.fetch_id: r for r in enrich_videos(spark.createDataFrame(rows, VIDEO_POLLS)).collect()}
    assert out[2].title == "x" and out[2].view_count == 5 and out[2].view_change == 0
    assert out[4].title == "t" and out[4].view_count == 7
    assert out[3].video_id == "v" and out[3].extraction_time is None


def test_wide_counters_do_not_overflow(spark):
    big = 2 ** 40
    rows = [(1, ts(10), "v", None, "t", None, big, big, big, LANDED)]
    r = enrich_videos(spark.createDataFrame(rows, VIDEO_POLLS)).first()
    assert r.engagement_rate == pytest.approx(2.0)


@pytest.mark.parametrize("cfg", [Segmenting(), Segmenting(bucket_seconds=600)], ids=["weeks", "ten-minutes"])
@pytest.mark.parametrize("fill", ["previous", "forward"])
def test_segments_give_the_rows_of_one_window(spark, odd_dir, cfg, fill):
    polls = video_polls(spark, odd_dir)
    plain = normalize(enrich_videos(polls, fill=fill, cfg=Segmenting(bucket_seconds=10 ** 12)).toPandas())
    split = normalize(enrich_videos(polls, fill=fill, cfg=cfg).toPandas())
    assert plain.equals(split)


def test_result_does_not_depend_on_partitioning(spark, tiny_dir):
    polls = video_polls(spark, tiny_dir)
    a = normalize(enrich_videos(polls).toPandas())
    b = normalize(enrich_videos(polls.repartition(7, F.rand(3))).toPandas())
    assert a.equals(b)


def test_changes_sum_to_last_total_without_nulls(spark, tiny_dir):
    polls = video_polls(spark, tiny_dir).where(
        F.col("video_id").isNotNull() & F.col("extraction_time").isNotNull()
        & F.col("view_count").isNotNull())
    stats = enrich_videos(polls.select(*[c for c in polls.columns]))
    sums = stats.groupBy("video_id").agg(F.sum("view_change").alias("s"),
                                         F.max_by("view_count", F.struct("extraction_time",
                                                                         "fetch_id")).alias("last"))
    assert sums.where(F.col("s") != F.col("last")).count() == 0
