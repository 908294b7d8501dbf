"""Totals read between polls, and forecasts judged on later ones."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta
from statistics import median

import pytest

from snapcount.plans import growth
from snapcount.schemas import VIDEO_POLLS
from snapcount.sources.tables import video_polls

START = datetime(2026, 2, 1)


def polls(spark, rows):
    """Polls (minutes after START, video, views, likes), published at START."""
    return spark.createDataFrame([(i, START + timedelta(minutes=m), v, "c", "t", START, views, likes, None, START)
                                  for i, (m, v, views, likes) in enumerate(rows)], VIDEO_POLLS)


def test_hours_between_uneven_polls(spark):
    rows = polls(spark, [(30, "a", 0, 0), (90, "a", 60, None), (100, "a", 0, None), (210, "a", 120, 18), (210, "a", 110, 3),
                         (60, "on the hour", 5, 5), (61, "never", 5, 5), (300, None, 9, 9)])
    found = [(r.video_id, (r.time - START).seconds // 3600, r.views, r.views_gained, r.likes)
             for r in growth.hourly_series(rows).orderBy("video_id", "time").collect()]
    assert found == [("a", 1, 30.0, None, 3.0), ("a", 2, 75.0, 45.0, 9.0), ("a", 3, 105.0, 30.0, 15.0),
                     ("on the hour", 1, 5.0, None, 5.0)]


def test_hourly_series_sorts_each_history_once(spark):
    """Zeros are misread only after a greater count; the counters share one pass over the polls."""
    rows = polls(spark, [(0, "a", 0, 5), (60, "a", 0, None), (120, "a", 60, 0), (150, "a", 0, 0), (180, "a", 90, 30)])
    found = growth.hourly_series(rows)
    assert [(r.views, r.views_gained, r.likes) for r in found.orderBy("time").collect()] == [
        (0.0, None, 5.0), (0.0, 0.0, 2.5), (60.0, 60.0, 0.0), (90.0, 30.0, 30.0)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_views_at_an_age_need_no_sorted_history(spark):
    day = 24 * 60
    rows = polls(spark, [(day - 60, "between", 10, 0), (day + 60, "between", 30, 0), (day + 90, "between", 90, 0),
                         (5, "at", 3, 0), (day, "at", 7, 0), (day, "at", 8, 0), (day - 1, "too early", 5, 0), (day + 1, "too late", 5, 0)])
    found = growth.views_at_age(rows, {"day": growth.DAY})
    assert {r.video_id: r.day for r in found.collect()} == {"between": 20.0, "at": 8.0}
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_forecast_is_no_worse_than_one_ratio_for_all(spark, data_root, folder):
    table = video_polls(spark, os.path.join(data_root, folder))
    rows = [r for r in growth.week_forecast(table).collect() if r.day_one_views and r.actual_views]
    assert len(rows) >= 15 and all(r.predicted_views >= 0 for r in rows)
    newest = table.agg({"extraction_time": "max"}).first()[0]
    past = growth.views_at_age(table.where(table.extraction_time <= newest - timedelta(days=7)),
                               {"day": growth.DAY, "week": growth.WEEK})
    ratio = median(r.week / r.day for r in past.collect() if r.day and r.week)

    def error(predicted):
        return median(abs(math.log(predicted(r) / r.actual_views)) for r in rows)
    assert error(lambda r: r.predicted_views) <= error(lambda r: r.day_one_views * ratio)


def test_no_polls(spark):
    none = polls(spark, [])
    for report in (growth.hourly_series, growth.first_day_report, growth.week_forecast):
        assert report(none).collect() == []
