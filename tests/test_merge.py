"""Merging landings into video_stats."""

from __future__ import annotations

from datetime import datetime, timedelta

from snapcount.plans import merge
from snapcount.plans.merge import StatsMerge
from snapcount.schemas import VIDEO_POLLS

START = datetime(2026, 2, 1)


def polls(spark, rows):
    """Polls (fetch id, hours after START, video, views)."""
    return spark.createDataFrame([(i, None if h is None else START + timedelta(hours=h), v, "c", "t", START, views, 1, 1, START)
                                  for i, h, v, views in rows], VIDEO_POLLS)


def test_a_merge_writes_only_the_rows_it_alters(spark, tmp_path):
    merger = StatsMerge(spark, str(tmp_path))
    first = polls(spark, [(i, i, "a", 10 * i) for i in range(1, 20)] + [(100 + i, i, None, i) for i in range(1, 20)])
    assert merger.merge(first, 0) == 38
    late = polls(spark, [(50, 17.5, "a", 171), (51, 30, "b", 7), (52, None, "b", None), (19, 19, "a", 190)])
    assert merger.merge(late, 1) == 3
    assert merger.merge(late, 2) == 0
    changes = {r.fetch_id: r.view_change for r in merger.table().collect()}
    assert len(changes) == merger.table().count() == 41
    assert [changes[i] for i in (17, 50, 18, 19, 51, 52, 119)] == [10, 1, 9, 10, None, None, 1]
    assert spark.read.parquet(merger.parts.part(1)).count() == 5      # three new rows and two after the late one


def test_the_table_is_not_searched_again_while_polls_are_enriched(spark, tmp_path, monkeypatch):
    read, enrich = [], merge.enrich_videos
    monkeypatch.setattr(merge, "enrich_videos", lambda rows: read.append(rows.inputFiles()) or enrich(rows))
    merger = StatsMerge(spark, str(tmp_path))
    merger.merge(polls(spark, [(1, 1, "a", 10), (2, 3, "a", 30), (3, None, None, 5), (3, None, None, 5)]), 0)
    merger.merge(polls(spark, [(4, 2, "a", 25), (5, 1, None, 6)]), 1)
    assert {r.fetch_id: r.view_change for r in merger.table().collect()} == {1: 10, 2: 5, 3: 5, 4: 15, 5: 1}
    assert len(read) == 2 and not [f for f in read[1] if "/table/" in f]
