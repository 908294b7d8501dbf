"""Streams over several landings: state carries across micro-batches and restarts."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapcount.functions import utc_hour
from snapcount.schemas import VIDEO_POLLS, VIDEO_STATS_COLUMNS
from snapcount.sources.tables import video_polls
from snapcount.streaming import jobs as streams
from snapcount.streaming.incremental import VIDEOS, BatchFolders, IncrementalLoad, next_state, state_schema
from snapcount.streaming.watermarks import close_runs, open_run_rows
from tests.sqlcheck import assert_same


def land_in_parts(spark, tables_dir, folder, parts):
    """Write the landed table into ``folder`` as ``parts`` appends cut by landed hour."""
    polls = video_polls(spark, tables_dir)
    hours = [r["h"] for r in polls.select(utc_hour("landed_at").alias("h")).distinct()
             .orderBy("h").collect()]
    cuts = [hours[len(hours) * i // parts] for i in range(1, parts)] + [None]
    lo = None
    for hi in cuts:
        h = utc_hour("landed_at")
        part = polls.where((h >= F.lit(lo)) if lo is not None else F.lit(True))
        part = part.where(h < F.lit(hi)) if hi is not None else part
        part.write.mode("append").parquet(folder)
        yield
        lo = hi


@pytest.mark.parametrize("job,sql", [
    (streams.incremental_load, streams.INCREMENTAL_LOAD_SQL),
    (streams.stream_trend, streams.STREAM_TREND_SQL),
    (streams.stream_dedupe, streams.STREAM_DEDUPE_SQL),
    (streams.stream_poll_runs, streams.STREAM_POLL_RUNS_SQL),
    (streams.stream_top_videos, streams.STREAM_TOP_VIDEOS_SQL),
    (streams.stream_latest_upsert, streams.STREAM_LATEST_UPSERT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_three_landings_with_restarts(spark, tmp_path, tiny_dir, job, sql):
    landing, out = str(tmp_path / "landing"), str(tmp_path / f"out-{uuid.uuid4().hex[:6]}")
    result = None
    for _ in land_in_parts(spark, tiny_dir, landing, 3):
        result = job(spark, landing, out_dir=out, pattern="*.parquet")
    assert_same(result, sql, tiny_dir)


def counted(spark, polls):
    """The polls, and an accumulator of how many of their rows were read."""
    read = spark.sparkContext.accumulator(0)

    def note(channel_id):
        read.add(1)
        return channel_id

    return polls.withColumn("channel_id", F.udf(note, "string")("channel_id")), read


def test_poll_runs_read_a_micro_batch_once(spark, tmp_path, odd_dir, monkeypatch):
    polls, read = counted(spark, video_polls(spark, odd_dir))
    monkeypatch.setattr(streams, "run_until_caught_up", lambda stream, handle, *_: handle(polls, 0))
    assert_same(streams.stream_poll_runs(spark, odd_dir, str(tmp_path)), streams.STREAM_POLL_RUNS_SQL, odd_dir)
    assert read.value == video_polls(spark, odd_dir).count()


def test_only_rows_after_the_last_closed_run_stay_open(spark):
    start = datetime(2026, 2, 1)
    rows = spark.createDataFrame([(i, c, v, start + timedelta(minutes=m)) for i, c, v, m in [
        (1, "a", "x", 0), (1, "a", "x", 0), (2, "a", None, 20), (3, "a", "x", 60), (4, "a", "y", 81), (5, "b", "z", 79)]],
        "fetch_id long, channel_id string, video_id string, extraction_time timestamp")
    closed = close_runs(rows, start + timedelta(minutes=80), 1200)
    assert [(r.channel_id, r.span_seconds, r.polls, r.videos) for r in closed.collect()] == [("a", 1200, 3, 1)]
    assert sorted(r.fetch_id for r in open_run_rows(rows, closed).collect()) == [3, 4, 5]
    assert close_runs(rows, None, 1200).isEmpty()


def test_replayed_batch_is_not_loaded_twice(spark, tmp_path, tiny_dir):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    video_polls(spark, tiny_dir).write.parquet(landing)
    load = IncrementalLoad(spark, out)
    load.run(landing)
    first = load.stored_rows().count()
    IncrementalLoad(spark, out).run(landing)
    assert IncrementalLoad(spark, out).stored_rows().count() == first


def test_stored_batches_are_compressed_well(spark, tmp_path):
    folders = BatchFolders(str(tmp_path / "rows"))
    folders.write(spark.range(3), 0)
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(folders.part(0)).inputFiles())


def test_restart_with_an_hour_in_two_files(spark, tmp_path, odd_dir):
    """The landing is cut inside a landed hour, and rows without an id land out of order."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    polls = video_polls(spark, odd_dir)
    middle = polls.select(F.percentile_approx(F.unix_seconds("landed_at"), 0.5)).first()[0] // 3600 * 3600 + 1700
    first = F.unix_seconds("landed_at") < middle
    polls.where(first).write.parquet(landing)
    IncrementalLoad(spark, out).run(landing, close=False)
    polls.where(~first).write.mode("append").parquet(landing)
    load = IncrementalLoad(spark, out)
    load.run(landing)
    assert_same(load.stored_rows().select(*VIDEO_STATS_COLUMNS), streams.INCREMENTAL_LOAD_SQL, odd_dir)
    assert load.late_rows().count() + load.stored_rows().count() == polls.count()


def test_the_state_is_found_in_one_pass(spark):
    def at(hour):
        return None if hour is None else datetime(2026, 2, 1, hour)

    def poll(fetch_id, video, hour):
        return fetch_id, at(hour), video, "c", "t", None, 1, 1, 1, at(23)

    rows = spark.createDataFrame([(*poll(i, v, h), late) for i, v, h, late in [
        (4, "a", 5, False), (5, "a", 2, True), (6, "a", None, True), (7, "b", None, False), (7, "b", None, False), (8, "c", 1, True)]],
        VIDEO_POLLS.simpleString()[7:-1] + ",is_late:boolean")
    state = spark.createDataFrame([(*poll(i, v, h), at(seen)) for i, v, h, seen in [
        (1, "a", 3, 4), (2, "a", 4, 4), (3, "c", 9, 9)]], state_schema(VIDEOS))
    found = next_state(rows, state, VIDEOS)
    assert sorted((r.video_id, r.fetch_id, r._seen_max) for r in found.collect()) == [
        ("a", 2, at(5)), ("a", 4, at(5)), ("b", 7, None), ("b", 7, None), ("c", 3, at(9))]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_an_hour_in_two_files_is_judged_as_one(spark, tmp_path):
    """An older poll in the hour's second file isn't late, and changes the newer one of the first file."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(fetch_id, polled, views, landed):
        row = (fetch_id, datetime(2026, 2, 1, 10, polled), "v", "c", "t", None, views, 1, 1, datetime(2026, 2, 1, landed, fetch_id))
        spark.createDataFrame([row], VIDEO_POLLS).write.mode("append").parquet(landing)
        load = IncrementalLoad(spark, out)
        load.run(landing, close=False)
        return load

    land(1, 30, 100, 11)
    land(2, 20, 70, 11)
    load = land(3, 25, 80, 12)
    assert {(r.fetch_id, r.view_change) for r in load.stored_rows().collect()} == {(2, 70), (1, 30)}
    load.close()
    load.close()
    assert [r.fetch_id for r in load.late_rows().collect()] == [3]
