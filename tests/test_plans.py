"""Physical plans: shuffles, pushed filters and pruned partitions."""

from __future__ import annotations

from snapcount.plans import dashboard
from snapcount.plans.video_stats import enrich_videos
from snapcount.sources.tables import video_polls


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_shuffles_rows_once_and_uses_no_python(spark, tiny_dir):
    plan = plan_text(enrich_videos(video_polls(spark, tiny_dir)))
    # One shuffle of all rows; two more hold only the last rows of each segment.
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("WindowGroupLimit") == 2
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_planning_an_enrichment_runs_no_job(spark, tiny_dir):
    polls = video_polls(spark, tiny_dir)
    spark.sparkContext.setJobGroup("planning", "plan only")
    try:
        enrich_videos(polls, fill="previous"), enrich_videos(polls, fill="forward")
        assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_timeline_filter_reaches_the_scan(spark, tiny_dir):
    df = dashboard.video_timeline(spark, tiny_dir, video_id="abc")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(video_id), EqualTo(video_id,abc)]" in plan


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    df = dashboard.approx_distinct_videos_hourly(spark, tiny_dir)
    plan = plan_text(df)
    assert "ReadSchema: struct<extraction_time:timestamp,video_id:string>" in plan
