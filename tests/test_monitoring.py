"""Days of reports do not depend on the session's time zone."""

from __future__ import annotations

import pytest

from snapcount.plans import monitoring


@pytest.mark.parametrize("report", [monitoring.channel_growth_daily, monitoring.api_quota_daily])
def test_days_are_the_same_in_any_session_zone(spark, tiny_dir, report):
    def days():
        return sorted(map(str, (row[1 if report is monitoring.channel_growth_daily else 0]
                                for row in report(spark, tiny_dir).collect())))
    expected = days()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert days() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
