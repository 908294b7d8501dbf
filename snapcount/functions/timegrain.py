"""UTC time grains that do not depend on the session time zone.

Poll times are instants; reports bucket them by UTC hour or day.  Working on
epoch seconds keeps the result the same whatever ``spark.sql.session.timeZone``
is, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_truncate(ts, grain: str) -> Column:
    """Truncate a timestamp to a UTC minute, hour or day; NULL stays NULL."""
    step = _GRAIN_SECONDS[grain]
    secs = F.unix_seconds(_c(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(step)))


def utc_hour(ts) -> Column:
    return utc_truncate(ts, "hour")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp as DATE."""
    secs = F.unix_seconds(_c(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
