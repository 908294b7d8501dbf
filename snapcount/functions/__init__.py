"""Column expressions shared by the operators; all are JVM-side built-ins."""

from snapcount.functions.metrics import (comment_rate, engagement_rate, hundreds,
                                         like_rate, parse_counter, safe_ratio)
from snapcount.functions.timegrain import utc_date, utc_hour, utc_truncate

__all__ = [
    "comment_rate", "engagement_rate", "hundreds", "like_rate", "parse_counter",
    "safe_ratio", "utc_date", "utc_hour", "utc_truncate",
]
