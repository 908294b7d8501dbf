"""Rates and counter expressions.

Rates divide totals as doubles and give NULL, never an error, when the divisor
is zero or NULL, so they are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den as DOUBLE; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def like_rate(likes="like_count", views="view_count") -> Column:
    return safe_ratio(likes, views)


def comment_rate(comments="comment_count", views="view_count") -> Column:
    return safe_ratio(comments, views)


def engagement_rate(likes="like_count", comments="comment_count", views="view_count") -> Column:
    """(likes + comments) / views; the sum is formed before dividing."""
    return safe_ratio(F.try_add(_c(likes), _c(comments)), views)


def hundreds(column: str) -> Column:
    """Integer division of a BIGINT column by 100, truncating toward zero."""
    return F.expr(f"`{column}` div 100")


def parse_counter(c) -> Column:
    """A counter given as the text of an integer -> BIGINT; anything else -> NULL.

    Payload counters arrive as JSON strings ("12") or numbers (12, which a
    string-typed JSON field reads back as the text "12"); values such as "n/a"
    or "1.5" give NULL.
    """
    s = _c(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("bigint"))
