"""Repairing snapshot series: fill NULLs from earlier polls, derive changes, default.

A snapshot series is the rows of one entity (a video or a channel) ordered by
poll time.  Counters are cumulative totals, so a gap is repaired from an
earlier poll of the same entity, and changes are differences of consecutive
totals -- never clamped, since totals do fall (a removed like, a deleted video).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.operators.sequence import HAS_PREV, Segmenting, last_known, previous_rows

FILL_MODES = ("previous", "forward")


def fill_and_diff(df: DataFrame, key: str, order: Sequence[str], fill_cols: Sequence[str],
                  diff_cols: dict[str, str] | None = None, fill: str = "previous",
                  cfg: Segmenting | None = None) -> DataFrame:
    """Fill NULLs of ``fill_cols`` per key, then add change columns.

    fill="previous": a NULL takes the previous row's *raw* value, one step only
    (10, NULL, NULL, 40 -> 10, 10, NULL, 40).
    fill="forward": a NULL takes the last non-NULL value of any earlier row
    (10, NULL, NULL, 40 -> 10, 10, 10, 40).

    ``diff_cols`` maps a filled column to the name of its change column: the
    filled value minus the previous row's filled value; the first row of a key
    subtracts 0; NULL if either side is NULL.
    """
    if fill not in FILL_MODES:
        raise ValueError(f"fill must be one of {FILL_MODES}")
    diff_cols = dict(diff_cols or {})
    fill_cols = list(fill_cols)
    if fill == "previous":
        lags = {c: 1 for c in fill_cols}
        lags.update({c: 2 for c in diff_cols})
        return from_previous(previous_rows(df, key, order, lags, cfg), fill_cols, diff_cols)
    else:
        frame = last_known(df, key, order, fill_cols, cfg)
        filled = {c: F.col(f"{c}__last") for c in fill_cols}
        prev_filled = {c: F.col(f"{c}__before") for c in diff_cols}
        helpers = [f"{c}__{s}" for c in fill_cols for s in ("last", "before")]
    changes = {
        name: filled[c] - F.when(F.col(HAS_PREV), prev_filled[c]).otherwise(F.lit(0))
        for c, name in diff_cols.items()
    }
    return frame.withColumns({**changes, **filled}).drop(*helpers, HAS_PREV)


def from_previous(frame: DataFrame, fill_cols: Sequence[str],
                  diff_cols: dict[str, str]) -> DataFrame:
    """One-step fill and changes from given predecessor columns.

    ``frame`` holds ``{c}__lag1`` (every fill column) and ``{c}__lag2`` (every
    differenced column) with the raw values of the two preceding rows, and
    ``_seq_has_prev``; these helper columns are dropped.
    """
    filled = {c: F.coalesce(F.col(c), F.col(f"{c}__lag1")) for c in fill_cols}
    changes = {
        name: filled[c] - F.when(F.col(HAS_PREV), F.coalesce(F.col(f"{c}__lag1"),
                                                           F.col(f"{c}__lag2"))).otherwise(F.lit(0))
        for c, name in diff_cols.items()
    }
    helpers = [f"{c}__lag1" for c in fill_cols] + [f"{c}__lag2" for c in diff_cols]
    helpers += [f"{c}__lag1" for c in diff_cols if c not in fill_cols]
    return frame.withColumns({**changes, **filled}).drop(*set(helpers), HAS_PREV)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace remaining NULLs by per-column defaults (0 for counts, 'unknown' for text)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
