"""Compare a Spark DataFrame with a DuckDB query over the same table folder."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["video_polls", "channel_polls", "listing_responses", "detail_responses",
          "watched_channels", "request_attempts"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(x):
    if x is None or x is pd.NA or x is pd.NaT or (isinstance(x, (float, np.floating)) and np.isnan(x)):
        return "NULL"
    if isinstance(x, (float, np.floating)):
        r = round(float(x), 9)
        return str(int(r)) if r.is_integer() and abs(r) < 2 ** 62 else repr(r)
    if isinstance(x, np.integer):
        return str(int(x))
    if isinstance(x, (np.bool_, bool)):
        return str(bool(x))
    return str(x)


def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = s.astype("datetime64[us]").astype(str).replace("NaT", "NULL")
        else:
            pdf[c] = s.map(_value)
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


def assert_same(df, sql: str, tables_dir: str) -> None:
    got = normalize(df.toPandas())
    want = normalize(duck(sql, tables_dir))
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    diff = (got != want).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} rows differ:\n{got[diff].head()}\n{want[diff].head()}"
