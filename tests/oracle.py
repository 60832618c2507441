"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("freq_readings", "national_frequency", "base_train", "base_test", "day_ahead_prices", "auction_results",
          "unit_generation", "tender_reports", "dc_awards", "bank_holidays")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, float) else (v is None, "num", round(v, 6))
                 for v in row)


def assert_same(spark_df, data_dir: str, sql: str, rel=1e-9, abs_tol=1e-9, sort_cols=None):
    """Rows of the Spark DataFrame equal the SQL's rows, as multisets, floats within tolerance."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(got.columns)
    assert set(cols) == set(want.columns), (cols, list(want.columns))
    sort_cols = sort_cols or cols
    g = sorted(rows(got, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    w = sorted(rows(want, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_tol), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{a}\n{b}"
