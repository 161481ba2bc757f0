"""Checks shared by the tests: a table folder, DuckDB results and row comparison."""

from __future__ import annotations

import math
import os

TABLES = ["btc_tx", "btc_blocks", "kline_rows", "kline_pages", "price_ticks", "feed_frames",
          "stock_bars", "metric_log", "crypto_pairs", "stock_sectors"]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).df()
    con.close()
    return df


def _norm(v):
    import datetime as dt

    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf, cols):
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected_pdf, key=None, rel=1e-9, abs_tol=1e-9):
    """Compare a Spark result with expected rows as multisets, columns by name."""
    cols = list(expected_pdf.columns)
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"missing columns {missing}"
    got = rows_of(spark_df.select(*cols).toPandas(), cols)
    exp = rows_of(expected_pdf, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        idx = [cols.index(k) for k in key]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        exp.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            assert close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r} in {g} vs {e}"
