"""Compare a Spark result with a DuckDB result as sets of rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if type(v).__name__ == "Decimal":
        return round(float(v), 9)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], dates: set[str] = frozenset()) -> list[tuple]:
    """Rows as normalized tuples, sorted; `dates` columns compare as YYYY-MM-DD."""
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for c, v in zip(columns, rec):
            v = _norm(v)
            if c in dates and isinstance(v, str):
                v = v[:10]
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    dates = {c for c, t in spark_df.dtypes if t == "date"}
    a = rows_of(got, columns, dates)
    b = rows_of(duck_df, columns, dates)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (c, x, y)
            else:
                assert u == v, (c, x, y)
