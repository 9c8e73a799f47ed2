"""Multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def assert_same(spark_df, duck_con, sql: str, limit_report: int = 5):
    s = spark_df.toPandas()
    d = duck_con.execute(sql).df()
    assert list(s.columns) == list(d.columns), (list(s.columns), list(d.columns))
    rs = sorted(rows_of(s), key=_key)
    rd = sorted(rows_of(d), key=_key)
    if rs != rd:
        only_s = [r for r in rs if r not in rd][:limit_report]
        only_d = [r for r in rd if r not in rs][:limit_report]
        raise AssertionError(f"{len(rs)} spark rows vs {len(rd)} sql rows\nspark only: {only_s}\nsql only: {only_d}")
    return len(rs)
