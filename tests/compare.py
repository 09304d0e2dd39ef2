"""Helpers that compare a Spark result with the same question answered in SQL by DuckDB."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["flights", "flights_test", "weather", "weather_responses", "holidays", "passengers",
          "fuel_comsumption"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2 ** 53:
            return int(value)
        return float(f"{value:.{digits}g}")
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def rows(df: pd.DataFrame, digits: int) -> list:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df):
    # Collect as Python rows: exact values, and arrays stay lists.
    records = [tuple(r) for r in df.collect()]
    return pd.DataFrame.from_records(records, columns=df.columns)


def assert_same(spark_df, sql: str, folder: str, digits: int = 9):
    """The Spark result and the SQL result hold the same rows (as multisets), doubles rounded."""
    expected = duck(folder).execute(sql).df()
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, digits), rows(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
