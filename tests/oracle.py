"""Compare a Spark result with a DuckDB statement over the same raw tables."""

import math
import os

import duckdb
import pandas as pd

SOURCES = ("churn_labels", "score_requests", "member_profiles", "payments", "listening_logs",
           "new_payments", "new_listening_logs")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.date()
    return value


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-6, abs_tol=1e-6):
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    left = sorted(rows_of(got, columns), key=_key)
    right = sorted(rows_of(expected, columns), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y, name in zip(a, b, columns):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (name, a, b)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (name, a, b)
            else:
                assert x == y, (name, a, b)
