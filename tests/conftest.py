"""Shared fixtures: one local Spark session, DuckDB views over the same tables,
and a result comparison that ignores row order and decimal/double type
differences."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tierwise.session import build_session

PROJECT_TABLES = ["claim_items", "encounters", "enrollment", "member_scores", "score_runs", "study_encounters", "gems"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="tierwise-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sf_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=_key)


def close(a, b, tol=1e-7):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_rows, sql_rows, tol=1e-7):
    assert len(spark_rows) == len(sql_rows), f"row count {len(spark_rows)} != {len(sql_rows)}"
    for i, (x, y) in enumerate(zip(spark_rows, sql_rows)):
        assert len(x) == len(y)
        for a, b in zip(x, y):
            assert close(a, b, tol), f"row {i}: {x} != {y}"


def check_against_sql(df, sql, folder, tol=1e-7):
    """Compare a Spark result with a DuckDB query over the same folder."""
    columns = df.columns
    assert_same_rows(rows_of_spark(df, columns), rows_of_sql(duck(folder), sql, columns), tol)
