"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from wardscreen.session import build_session, ship_package

TABLES = ["patients", "chartevents", "prescriptions", "transfers", "bedside_vitals", "videos", "frames",
          "detections", "object_classes", "utterances", "model_responses", "upload_archives"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": folder})
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return sf_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, columns=None):
    columns = columns or spark_df.columns
    expected_rel = con.sql(sql)
    exp_cols = expected_rel.columns
    assert [c for c in columns if c not in exp_cols] == [], (columns, exp_cols)
    expected = [tuple(r[exp_cols.index(c)] for c in columns) for r in expected_rel.fetchall()]
    got = rows_of_spark(spark_df, columns)
    a = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    extra = list((a - b).elements())
    missing = list((b - a).elements())
    # Values that straddle a rounding boundary: pair the leftovers with a relative tolerance.
    for row in list(extra):
        match = next((m for m in missing if _close(row, m)), None)
        if match is not None:
            missing.remove(match)
            extra.remove(row)
    assert not extra and not missing, \
        f"rows differ: {len(got)} vs {len(expected)}; missing {missing[:5]}; extra {extra[:5]}"


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y
