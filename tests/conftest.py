"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from medmatch.session import build_session
from medmatch.sources.tables import TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    tmp = tempfile.mkdtemp(prefix="medmatch-tests-")
    session = build_session("local[4]", "medmatch-tests", 8,
                            {"spark.checkpoint.dir": tmp,
                             "spark.sql.warehouse.dir": os.path.join(tmp, "warehouse"),
                             "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tmp)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return scale_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def assert_same(df, con, sql):
    cols = df.columns
    a = rows_of_spark(df)
    b = rows_of_duck(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
