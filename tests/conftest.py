"""Shared fixtures: a local Spark session and the comparison with result SQL."""

from __future__ import annotations

import datetime
import decimal
import importlib
import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

session_module = importlib.import_module("pacsloom.session")


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys, when present."""
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no folder of odd tables beside the scale folders")
    return str(folder)


@pytest.fixture(scope="session")
def spark():
    session = session_module.build_session("local[4]", app_name="pacsloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    yield session
    session.stop()


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


@pytest.fixture(scope="session")
def compare_with_sql():
    def check(df, folder: str, sql: str):
        names, expected = duckdb_rows(folder, sql)
        assert df.columns == names, (df.columns, names)
        got = rows_of(df.collect())
        want = rows_of(expected)
        assert len(got) == len(want), (len(got), len(want))
        for g, w in zip(got, want):
            assert g == w, (g, w)

    return check
