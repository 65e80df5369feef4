"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from closingbell.session import local_session
from closingbell.sources.tables import TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return f"{DATA_DIR}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=4, shuffle_partitions=8, app_name="closingbell-tests")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    # Decimals compare and hash by value, so 17.00 and 17 already agree.
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, root: str, sql: str):
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
