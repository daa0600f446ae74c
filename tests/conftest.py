"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison helper.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and ``odd``, a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from pressroom.session import local_session
from pressroom.sources.tables import TABLES, table_path


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pressroom-tests-")
    session = local_session(4, **{"spark.checkpoint.dir": scratch})
    yield session


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, table_folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(table_folder, name)
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.sql(sql).fetchall()
    finally:
        con.close()


def _without_floats(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a, b) -> bool:
    return all(
        (math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6) if isinstance(x, float) and isinstance(y, float) else x == y)
        for x, y in zip(a, b)
    )


def _match_floats(missing: collections.Counter, extra: collections.Counter):
    """Pair rows that differ only in floats by less than the 6th decimal (summation order)."""
    missing, extra = collections.Counter(missing), collections.Counter(extra)
    by_key = collections.defaultdict(list)
    for row in extra.elements():
        by_key[_without_floats(row)].append(row)
    for row in list(missing.elements()):
        candidates = by_key.get(_without_floats(row), [])
        for i, other in enumerate(candidates):
            if _close(row, other):
                candidates.pop(i)
                missing[row] -= 1
                extra[other] -= 1
                break
    return +missing, +extra


def assert_same_rows(df, sql: str, table_folder: str) -> None:
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(duckdb_rows(sql, table_folder))
    missing, extra = _match_floats(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]!r} unexpected {list(extra)[:2]!r}"
    )
