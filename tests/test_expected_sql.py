"""Every query that has expected-result SQL returns the same rows as DuckDB running it.

The landing tables are registered in DuckDB as views under their own names; rows
are compared as multisets after normalizing types.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from data_folders import data_dir
from schoolyard import queries, warehouse_queries
from schoolyard.plans.checks import EmptyTableError
from schoolyard.plans.warehouse import GateFailed
from schoolyard.expected_sql import expected_sql

TABLES = ("landing_files", "roster_rows", "attendance_rows", "assessment_docs")
SQL = expected_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return folder, con


def _spark_query(name):
    return getattr(warehouse_queries, name, None) or getattr(queries, name)


# Jobs that must raise when a Silver or Gold table would be empty.
RAISES_ON_EMPTY = {"check_non_empty", "rebuild_models", "warehouse_run"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, duck, name):
    folder, con = duck
    if name in RAISES_ON_EMPTY:
        empty = [r for r in con.sql(SQL["check_non_empty"]).fetchall() if r[1] == 0]
        if empty:
            with pytest.raises((EmptyTableError, GateFailed)):
                _spark_query(name)(spark, folder).collect()
            return
    df = _spark_query(name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = con.sql(SQL[name])
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert df.columns == list(rel.columns)
    assert len(got) == len(want)
    assert got == want
