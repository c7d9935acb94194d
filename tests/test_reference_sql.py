"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from reqsift.plans import queries
from reqsift.plans.sql import reference_sql

TABLES = ("http_requests", "request_scores", "live_requests")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


# sf0.01, and the copy with nulls, repeated rows and repeated keys when it is there.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def duck(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(os.path.normpath(data_dir)), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, duck, name):
    con, folder = duck
    expected = con.execute(reference_sql()[name]).fetchall()
    got = getattr(queries, name)(spark, folder).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
