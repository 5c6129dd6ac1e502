"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tardy.plans import jobs
from tardy.plans.oracles import ORACLE_FILES, load_sql

JOBS = {"merge_partials": jobs.merge_partials,
        "decode_incidents_json": jobs.decode_incidents_json}


def _duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("incident_lines", "topic_records", "json_incidents", "partials"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _normal(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    cols, expected = _duckdb_rows(data_dir, load_sql(ORACLE_FILES[name]))
    got = JOBS[name](spark, data_dir).select(*cols).collect()
    key = lambda row: tuple((v is None, str(_normal(v))) for v in row)
    expected = sorted((tuple(_normal(v) for v in r) for r in expected), key=key)
    got = sorted((tuple(_normal(v) for v in r) for r in got), key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
