"""Spark jobs compared with their DuckDB expected-result SQL over whole tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from reviewlake.plans import reports, seeds
from reviewlake.plans.sql import load

JOBS = {
    "late_loads": reports.late_loads,
    "duplicate_loads": reports.duplicate_loads,
    "flagged_seed_rows": seeds.flagged_seed_rows,
    "resumed_seed_slice": seeds.resumed_seed_slice,
    "duplicate_seed_clinics": seeds.duplicate_seed_clinics,
    "seed_fids": seeds.seed_fids,
    "serp_request_list": seeds.serp_request_list,
    "resolved_seed_columns": seeds.resolved_seed_columns,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, data_dir, name, sf):
    tables = os.path.join(data_dir, sf)
    cols, expected = _duck(tables, load(name))
    got = JOBS[name](spark, tables)
    assert got.columns == cols
    assert sorted(map(_norm, got.collect()), key=repr) == sorted(map(_norm, expected), key=repr)
