"""Compare Spark jobs with the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from martforge import jobs
from martforge.plans.reference_sql import reference_statements
from martforge.sources.tables import RAW_TABLES

STATEMENTS = reference_statements()
EXTRA_TABLES = ("pages", "customer")
# Columns stamped with the run time, which an independent engine cannot know.
RUN_TIME_COLUMNS = {"loaded_at"}


def normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return normal(v.item())
    return v


def as_rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records),
                  key=lambda t: tuple((v is not None, str(v)) for v in t))


@pytest.fixture(scope="module")
def duck(medium_dir):
    con = duckdb.connect()
    for name in (*RAW_TABLES, *EXTRA_TABLES):
        path = os.path.join(medium_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(n for n in STATEMENTS if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, duck, medium_dir, name):
    result = duck.execute(STATEMENTS[name])
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    got_df = getattr(jobs, name)(spark, medium_dir)
    keep = [c for c in expected_cols if c not in RUN_TIME_COLUMNS]
    idx = [expected_cols.index(c) for c in keep]
    assert [c for c in got_df.columns if c not in RUN_TIME_COLUMNS] == keep
    got = got_df.select(*keep).collect()
    assert as_rows(got) == as_rows([tuple(r[i] for i in idx) for r in expected])
