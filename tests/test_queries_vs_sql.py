"""Every query with a DuckDB statement of its result, compared row for row.

Runs on the small dirty copy of the tables (nulls, repeated rows and keys)
when it exists beside the scale folders, else on the sf0.01 tables.
"""

import os

import pytest

from compare import diff_rows, duck_rows, duckdb_over, spark_rows
from moatline.plans import jobs, markets, reports, warehouse
from moatline.plans.oracle import ORACLE_SQL
from moatline.streaming import responses as streams

# Approximate queries get the tolerance their definition allows.
TOLERANCE = {"approx_distinct_tickers_daily": 0.05}


def query_function(name):
    for module in (reports, jobs, markets, warehouse, streams):
        if hasattr(module, name):
            return getattr(module, name)
    if name == "company_snapshot":
        return jobs.company_snapshot
    raise KeyError(name)


@pytest.fixture(scope="module")
def sql_dir(data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    nested_odd = os.path.join(data_root, "odd")
    for candidate in (nested_odd, odd):
        if os.path.isdir(candidate):
            return candidate
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sql_dir):
    return duckdb_over(sql_dir)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, sql_dir, duck, name):
    df = query_function(name)(spark, sql_dir)
    cols = df.columns
    expected = duck_rows(duck, ORACLE_SQL[name], cols)
    got = spark_rows(df, cols)
    problems = diff_rows(got, expected, rel=TOLERANCE.get(name, 1e-9))
    assert not problems, "\n".join(problems)
