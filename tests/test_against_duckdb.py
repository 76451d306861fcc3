"""Every exact query agrees with an independent DuckDB statement of its result.

Types must match, and rows must match exactly as a bag, floating-point
values included: money is summed as exact decimals on both sides.
"""

import os

import pytest

from compare import compare, duckdb_connection
from ledgerline.operators import duckdb_sql
from ledgerline.plans import jobs, outputs

# Result name -> job that computes it.
QUERIES = {
    name.lower(): getattr(jobs, name.lower(), None) or getattr(outputs, name.lower())
    for name in dir(duckdb_sql)
    if name.isupper() and not name.startswith("_") and not name.endswith("_CTE")
}

DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duckdb_connection(os.path.join(data_root, d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb(spark, data_root, connections, name, dataset):
    folder = os.path.join(data_root, dataset)
    result = QUERIES[name](spark, folder)
    problems = compare(result, connections[dataset], getattr(duckdb_sql, name.upper()))
    assert not problems, problems
