"""Random small feeds full of odd values give the same answers on Spark and in DuckDB.

The feeds are made up for the test: a few order ids, customers and products
(with case and blank variants), null and NaN prices, zero and negative
values, and identical redeliveries sharing a row_seq.
"""

import datetime as dt
import os
import shutil

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import compare, duckdb_connection
from ledgerline.operators import duckdb_sql
from ledgerline.plans import jobs
from ledgerline.schema import ORDER_FEED_SCHEMA

CHECKED = ("QUALITY_SCORECARD", "QUALITY_FLAGS", "CLEAN_SALES", "DUPLICATE_KEY_GROUPS", "QUARANTINE_PREVIEW",
           "MONTHLY_QUALITY_SCORECARD", "TOP_CUSTOMERS", "REGION_PERFORMANCE")

line = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(["2024-01-31", "2024-02-01", "2024-12-31", "1970-01-01"]),
    st.sampled_from(["C1", "C2", "c1", "C1 ", None]),
    st.sampled_from(["Lamp", "lamp", "Kettle"]),
    st.sampled_from(["North", "South", "North ", None]),
    st.sampled_from([-5, -1, 0, 1, 2]),
    st.sampled_from([None, float("nan"), -99.0, -1.0, 0.0, 10.0, 10.5, 2.25]),
    st.sampled_from([0.0, 0.1, 0.25, 5.0]),
    st.sampled_from(["COMPLETED", "PENDING"]),
    st.integers(min_value=0, max_value=3),
)


def _rows(drawn):
    rows = []
    for seq, (oid, day, cust, prod, reg, qty, price, disc, status, copies) in enumerate(drawn, start=1):
        ts = dt.datetime.fromisoformat(day) + dt.timedelta(hours=seq % 24)
        row = (seq * 7 % 101, oid, ts, cust, prod, reg, qty, price, disc, status, ts + dt.timedelta(hours=3), "f")
        rows.extend([row] * (1 + (copies == 3)))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=0, max_size=25, unique_by=lambda x: x))
def test_random_feed_matches_duckdb(spark, data_root, tmp_path_factory, drawn):
    folder = str(tmp_path_factory.mktemp("feed"))
    spark.createDataFrame(_rows(drawn), ORDER_FEED_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "order_feed.parquet")
    )
    for t in ("customer_accounts", "price_list"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    con = duckdb_connection(folder)
    for name in CHECKED:
        problems = compare(getattr(jobs, name.lower())(spark, folder), con, getattr(duckdb_sql, name))
        assert not problems, (name, problems)


def test_empty_feed_matches_duckdb_everywhere(spark, data_root, tmp_path):
    import test_against_duckdb

    folder = str(tmp_path)
    spark.createDataFrame([], ORDER_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "order_feed.parquet"))
    for t in ("customer_accounts", "price_list"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    con = duckdb_connection(folder)
    failures = {}
    for name, job in sorted(test_against_duckdb.QUERIES.items()):
        problems = compare(job(spark, folder), con, getattr(duckdb_sql, name.upper()))
        if problems:
            failures[name] = problems
    assert not failures, failures


def test_quantiles_on_an_empty_feed(spark, data_root, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], ORDER_FEED_SCHEMA).write.parquet(os.path.join(folder, "order_feed.parquet"))
    got = sorted(tuple(r) for r in jobs.approx_order_value_quantiles(spark, folder).collect())
    assert got == [(0.5, None), (0.9, None), (0.99, None)]
