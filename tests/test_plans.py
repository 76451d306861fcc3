"""Physical plans stay on the JVM and keep skew-prone steps pre-aggregated."""

import os
import re

import pytest

from fixtures import NAN, feed
from ledgerline.operators import audit, cleaning
from ledgerline.plans import jobs

EXACT_JOBS = [
    "quality_flags",
    "quality_scorecard",
    "duplicate_report",
    "monthly_quality_scorecard",
    "clean_sales",
    "top_customers",
    "top_customers_per_month",
    "customer_revenue_ranking",
    "region_backfill_from_accounts",
    "impute_missing_price",
    "revenue_by_category",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_dedupe_limits_each_group_before_the_shuffle(spark, data_root):
    raw = jobs.raw_orders(spark, os.path.join(data_root, "sf0.001"))
    plan = cleaning.dedupe_first(raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, data_root):
    clean = jobs.clean_orders(spark, os.path.join(data_root, "sf0.001"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(region)" in plan


def _read_only_jobs():
    import inspect

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


@pytest.mark.parametrize("name", _read_only_jobs())
def test_no_cross_joins(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_redeliveries_are_counted_in_more_tasks_as_the_feed_grows(spark, monkeypatch):
    # Made-up lines: 200 single ones, and copies of lines with and without a number or a price.
    single = [(k, f"O{k}", "2024-01-05", "C1", "Mouse", "West", 1, 10.0, 0.0, "Completed") for k in range(200)]
    copied = [(seq, "X", "2024-01-06", "C1", "Mouse", None, 1, price, 0.0, "Pending") for seq, price in ((None, NAN), (-1, None), (500, 1.0))]
    lines = feed(spark, [*single, *copied * 3, (500, "Y", *copied[0][2:])])
    monkeypatch.setattr(audit, "LINES_A_TASK", 50)
    found = audit.exact_redeliveries(lines)
    assert re.search(r"hashpartitioning\(_line#\d+L, 5\)", _plan(found))
    assert {(x.row_seq, x.copies) for x in found.collect()} == {(None, 3), (-1, 3), (500, 3)}
