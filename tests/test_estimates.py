"""Estimates stay within their stated error against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, estimates
from ledgerline.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, data_root, request):
    return jobs.raw_orders(spark, os.path.join(data_root, request.param)).cache()


def test_distinct_customers(raw):
    exact = raw.select(F.count_distinct("customer_id")).first()[0]
    est = estimates.approx_distinct_customers(raw).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_monthly_distinct_customers(raw):
    clean = cleaning.clean_sales(raw)
    exact = {r.month: r.n for r in clean.groupBy("month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in estimates.approx_monthly_distinct_customers(clean).collect():
        e = exact[r.month]
        assert abs(r.estimated_customers - e) <= max(0.03 * e, 2 if e < 100 else 0)


def test_duplicate_rows_estimate(raw):
    exact = raw.select(*["order_id", "customer_id", "product", "quantity", "unit_price"]).distinct().count()
    r = estimates.approx_duplicate_rows(raw).first()
    assert r.total_records == raw.count()
    assert abs(r.estimated_distinct_keys - exact) <= 0.01 * exact


def test_top_customers_exact_shares(raw):
    lines = raw.filter(F.col("customer_id").isNotNull())
    n = lines.count()
    exact = {r.customer_id: 100.0 * r.c / n for r in lines.groupBy("customer_id").agg(F.count("*").alias("c")).collect()}
    got = {r.customer_id: r.estimated_share_pct for r in estimates.approx_top_customers(raw).collect()}
    assert {c for c, s in exact.items() if s >= 1.0} <= set(got)
    assert all(exact[c] >= 0.9 for c in got)
    assert "C0000000001" in got
    for c, s in got.items():
        assert abs(s - exact[c]) <= 0.1 * exact[c]


def test_sampled_scorecard(raw):
    f = 0.05
    n = raw.count()
    r = estimates.sampled_quality_scorecard(raw, fraction=f, seed=7).first()
    assert abs(r.est_total_records - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1
    p = raw.filter("customer_id IS NULL OR unit_price IS NULL OR region IS NULL").count() / n
    assert abs(r.missing_pct - 100 * p) <= 400 * math.sqrt(p * (1 - p) / (f * n)) + 0.1
    again = estimates.sampled_quality_scorecard(raw.repartition(5), fraction=f, seed=7).first()
    assert again.sample_rows == r.sample_rows


def test_quantiles(raw):
    clean = cleaning.clean_sales(raw)
    values = sorted(r.revenue for r in clean.select("revenue").collect())
    n = len(values)
    for r in estimates.approx_order_value_quantiles(clean).collect():
        exact = values[max(0, math.ceil(r.quantile * n) - 1)]
        below = sum(1 for v in values if v < r.revenue)
        assert abs(r.revenue - exact) <= 0.05 * abs(exact) or abs(below - r.quantile * n) <= 0.01 * n


def test_forecast_matches_least_squares(raw):
    import numpy as np

    clean = cleaning.clean_sales(raw)
    monthly = {r.month: float(r.revenue) for r in clean.groupBy("month").agg(F.sum("revenue").alias("revenue")).collect()}

    def t(m):
        return (int(m[:4]) - 2024) * 12 + int(m[5:7]) - 1

    latest = max(t(m) for m in monthly)
    pts = [(t(m), y) for m, y in monthly.items() if latest - 24 < t(m) <= latest]
    b, a = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
    got = estimates.monthly_revenue_forecast(clean).orderBy("month").collect()
    assert len(got) == 3
    for k, r in enumerate(got, start=1):
        assert r.forecast_revenue == pytest.approx(a + b * (latest + k), rel=1e-6)
