"""Known answers on hand-built rows, and degenerate inputs."""

import datetime as dt

import pytest

from fixtures import EDGE_ROWS, NAN, raw
from ledgerline.operators import audit, cleaning, display, reports


@pytest.fixture(scope="module")
def edge_raw(spark):
    return raw(spark, EDGE_ROWS).cache()


@pytest.fixture(scope="module")
def edge_clean(edge_raw):
    return cleaning.clean_sales(edge_raw).cache()


def test_scorecard_counts_overlaps_twice(edge_raw):
    card = audit.quality_scorecard(edge_raw).first().asDict()
    assert card == {
        "total_records": 13,
        "missing_rows": 5,
        "invalid_rows": 3,
        "duplicate_rows": 3,
        "clean_records": 2,
        "quality_score": 15.4,
        "status": "FAIL",
    }


def test_missing_profile(edge_raw):
    got = {r.column_name: (r.missing_count, r.status) for r in audit.missing_profile(edge_raw).collect()}
    assert got == {"customer_id": (2, "FAIL"), "unit_price": (2, "FAIL"), "region": (1, "FAIL")}


def test_rule_violations_count_zero_quantity_twice(edge_raw):
    got = {r.rule: r.violation_count for r in audit.rule_violations(edge_raw).collect()}
    assert got == {"Negative Quantity": 3, "Zero Quantity": 1, "Negative Unit Price": 1}


def test_duplicate_report(edge_raw):
    got = {r.check_type: (r.duplicate_count, r.status) for r in audit.duplicate_report(edge_raw).collect()}
    assert got == {"Exact Row Duplicates": (3, "WARN"), "Duplicate Order IDs": (4, "WARN")}


def test_clean_rows_keep_later_copy_when_first_filtered(edge_clean):
    assert sorted(r.row_seq for r in edge_clean.collect()) == [1, 3, 7, 13]


def test_clean_summary(edge_clean):
    s = reports.clean_summary(edge_clean).first()
    assert (s.clean_rows, s.total_revenue, s.avg_order_value, s.unique_customers) == (4, 412.5, 103.125, 4)
    assert (s.first_date, s.last_date) == (dt.date(2024, 1, 5), dt.date(2024, 12, 31))


def test_monthly_revenue_rounds_half_to_even_and_leaves_gaps(edge_clean):
    got = [tuple(r) for r in reports.monthly_revenue(edge_clean).collect()]
    assert got == [("2024-01", 360.0), ("2024-03", 50.0), ("2024-12", 2.0)]


def test_region_performance_ties_by_region(edge_clean):
    got = [(r.region, r.revenue, r.orders) for r in reports.region_performance(edge_clean).collect()]
    assert got == [("East", 180.0, 1), ("North", 180.0, 1), ("West", 50.0, 1), ("Central", 2.0, 1)]
    assert reports.sales_kpis(edge_clean).first().top_region == "East"


def test_product_performance(edge_clean):
    got = [(r.product, r.revenue, r.units) for r in reports.product_performance(edge_clean).collect()]
    assert got == [("Laptop", 180.0, 2), ("Phone", 180.0, 1), ("Tablet", 50.0, 1), ("Mouse", 2.0, 1)]


def test_top_customers_share_of_all_revenue(edge_clean):
    got = [tuple(r) for r in reports.top_customers(edge_clean).collect()]
    assert got == [(1, "C1", 180.0, 43.6), (2, "C2", 180.0, 43.6), (3, "C3", 50.0, 12.1), (4, "C5", 2.0, 0.6)]


def test_quality_flags_laws(edge_raw):
    flags = {r.row_seq: r for r in audit.quality_flags(edge_raw).collect()}
    assert sorted(s for s, r in flags.items() if r.is_duplicate) == [2, 5, 7]
    assert sorted(s for s, r in flags.items() if r.is_duplicate_order_id) == [2, 3, 5, 7]
    assert all(r.is_duplicate_order_id for r in flags.values() if r.is_duplicate)


def test_identical_copies_have_exactly_one_first(spark):
    rows = [EDGE_ROWS[0], EDGE_ROWS[0], EDGE_ROWS[0], EDGE_ROWS[2]]
    flags = audit.quality_flags(raw(spark, rows)).collect()
    firsts = [r for r in flags if r.row_seq == 1 and not r.is_duplicate]
    assert len(firsts) == 1
    assert sum(1 for r in flags if not r.is_duplicate_order_id) == 1
    quarantined = audit.quarantine(raw(spark, rows)).collect()
    assert sorted((r.row_seq, r.reason) for r in quarantined) == [(1, "duplicate"), (1, "duplicate")]


def test_kpi_display_strings(edge_raw, edge_clean):
    got = dict(tuple(r) for r in display.kpi_display(edge_raw, edge_clean).collect())
    assert got["Total Revenue"] == "$412"
    assert got["Avg Order Value"] == "$103"
    assert got["Quality Score"] == "15.4%"
    assert got["Date Range"] == "2024-01-05 → 2024-12-31"
    assert got["Total Orders"] == "4"
    assert got["Clean Records"] == "2"


def test_empty_input(spark):
    empty = raw(spark, [])
    card = audit.quality_scorecard(empty).first()
    assert (card.total_records, card.missing_rows, card.clean_records, card.quality_score, card.status) == (
        0,
        0,
        0,
        None,
        "FAIL",
    )
    clean = cleaning.clean_sales(empty)
    s = reports.clean_summary(clean).first()
    assert (s.clean_rows, s.total_revenue, s.avg_order_value, s.first_date) == (0, 0.0, None, None)
    k = reports.sales_kpis(clean).first()
    assert (k.total_revenue, k.total_orders, k.avg_order_value, k.top_region) == (0.0, 0, None, None)
    assert [tuple(r) for r in reports.revenue_rollup_region_product(clean).collect()] == [(None, None, 0.0, 0, 0)]
    assert reports.monthly_revenue(clean).count() == 0
    assert [r.missing_pct for r in audit.missing_profile(empty).collect()] == [None, None, None]


def test_no_clean_rows_gives_negative_clean_records(spark):
    rows = [EDGE_ROWS[3], EDGE_ROWS[4], EDGE_ROWS[9]]
    card = audit.quality_scorecard(raw(spark, rows)).first()
    assert card.clean_records == -2
    assert cleaning.clean_sales(raw(spark, rows)).count() == 0


def test_nan_price_is_missing(spark):
    rows = [(1, "A", "2024-01-05", "C1", "Laptop", "North", 2, NAN, 0.1, "Completed")]
    r = raw(spark, rows)
    assert r.first().unit_price is None
    assert r.first().revenue is None
    card = audit.quality_scorecard(r).first()
    assert (card.missing_rows, card.invalid_rows) == (1, 0)
    assert cleaning.clean_sales(r).count() == 0


def test_eleven_tied_customers_give_ten_smallest_ids(spark):
    rows = [
        (i, f"O{i}", "2024-05-01", f"C{i:02d}", "Mouse", "North", 1, 10.0, 0.0, "Completed") for i in range(11, 0, -1)
    ]
    got = [(r.rank, r.customer_id) for r in reports.top_customers(cleaning.clean_sales(raw(spark, rows))).collect()]
    assert got == [(i, f"C{i:02d}") for i in range(1, 11)]


def test_time_of_day_never_moves_the_month(spark):
    rows = [(1, "A", "2024-01-31", "C1", "Laptop", "North", 1, 10.0, 0.0, "Completed")]
    r = raw(spark, rows, hour=23).first()
    assert (r.order_date, r.month) == (dt.date(2024, 1, 31), "2024-01")


def test_null_order_date_gets_its_own_month(spark):
    from ledgerline.operators.ingest import typed_raw
    from ledgerline.schema import ORDER_FEED_SCHEMA

    # Made-up lines: two copies of one line without an order date, one dated line.
    undated = (1, "A", None, "C1", "Lamp", "North", 1, 10.0, 0.0, "Completed", dt.datetime(2024, 1, 2), "f")
    dated = (2, "B", dt.datetime(2024, 1, 1), "C2", "Lamp", "North", 1, 10.0, 0.0, "Completed", dt.datetime(2024, 1, 2), "f")
    r = typed_raw(spark.createDataFrame([undated, undated, dated], ORDER_FEED_SCHEMA))
    got = {row.month: (row.total_records, row.duplicate_rows) for row in audit.monthly_quality_scorecard(r).collect()}
    assert got == {None: (2, 1), "2024-01": (1, 0)}


def test_undated_clean_lines_keep_their_null_month(spark):
    from ledgerline.operators.ingest import typed_raw
    from ledgerline.schema import ORDER_FEED_SCHEMA

    # Made-up lines: one clean line without an order date, one dated line.
    undated = (1, "A", None, "C1", "Lamp", "North", 1, 10.0, 0.0, "Completed", dt.datetime(2024, 1, 2), "f")
    dated = (2, "B", dt.datetime(2024, 1, 1), "C2", "Lamp", "North", 1, 30.0, 0.0, "Completed", dt.datetime(2024, 1, 2), "f")
    raw = typed_raw(spark.createDataFrame([undated, dated], ORDER_FEED_SCHEMA))
    clean = cleaning.clean_sales(raw)
    per_month = {r.month: r.month_share_pct for r in reports.top_customers_per_month(clean).collect()}
    assert per_month == {None: 100.0, "2024-01": 100.0}
    shares = {r.month: r.share_pct for r in reports.region_share_by_month(clean).collect()}
    assert shares == {None: 100.0, "2024-01": 100.0}
    recon = {r.month: (r.raw_rows, r.clean_rows) for r in reports.revenue_reconciliation(raw, clean).collect()}
    assert recon == {None: (1, 1), "2024-01": (1, 1)}
