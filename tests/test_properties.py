"""Laws that hold on the real tables: idempotence, partition independence, totals that add up."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audit, cleaning, reports
from ledgerline.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(spark, folder):
    return jobs.raw_orders(spark, folder).cache()


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_sales(raw).cache()


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_is_idempotent(raw, clean):
    again = cleaning.clean_sales(clean.select(*raw.columns[:10], *[F.lit(None).alias(c) for c in ()]))
    assert _bag(again) == _bag(clean)


def test_cleaning_does_not_depend_on_partitioning(raw, clean):
    shuffled = cleaning.clean_sales(raw.repartition(13, "customer_id"))
    assert _bag(shuffled) == _bag(clean)


def test_report_totals_add_up(clean):
    total = reports.clean_summary(clean).first().total_revenue
    for df in (reports.revenue_by_month_region(clean), reports.revenue_by_status(clean)):
        assert abs(sum(r.revenue for r in df.collect()) - total) < 1e-6 * max(1.0, abs(total))


def test_duplicate_flag_laws(raw):
    flags = audit.quality_flags(raw).join(raw.select("row_seq", "order_id").distinct(), "row_seq")
    per_order = flags.groupBy("order_id").agg(F.count_if(~F.col("is_duplicate_order_id")).alias("firsts"))
    assert per_order.filter(F.col("firsts") != 1).count() == 0
    assert flags.filter(F.col("is_duplicate") & ~F.col("is_duplicate_order_id")).count() == 0
    card = audit.quality_scorecard(raw).first()
    assert flags.filter("is_duplicate").count() == card.duplicate_rows


def test_monthly_scorecard_adds_up_to_whole_feed(raw):
    card = audit.quality_scorecard(raw).first()
    sums = audit.monthly_quality_scorecard(raw).agg(
        *[F.sum(c).alias(c) for c in ("total_records", "missing_rows", "invalid_rows", "duplicate_rows")]
    ).first()
    assert tuple(sums) == (card.total_records, card.missing_rows, card.invalid_rows, card.duplicate_rows)


def test_source_file_counts_add_up(raw):
    card = audit.quality_scorecard(raw).first()
    sums = audit.quality_by_source_file(raw).agg(F.sum("duplicate_rows"), F.sum("total_records")).first()
    assert tuple(sums) == (card.duplicate_rows, card.total_records)


def test_quarantine_and_clean_partition_the_feed(raw, clean):
    quarantined = audit.quarantine(raw).select("row_seq")
    assert _bag(quarantined.unionByName(clean.select("row_seq"))) == _bag(raw.select("row_seq"))


def test_ranking_agrees_with_top_customers(clean):
    ranked = reports.customer_revenue_ranking(clean).orderBy("rank").collect()
    top = reports.top_customers(clean).collect()
    assert [r.customer_id for r in ranked[:10]] == [r.customer_id for r in top]
    assert ranked[-1].cumulative_share_pct == pytest.approx(100.0, abs=1e-9)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_duplicate_key_groups_add_up(raw):
    groups = audit.duplicate_key_groups(raw)
    surplus = groups.agg(F.sum(F.col("occurrences") - 1)).first()[0]
    report = {r.check_type: r.duplicate_count for r in audit.duplicate_report(raw).collect()}
    assert surplus == report["Exact Row Duplicates"]
    order_surplus = audit.duplicate_order_ids(raw).agg(F.sum(F.col("occurrences") - 1)).first()[0]
    assert order_surplus == report["Duplicate Order IDs"]
