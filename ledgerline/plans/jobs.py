"""Jobs: each reads the order tables from a folder and returns one result DataFrame.

A job takes the SparkSession and the folder holding the tables
(`order_feed.parquet`, `customer_accounts.parquet`, `price_list.parquet`) and
composes the operators; nothing runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit, cleaning, cohorts, display, estimates, ingest, lookups, reorders, repairs, reports, restatements, synthetic
from ledgerline.sources.tables import read_customer_accounts, read_order_feed, read_price_list


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw order table, derived from the landed feed."""
    return ingest.typed_raw(read_order_feed(spark, folder))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order table."""
    return cleaning.clean_sales(raw_orders(spark, folder))


# --- Audit -----------------------------------------------------------------


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    return audit.quality_flags(raw_orders(spark, folder))


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audit.quality_scorecard(raw_orders(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.missing_profile(raw_orders(spark, folder))


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rule_violations(raw_orders(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_report(raw_orders(spark, folder))


def null_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return audit.null_cooccurrence(raw_orders(spark, folder))


def monthly_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audit.monthly_quality_scorecard(raw_orders(spark, folder))


def quality_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.quality_by_source_file(raw_orders(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_order_ids(raw_orders(spark, folder))


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_key_groups(raw_orders(spark, folder))


def exact_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audit.exact_redeliveries(read_order_feed(spark, folder))


# --- Cleaning ----------------------------------------------------------------


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    return raw_orders(spark, folder).select("row_seq", "revenue", "month")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.schema import ORDER_COLUMNS

    return cleaning.drop_incomplete(raw_orders(spark, folder).select(*ORDER_COLUMNS))


def keep_valid(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.schema import ORDER_COLUMNS

    return cleaning.keep_valid(raw_orders(spark, folder).select(*ORDER_COLUMNS))


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.schema import ORDER_COLUMNS

    return cleaning.dedupe_first(raw_orders(spark, folder).select(*ORDER_COLUMNS))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(spark, folder)


# --- Reports -----------------------------------------------------------------


def clean_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clean_summary(clean_orders(spark, folder))


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_kpis(clean_orders(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(clean_orders(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(clean_orders(spark, folder))


def region_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_performance(clean_orders(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_performance(clean_orders(spark, folder))


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_status(clean_orders(spark, folder))


def revenue_by_month_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_month_region(clean_orders(spark, folder))


def revenue_rollup_region_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rollup_region_product(clean_orders(spark, folder))


def top_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_region(clean_orders(spark, folder))


def top_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_per_month(clean_orders(spark, folder))


def customer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_revenue_ranking(clean_orders(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_growth(clean_orders(spark, folder))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_monthly_revenue(clean_orders(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(clean_orders(spark, folder))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_span(clean_orders(spark, folder))


def region_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_share_by_month(clean_orders(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_orders(spark, folder)
    return reports.revenue_reconciliation(raw, cleaning.clean_sales(raw))


# --- Lookups and remedies ------------------------------------------------------


def list_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.list_price_lookup(raw_orders(spark, folder), read_price_list(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.revenue_by_category(clean_orders(spark, folder), read_price_list(spark, folder))


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_orders(spark, folder)
    return lookups.unknown_products(raw, cleaning.clean_sales(raw), read_price_list(spark, folder))


def price_deviation_check(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.price_deviation_check(raw_orders(spark, folder), read_price_list(spark, folder))


def orphan_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.orphan_customer_ids(raw_orders(spark, folder), read_customer_accounts(spark, folder))


def region_backfill_from_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.region_backfill_from_accounts(
        raw_orders(spark, folder), read_customer_accounts(spark, folder)
    )


def customer_backfill_from_order(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.customer_backfill_from_order(raw_orders(spark, folder))


def impute_missing_price(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.impute_missing_price(raw_orders(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.late_arrivals(read_order_feed(spark, folder))


# --- Estimates -----------------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_customers(raw_orders(spark, folder))


def approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_monthly_distinct_customers(clean_orders(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(clean_orders(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_customers(raw_orders(spark, folder))


def sampled_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sampled_quality_scorecard(raw_orders(spark, folder))


def approx_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_duplicate_rows(raw_orders(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.monthly_revenue_forecast(clean_orders(spark, folder))


# --- Display -------------------------------------------------------------------


def top_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_group(clean_orders(spark, folder), "region")


def kpi_display(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_orders(spark, folder)
    return display.kpi_display(raw, cleaning.clean_sales(raw))


def quarantine_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines and their reasons, without writing them anywhere."""
    return audit.quarantine(raw_orders(spark, folder)).select("row_seq", "order_id", "source_file", "reason")


# --- Synthetic test input --------------------------------------------------------


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic orders priced from the catalogue, 500 of them."""
    return synthetic.generate_orders(spark, read_price_list(spark, folder))


def generate_dirty_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic orders with controlled defects, 500 of them."""
    return synthetic.generate_dirty_orders(spark, read_price_list(spark, folder))


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with customer, price or region nulled in a seeded share of rows."""
    return synthetic.inject_nulls(clean_orders(spark, folder)).select(
        "row_seq", "customer_id", "unit_price", "region"
    )


def inject_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with a seeded share of quantities and prices made invalid."""
    return synthetic.inject_invalid(clean_orders(spark, folder)).select("row_seq", "quantity", "unit_price")


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines plus exact copies of a seeded share of them."""
    return synthetic.inject_duplicates(clean_orders(spark, folder))


def customer_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.customer_segment_revenue(clean_orders(spark, folder), read_customer_accounts(spark, folder))


def region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.region_mismatch(clean_orders(spark, folder), read_customer_accounts(spark, folder))


def discount_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_profile(clean_orders(spark, folder))


# --- Development over time --------------------------------------------------------


def product_launch_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.product_launch_cohorts(clean_orders(spark, folder), read_price_list(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_retention_cohorts(clean_orders(spark, folder))


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.order_line_history(raw_orders(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.products_bought_together(clean_orders(spark, folder))


# --- Restatements, repairs and billing ------------------------------------------


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.revenue_restatements(raw_orders(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.revenue_change_drivers(clean_orders(spark, folder))


def double_billed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.double_billed_orders(clean_orders(spark, folder))


def conform_names(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.conform_names(raw_orders(spark, folder), read_customer_accounts(spark, folder), read_price_list(spark, folder))


def customer_reorder_score(spark: SparkSession, folder: str) -> DataFrame:
    return reorders.customer_reorder_score(clean_orders(spark, folder))
