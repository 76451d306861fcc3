"""Lookups against the dimension tables and the audit's proposed remedies.

The product catalogue has a fixed, small size, but it is still counted before
it is broadcast: a dimension is broadcast only when its row count is under a
limit, and otherwise joined by shuffle with adaptive skew handling. The
customer directory grows with the business, so it is joined by key after the
order side has been reduced to one row per customer wherever the result
allows that.

String keys match exactly as stored: case, blanks and Unicode form matter,
so a customer id with a trailing blank is a different id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import PRICE_DECIMAL, money_sum, price_missing, to_double

# Dimensions at or below this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`dim` marked for broadcast when it has at most `max_rows` rows, else unchanged.

    The count is an action on the dimension alone, which is cheap for the small
    tables this is meant for and keeps a table that grew past the limit from
    being shipped to every executor.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def list_price_lookup(raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Each stored line with its catalogue list price and category (null when unknown)."""
    dim = bounded_broadcast(prices.select("product", "list_price", "category"))
    return raw.select("row_seq", "product").join(dim, "product", "left").select(
        "row_seq", "product", "list_price", "category"
    )


def revenue_by_category(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Clean revenue, units, products and lines per catalogue category (null for unknown products).

    Lines are first reduced to one row per product, so the catalogue join sees
    one row per product string, not one per line.
    """
    per_product = clean.groupBy("product").agg(
        money_sum("revenue").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )
    dim = bounded_broadcast(prices.select("product", "category"))
    return (
        per_product.join(dim, "product", "left")
        .groupBy("category")
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum("_units").alias("_units"),
            F.count(F.lit(1)).alias("products"),
            F.sum("_lines").alias("_lines"),
        )
        .select(
            "category",
            to_double("_revenue").alias("revenue"),
            F.col("_units").cast("bigint").alias("units"),
            F.col("products").cast("bigint").alias("products"),
            F.col("_lines").cast("bigint").alias("lines"),
        )
    )


def unknown_products(raw: DataFrame, clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Product strings on stored lines that the catalogue lacks, with stored and clean line counts."""
    dim = bounded_broadcast(prices.select("product"))
    stored = raw.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))
    kept = clean.groupBy("product").agg(F.count(F.lit(1)).alias("_clean"))
    return (
        stored.join(dim, "product", "left_anti")
        .join(kept, "product", "left")
        .select(
            "product",
            F.col("rows").cast("bigint").alias("rows"),
            F.coalesce(F.col("_clean"), F.lit(0)).cast("bigint").alias("clean_rows"),
        )
    )


def price_deviation_check(raw: DataFrame, prices: DataFrame, tolerance: str = "0.10") -> DataFrame:
    """Stored lines priced more than `tolerance` away from list price, compared in exact cents.

    Null, NaN, zero and negative prices are left to the audit.
    """
    dim = bounded_broadcast(prices.select("product", "list_price"))
    price = F.col("unit_price").cast(PRICE_DECIMAL)
    listed = F.col("list_price").cast(PRICE_DECIMAL)
    low = listed * (F.lit(1) - F.lit(tolerance).cast("decimal(5,2)"))
    high = listed * (F.lit(1) + F.lit(tolerance).cast("decimal(5,2)"))
    return (
        raw.select("row_seq", "product", "unit_price")
        .filter(~price_missing() & (F.col("unit_price") > 0))
        .join(dim, "product")
        .filter((price < low) | (price > high))
        .select(
            "row_seq",
            "product",
            "unit_price",
            "list_price",
            (F.col("unit_price") / F.col("list_price")).alias("ratio"),
        )
    )


def orphan_customer_ids(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer ids on stored lines that the directory does not know, with rows and first row_seq.

    Lines are reduced to one row per customer id before the anti-join, so a
    customer holding a large share of lines costs one row in the join.
    """
    per_customer = (
        raw.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_seq").alias("first_row_seq"))
    )
    return per_customer.join(accounts.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", F.col("rows").cast("bigint").alias("rows"), "first_row_seq"
    )


def region_backfill_from_accounts(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each stored line without a region, the customer's home region from the directory.

    The directory is cut down to the customers that actually have such lines
    (one row per customer) before it meets the lines again; the final join is
    many-to-one, and a customer with a large share of lines is split by
    adaptive skew handling.
    """
    gaps = raw.filter(F.col("region").isNull()).select("row_seq", "customer_id")
    wanted = gaps.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    homes = wanted.join(accounts.select("customer_id", "home_region"), "customer_id")
    known = gaps.filter(F.col("customer_id").isNotNull()).join(homes, "customer_id", "left")
    # Lines without a customer have no home to look up and would all share one key in the join.
    nameless = gaps.filter(F.col("customer_id").isNull()).withColumn("home_region", F.lit(None).cast("string"))
    return known.unionByName(nameless).select("row_seq", "customer_id", F.col("home_region").alias("backfilled_region"))


def order_customers(raw: DataFrame) -> DataFrame:
    """Per order with a line that lacks a customer: how many customers its lines name (`_n`), and the least (`_one`)."""
    orders = raw.filter(F.col("customer_id").isNull()).select("order_id").distinct()
    return (
        raw.select("order_id", "customer_id")
        .filter(F.col("customer_id").isNotNull())
        .join(orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count_distinct("customer_id").alias("_n"), F.min("customer_id").alias("_one"))
    )


def customer_backfill_from_order(raw: DataFrame) -> DataFrame:
    """For each stored line without a customer, the one customer the rest of its order names.

    Only orders that have such a line are examined: the candidate customers are
    counted per order id over those orders' lines, then attached to the gaps.
    """
    gaps = raw.filter(F.col("customer_id").isNull()).select("row_seq", "order_id")
    return gaps.join(order_customers(raw), "order_id", "left").select(
        "row_seq",
        "order_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_n") == 1, F.col("_one")).alias("backfilled_customer_id"),
    )


def median_prices(raw: DataFrame) -> DataFrame:
    """The median valid price of each product.

    The exact median keeps one count per distinct price, merged on the map
    side, so memory grows with distinct prices per product, not with lines.
    With an even count it is the mean of the two middle values.
    """
    valid = raw.filter(F.col("unit_price") > 0).filter(~price_missing())
    return valid.groupBy("product").agg(F.median("unit_price").cast("double").alias("imputed_price"))


def impute_missing_price(raw: DataFrame) -> DataFrame:
    """For each stored line without a price, the median valid price of its product."""
    gaps = raw.filter(price_missing()).select("row_seq", "product")
    # The medians are a handful of rows; adaptive execution sees their size and broadcasts them.
    return gaps.join(median_prices(raw), "product", "left").select("row_seq", "product", "imputed_price")


def late_arrivals(feed: DataFrame, late_after_hours: int = 72) -> DataFrame:
    """Per order month: lines, lines that landed more than `late_after_hours` after the order, and the worst delay.

    Both timestamps are wall-clock values compared as stored (no time zone).
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("ingested_at"))
    limit_us = late_after_hours * 3600 * 1_000_000
    agg = feed.groupBy(F.date_format(F.col("order_date"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(limit_us)).alias("late_rows"),
        F.max(delay_us).alias("_max_delay_us"),
    )
    from ledgerline.functions.columns import pct_1dp

    return agg.select(
        "month",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        pct_1dp("late_rows", "rows").alias("late_pct"),
        F.floor(F.col("_max_delay_us") / F.lit(3600 * 1_000_000)).cast("bigint").alias("max_delay_hours"),
    )


def customer_segment_revenue(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean revenue, lines and customers per customer segment (null for unknown customers or segments).

    Lines are reduced to one row per customer before the directory join.
    """
    per_customer = clean.groupBy("customer_id").agg(
        money_sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines")
    )
    return (
        per_customer.join(accounts.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum("_lines").alias("_lines"),
            F.count(F.lit(1)).alias("customers"),
        )
        .select(
            "segment",
            to_double("_revenue").alias("revenue"),
            F.col("_lines").cast("bigint").alias("lines"),
            F.col("customers").cast("bigint").alias("customers"),
        )
    )


def region_mismatch(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean lines sold outside the customer's home region, per customer and region.

    Only customers with a known home region count; regions compare exactly as
    stored, so a spelling variant is a mismatch too.
    """
    per_pair = clean.groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias("_lines"), money_sum("revenue").alias("_revenue")
    )
    homes = accounts.filter(F.col("home_region").isNotNull()).select("customer_id", "home_region")
    return (
        per_pair.join(homes, "customer_id")
        .filter(F.col("region") != F.col("home_region"))
        .select(
            "customer_id",
            "home_region",
            "region",
            F.col("_lines").cast("bigint").alias("lines"),
            to_double("_revenue").alias("revenue"),
        )
    )
