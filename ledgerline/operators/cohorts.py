"""How products, customers and order lines develop over time, and what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import money_sum, to_double
from ledgerline.schema import DUP_KEY


def month_number(month: Column) -> Column:
    """Months since year 0 of a `yyyy-MM` string, so that differences count calendar months."""
    return F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 6, 2).cast("long")


def product_launch_cohorts(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Clean revenue per product by calendar months since its launch, negative before it.

    Lines are added up per product and month before the catalogue is joined.
    """
    monthly = clean.groupBy("product", "month").agg(money_sum("revenue").alias("_revenue"))
    since = month_number(F.col("month")) - month_number(F.date_format("launched_on", "yyyy-MM"))
    return monthly.join(prices.select("product", "launched_on"), "product").select(
        "product", "launched_on", since.alias("months_since_launch"), to_double("_revenue").alias("revenue")
    )


def customer_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first clean order: how many buy again in later months, and for how much."""
    monthly = clean.groupBy("customer_id", "month").agg(money_sum("revenue").alias("_revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("_revenue").alias("_revenue")
    )
    # At most one row per pair of months from here on.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    return cells.withColumn("cohort_customers", size).select(
        "cohort_month",
        since.alias("months_since_first"),
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        to_double("_revenue").alias("revenue"),
    )


def order_line_history(raw: DataFrame) -> DataFrame:
    """Every version of each order line, as later records change its date, region, discount or status."""
    line = Window.partitionBy(*DUP_KEY).orderBy("row_seq")
    same = F.lit(True)
    for column in ("order_date", "region", "discount", "status"):
        same = same & F.col(column).eqNullSafe(F.lag(column).over(line))
    rows = raw.dropDuplicates(["row_seq"]).withColumn("_new", (F.row_number().over(line) == 1) | ~same)
    versions = rows.filter("_new").withColumn("valid_to", F.lead("ingested_at").over(line))
    return versions.select(
        "row_seq", "order_id", "order_date", "customer_id", "product", "region", "quantity", "unit_price", "discount", "status",
        F.row_number().over(line).cast("long").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
        F.lead("row_seq").over(line).isNull().alias("is_current"),
    )


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance.

    An order's products are gathered once; the pairs it gives are bounded by the
    catalogue, whatever the number of its lines.
    """
    orders = clean.groupBy("order_id", "customer_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
    single = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    later = orders.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = later.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    a = single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    total = orders.select(F.count("*")).scalar().cast("double")
    lift = total * F.col("orders_together") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def double_billed_orders(clean: DataFrame, within_days: int = 7) -> DataFrame:
    """Orders that repeat an earlier one of the same customer under another number, at most `within_days` later.

    An order is what one customer bought under one number; orders are alike if they
    hold the same units of the same products. Each is compared with the like order
    before it, by date and then by its first line. Lines are added up per product
    first, so a basket has at most one entry for each product.
    """
    lines = clean.groupBy("order_id", "customer_id", "product").agg(
        F.sum("quantity").alias("units"), money_sum("revenue").alias("_revenue"), F.min("order_date").alias("_date"), F.min("row_seq").alias("_first")
    )
    orders = lines.groupBy("order_id", "customer_id").agg(
        F.sort_array(F.collect_list(F.struct("product", "units"))).alias("_basket"),
        F.sum("_revenue").alias("_revenue"),
        F.min("_date").alias("order_date"),
        F.min("_first").alias("_first"),
    )
    alike = Window.partitionBy("customer_id", "_basket").orderBy("order_date", "_first")
    before = orders.withColumns({f"earlier_{c}": F.lag(c).over(alike) for c in ("order_id", "order_date")})
    return before.filter(F.date_diff("order_date", "earlier_order_date") <= within_days).select(
        "order_id", "customer_id", "order_date", "earlier_order_id", "earlier_order_date", to_double("_revenue").alias("revenue")
    )
