"""Applying the audit's remedies: filling gaps from other tables and lines, and conforming names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import exact_revenue, is_missing
from ledgerline.operators.cleaning import dedupe_first, drop_incomplete, keep_valid
from ledgerline.operators.ingest import with_month
from ledgerline.operators.lookups import median_prices, order_customers
from ledgerline.schema import CLEAN_COLUMNS, ORDER_COLUMNS

FILLED = ("customer_filled", "region_filled", "price_filled")
#: The mean of two prices in cents has half cents.
IMPUTED_DECIMAL = "decimal(18,3)"


def fill_gaps(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every raw line with its gaps filled where something is known, and which ones were (`FILLED`).

    In this order: the customer that the other lines of the order agree on; the home
    region of the customer, a filled one included; the median price of the product.
    Only lines with a gap meet the lookup tables.
    """
    no = F.lit(False)
    whole = raw.filter(~is_missing()).withColumns({c: no for c in FILLED})
    gaps = raw.filter(is_missing())
    gaps = gaps.join(order_customers(raw), "order_id", "left").withColumns(
        {"customer_filled": F.col("customer_id").isNull() & F.coalesce(F.col("_n") == 1, no), "customer_id": F.coalesce("customer_id", F.when(F.col("_n") == 1, F.col("_one")))}
    )
    homes = accounts.filter(F.col("home_region").isNotNull()).select(F.col("customer_id").alias("_account"), "home_region")
    # A line that needs no region, or has no customer, looks up a name of its own, so that such lines do not share one key.
    wanted = F.when(F.col("region").isNull(), F.col("customer_id"))
    gaps = gaps.withColumn("_wanted", F.coalesce(wanted, F.concat(F.lit("\0"), F.col("row_seq"))))
    gaps = gaps.join(homes, F.col("_wanted") == F.col("_account"), "left").withColumns(
        {"region_filled": F.col("region").isNull() & F.col("home_region").isNotNull(), "region": F.coalesce("region", "home_region")}
    )
    gaps = gaps.join(median_prices(raw), "product", "left").withColumns(
        {"price_filled": F.col("unit_price").isNull() & F.col("imputed_price").isNotNull(), "unit_price": F.coalesce("unit_price", "imputed_price")}
    )
    return whole.unionByName(gaps.select(*whole.columns))


def repaired_sales(filled: DataFrame) -> DataFrame:
    """The clean table of lines from `fill_gaps`, with the marks of what was filled.

    Filled values count like stored ones for validity and duplicates; revenue is
    computed from the unrounded price.
    """
    kept = dedupe_first(keep_valid(drop_incomplete(filled.select(*ORDER_COLUMNS, *FILLED))))
    revenue = exact_revenue(price_type=IMPUTED_DECIMAL).cast("double")
    return with_month(kept.withColumn("revenue", revenue)).select(*CLEAN_COLUMNS, *FILLED)


def _plain(name: str):
    return F.lower(F.trim(F.col(name)))


def conform(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace values of `column` by the one known name that they match but for case and outer spaces.

    `names` has the known names in its only column. A value that matches none or
    several stays. The distinct stored values meet the names first, so the rows
    are joined only with the few spellings that change.
    """
    known = names.toDF("_name").filter(F.col("_name").isNotNull()).distinct()
    only = known.groupBy(_plain("_name").alias("_plain")).agg(F.count("*").alias("_n"), F.min("_name").alias("_name")).filter("_n = 1")
    stored = rows.select(F.col(column).alias("_stored")).distinct().withColumn("_plain", _plain("_stored"))
    changed = stored.join(only, "_plain").filter(F.col("_stored") != F.col("_name")).select("_stored", "_name")
    out = rows.join(changed, F.col(column) == F.col("_stored"), "left")
    return out.withColumn(column, F.coalesce("_name", column)).select(*rows.columns)


def conform_names(raw: DataFrame, accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """Every raw line with customer, product and region spelled as in the directory and the catalogue."""
    rows = conform(raw.select(*ORDER_COLUMNS), "customer_id", accounts.select("customer_id"))
    rows = conform(rows, "product", prices.select("product"))
    return conform(rows, "region", accounts.select("home_region"))
