"""Negative quantities as returns, matched to the customer's earlier purchases.

Units are handed back in the order in which they were bought. So for a customer and
product, the k-th unit returned is the k-th unit sold, and matching comes down to two
running totals: units sold, and units taken back. A return can take back no more than
was sold before it, which a running minimum accounts for. No return is matched one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import exact_revenue, revenue
from ledgerline.operators.cleaning import dedupe_first, drop_incomplete
from ledgerline.schema import CLEAN_COLUMNS, ORDER_COLUMNS

_GROUP = ("customer_id", "product")


def returned_lines(raw: DataFrame) -> DataFrame:
    """The lines that cleaning would keep if it kept negative quantities in place of positive ones."""
    lines = drop_incomplete(raw.select(*ORDER_COLUMNS)).filter((F.col("quantity") < 0) & (F.col("unit_price") > 0))
    return dedupe_first(lines)


def match_returns(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Which sales each return takes its units from: `units` and `refund` per return and sale.

    Returns go by row_seq, and take units of the same customer and product from
    earlier sales, the first ones first, that no return took before. Units that find
    no sale stand in a row of their own, with a null `sale_row_seq` and no refund.

    Plan: lines of one customer and product are sorted together, so a group is one
    task's work, but it is read in order and spills, and is never held in memory.
    """
    price = exact_revenue(F.lit(1)).alias("refund_each")
    sales = clean.select(*_GROUP, "row_seq", F.col("quantity").cast("long").alias("sold"), F.lit(0).cast("long").alias("wanted"), price)
    returns = returned_lines(raw).select(*_GROUP, "row_seq", F.lit(0).cast("long").alias("sold"), (-F.col("quantity").cast("long")).alias("wanted"), price)
    so_far = Window.partitionBy(*_GROUP).orderBy("row_seq").rowsBetween(Window.unboundedPreceding, 0)
    lines = sales.unionByName(returns).withColumns({"_sold": F.sum("sold").over(so_far), "_wanted": F.sum("wanted").over(so_far)})
    short = F.min(F.when(F.col("wanted") > 0, F.col("_sold") - F.col("_wanted"))).over(so_far)
    lines = lines.withColumn("_taken", F.col("_wanted") + F.least(F.coalesce(short, F.lit(0)), F.lit(0)))
    before = F.lag("_taken", 1, 0).over(Window.partitionBy(*_GROUP).orderBy("row_seq"))
    lines = lines.withColumn("_own", F.col("_taken") - before)

    # The ends of sales and returns cut the sequence of units into stretches, each of one sale and one return.
    sale = F.when(F.col("sold") > 0, F.struct("row_seq", "refund_each"))
    taking = F.when((F.col("wanted") > 0) & (F.col("_own") > 0), F.col("row_seq"))
    ends = (
        lines.select(*_GROUP, F.when(F.col("sold") > 0, F.col("_sold")).otherwise(F.col("_taken")).alias("end"), sale.alias("sale"), taking.alias("return_row_seq"))
        .filter("sale is not null or return_row_seq is not null")
        .groupBy(*_GROUP, "end")
        .agg(F.max("sale").alias("sale"), F.max("return_row_seq").alias("return_row_seq"))
    )
    backwards = Window.partitionBy(*_GROUP).orderBy(F.desc("end"))
    until = backwards.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        *_GROUP,
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
        F.last("sale", ignorenulls=True).over(until).alias("sale"),
        F.last("return_row_seq", ignorenulls=True).over(until).alias("return_row_seq"),
    ).filter("return_row_seq is not null")
    matched = stretches.select(
        "return_row_seq", F.col("sale.row_seq").alias("sale_row_seq"), *_GROUP, "units",
        (F.col("units") * F.col("sale.refund_each")).cast("double").alias("refund"),
    )
    left = lines.filter(F.col("wanted") > F.col("_own")).select(
        F.col("row_seq").alias("return_row_seq"), F.lit(None).cast("long").alias("sale_row_seq"), *_GROUP,
        (F.col("wanted") - F.col("_own")).alias("units"), F.lit(None).cast("double").alias("refund"),
    )
    return matched.unionByName(left)


def net_of_returns(clean: DataFrame, matches: DataFrame) -> DataFrame:
    """The clean table with quantity and revenue less the matched returns; a sale returned whole keeps its row, at 0."""
    back = matches.filter("sale_row_seq is not null").groupBy(F.col("sale_row_seq").alias("row_seq")).agg(F.sum("units").alias("_back"))
    left = F.col("quantity") - F.coalesce(F.col("_back"), F.lit(0))
    net = clean.join(back, "row_seq", "left").withColumn("quantity", left.cast("int"))
    return net.withColumn("revenue", revenue()).select(*CLEAN_COLUMNS)
