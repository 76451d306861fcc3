"""How reported revenue changes: restated by later landings, and moved by units, prices and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import PRICE_DECIMAL, money, money_sum, ratio, to_double
from ledgerline.operators.cleaning import drop_incomplete, keep_valid
from ledgerline.schema import DUP_KEY


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """Clean revenue and lines of each month as they stood at the end of every landing month.

    The line that cleaning keeps for a duplicate key changes only when one with a
    smaller row_seq lands. Each such change takes the old line's revenue out of its
    month and puts the new line's in, from that landing month on. So one pass over
    the keys gives dated changes, and their running sums give every month-end,
    without cleaning the feed anew for each. Lines without a landing time never
    count as landed.
    """
    landed = F.trunc("ingested_at", "month")
    lines = keep_valid(drop_incomplete(raw)).filter(F.col("ingested_at").isNotNull())
    line = F.struct("row_seq", "month", money("revenue").alias("revenue"))
    firsts = lines.groupBy(*DUP_KEY, landed.alias("landed")).agg(F.min_by(line, "row_seq").alias("new"))
    earlier = Window.partitionBy(*DUP_KEY).orderBy("landed").rowsBetween(Window.unboundedPreceding, -1)
    kept = firsts.withColumn("old", F.min("new").over(earlier)).filter(
        F.col("old").isNull() | (F.col("new.row_seq") < F.col("old.row_seq"))
    )
    moves = F.array(
        F.struct(F.col("new.month").alias("month"), F.col("new.revenue").alias("revenue"), F.lit(1).alias("lines")),
        F.struct(F.col("old.month").alias("month"), (-F.col("old.revenue")).alias("revenue"), F.when(F.col("old").isNotNull(), -1).alias("lines")),
    )
    changes = (
        kept.select("landed", F.inline(moves))
        .filter(F.col("lines").isNotNull())
        .groupBy("landed", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )
    # From here on there is at most one row per pair of months, so each can stand for all month-ends it counts in.
    last = raw.select(F.max(landed)).scalar()
    standing = changes.withColumn("as_of", F.explode(F.sequence("landed", last, F.expr("interval 1 month"))))
    return (
        standing.groupBy(F.date_format("as_of", "yyyy-MM").alias("as_of_month"), "month")
        .agg(F.sum("revenue").alias("_revenue"), F.sum("lines").alias("lines"))
        .filter(F.col("lines") > 0)
        .select("as_of_month", "month", to_double("_revenue").alias("revenue"), "lines")
    )


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Each product's change in revenue against the calendar month before, split into volume, price and discount.

    The volume effect is the change in units at last month's revenue per unit, the
    price effect that in gross price at last month's share left after discounts,
    and the discount effect is the rest. A product sold in only one of the two
    months changes by volume alone. Months whose predecessor has no clean lines,
    and lines without an order date, are left out.
    """
    gross = F.col("quantity") * F.col("unit_price").cast(PRICE_DECIMAL)
    totals = clean.filter(F.col("month").isNotNull()).groupBy(F.trunc("order_date", "month").alias("start"), "product").agg(
        F.sum("quantity").alias("u"), F.sum(gross).alias("g"), money_sum("revenue").alias("r")
    )
    # From here on there is one row per month and product. Each also stands for "the month before" of the next month.
    sides = F.array(
        F.struct(F.col("start").alias("at"), F.struct("u", "g", "r").alias("now"), F.lit(None).alias("before")),
        F.struct(F.add_months("start", 1).alias("at"), F.lit(None).alias("now"), F.struct("u", "g", "r").alias("before")),
    )
    pairs = totals.select("product", F.inline(sides)).groupBy("at", "product").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    month = Window.partitionBy("at")
    both = pairs.withColumn("_both", (F.count("now").over(month) > 0) & (F.count("before").over(month) > 0)).filter("_both")
    u1, g1, r1 = (to_double(F.col(f"now.{c}")) for c in "ugr")
    u0, g0, r0 = (to_double(F.col(f"before.{c}")) for c in "ugr")
    change = to_double(F.coalesce(F.col("now.r"), F.lit(0)) - F.coalesce(F.col("before.r"), F.lit(0)))
    whole = F.col("now").isNotNull() & F.col("before").isNotNull()
    return both.select(
        F.date_format("at", "yyyy-MM").alias("month"),
        "product",
        change.alias("revenue_change"),
        F.when(whole, (u1 - u0) * r0 / u0).otherwise(change).alias("volume_effect"),
        F.when(whole, (g1 - u1 * g0 / u0) * ratio(r0, g0)).otherwise(0.0).alias("price_effect"),
        F.when(whole, r1 - g1 * ratio(r0, g0)).otherwise(0.0).alias("discount_effect"),
    )
