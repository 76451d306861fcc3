"""Revenue reports over the clean order table.

Every report groups first, so the shuffle carries one partial aggregate per
group and task, never raw lines; a customer holding a large share of lines is
combined on the map side like any other. Sums are exact decimals (see
functions.columns) and money is rounded half-to-even only in the final
projection. Shares divide by the grand total, taken as a scalar subquery
over the already-grouped table: Spark reuses the grouping's shuffle for it,
so the clean table is not recomputed, and the total is inlined as a constant
instead of joined to every group.

"Orders" counts clean lines, not distinct order ids, and no status is
excluded: cancelled and pending lines count as revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import money_sum, pct_1dp, ratio, round_money, to_double
from ledgerline.functions.frames import join_null_safe


def grouped_total(per_group: DataFrame) -> Column:
    """The sum of `_revenue` over a grouped table, as a scalar subquery (exact decimal)."""
    return per_group.select(F.sum("_revenue")).scalar()


def revenue_by(clean: DataFrame, *dims: str | Column, **measures: Column) -> DataFrame:
    """Exact revenue (`_revenue`, decimal) and line count (`_lines`) per group, plus extra measures."""
    return clean.groupBy(*dims).agg(
        money_sum("revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
        *[m.alias(name) for name, m in measures.items()],
    )


def clean_summary(clean: DataFrame) -> DataFrame:
    """Clean row count, total and mean revenue, distinct customers and date range."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        money_sum("revenue").alias("_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return agg.select(
        "clean_rows",
        to_double(F.coalesce(F.col("_revenue"), F.lit(0))).alias("total_revenue"),
        ratio("_revenue", "clean_rows").alias("avg_order_value"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        "first_date",
        "last_date",
    )


def _top_group_by_revenue(per_group: DataFrame, key: str) -> Column:
    """Arg-max of revenue over groups; ties go to the smallest key (binary order)."""
    return F.min_by(F.col(key), F.struct((-F.col("_revenue")).alias("r"), F.col(key).alias("k")))


def sales_kpis(clean: DataFrame) -> DataFrame:
    """Total revenue, line count, average line value and top region, in one row."""
    per_region = revenue_by(clean, "region")
    agg = per_region.agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_lines").alias("_lines"),
        _top_group_by_revenue(per_region, "region").alias("top_region"),
    )
    return agg.select(
        to_double(F.coalesce(F.col("_revenue"), F.lit(0))).alias("total_revenue"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("total_orders"),
        ratio("_revenue", "_lines").alias("avg_order_value"),
        "top_region",
    )


def clean_totals(clean: DataFrame) -> DataFrame:
    """The columns of `clean_summary` and `sales_kpis` in one row, from one pass over the clean table.

    Each line is added up once under its region and once under its customer, so
    the sums, the top region and the number of customers come from one shuffle.
    """
    ends = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for kind, c in (("region", "region"), ("customer", "customer_id"))]
    groups = (
        clean.select("revenue", "order_date", F.inline(F.array(*ends)))
        .groupBy("kind", "name")
        .agg(money_sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    )
    in_region = F.col("kind") == "region"
    totals = groups.agg(
        F.sum(F.when(in_region, F.col("_revenue"))).alias("_revenue"),
        F.coalesce(F.sum(F.when(in_region, F.col("_lines"))), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.count_if(~in_region & F.col("name").isNotNull()).alias("unique_customers"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.min_by("name", F.when(in_region, F.struct((-F.col("_revenue")).alias("r"), F.col("name").alias("k")))).alias("top_region"),
    )
    return totals.select(
        "clean_rows",
        to_double(F.coalesce(F.col("_revenue"), F.lit(0))).alias("total_revenue"),
        ratio("_revenue", "clean_rows").alias("avg_order_value"),
        "unique_customers",
        "first_date",
        "last_date",
        "top_region",
    )


def top_group(clean: DataFrame, by: str = "region") -> DataFrame:
    """The one group with the largest summed revenue (ties to the smallest key)."""
    per_group = revenue_by(clean, by)
    return per_group.agg(_top_group_by_revenue(per_group, by).alias(by)).filter(F.col(by).isNotNull())


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per calendar month with sales, rounded to whole units, oldest first.

    Months without sales are absent; there is no date filter.
    """
    return (
        revenue_by(clean, "month")
        .select("month", round_money("_revenue").alias("revenue"))
        .orderBy("month")
    )


def top_customers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most revenue, ranked 1..n, with their share of all revenue.

    Plan: the sort-and-limit becomes a per-task top-n merged once, so only n
    rows per task cross the network.
    """
    per_customer = revenue_by(clean, "customer_id")
    total = grouped_total(per_customer)
    top = (
        per_customer
        .orderBy(F.col("_revenue").desc(), F.col("customer_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("_revenue").desc(), F.col("customer_id").asc()))
    return top.select(
        rank.cast("bigint").alias("rank"),
        "customer_id",
        round_money("_revenue").alias("revenue"),
        pct_1dp("_revenue", total).alias("share_pct"),
    )


def region_performance(clean: DataFrame) -> DataFrame:
    """Revenue, line count, average line value and share per region, largest first."""
    per_region = revenue_by(clean, "region")
    total = grouped_total(per_region)
    return (
        per_region
        .select(
            "region",
            round_money("_revenue").alias("revenue"),
            F.col("_lines").cast("bigint").alias("orders"),
            F.bround(ratio("_revenue", "_lines"), 0).alias("avg_order_value"),
            pct_1dp("_revenue", total).alias("share_pct"),
            F.col("_revenue"),
        )
        .orderBy(F.col("_revenue").desc(), F.col("region").asc())
        .drop("_revenue")
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Revenue, units sold and share per product, largest first."""
    per_product = revenue_by(clean, "product", _units=F.sum("quantity"))
    total = grouped_total(per_product)
    return (
        per_product
        .select(
            "product",
            round_money("_revenue").alias("revenue"),
            F.col("_units").cast("bigint").alias("units"),
            pct_1dp("_revenue", total).alias("share_pct"),
            F.col("_revenue"),
        )
        .orderBy(F.col("_revenue").desc(), F.col("product").asc())
        .drop("_revenue")
    )


def revenue_by_status(clean: DataFrame) -> DataFrame:
    """Revenue, lines and share per order status."""
    per_status = revenue_by(clean, "status")
    total = grouped_total(per_status)
    return per_status.select(
        "status",
        to_double("_revenue").alias("revenue"),
        F.col("_lines").cast("bigint").alias("orders"),
        pct_1dp("_revenue", total).alias("share_pct"),
    )


def revenue_by_month_region(clean: DataFrame) -> DataFrame:
    """Revenue and lines per (month, region) pair with sales; absent pairs are not filled."""
    return revenue_by(clean, "month", "region").select(
        "month",
        "region",
        to_double("_revenue").alias("revenue"),
        F.col("_lines").cast("bigint").alias("orders"),
    )


def revenue_rollup_region_product(clean: DataFrame) -> DataFrame:
    """Revenue, units and lines per (region, product), per region and in total, in one table.

    Clean rows always have a region, so a null region or product marks a total.
    With no clean rows only the grand total remains, with zeros.
    """
    # Lines are added up per pair first, so the rollup multiplies a few groups, not lines.
    rolled = revenue_by(clean, "region", "product", _units=F.sum("quantity")).rollup("region", "product").agg(
        *[F.sum(c).alias(c) for c in ("_revenue", "_units", "_lines")],
        F.grouping_id().alias("_level"),
    )
    # Levels: 0 detail, 1 region subtotal, 3 grand total. The grand total is
    # re-derived from the subtotals by a global aggregate, which yields its row
    # even when there are no clean rows at all.
    below_total = rolled.filter(F.col("_level") < 3).drop("_level")
    grand = rolled.filter(F.col("_level") == 1).agg(
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("product"),
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"),
    )
    return below_total.unionByName(grand).select(
        "region",
        "product",
        to_double(F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.col("_lines").cast("bigint").alias("lines"),
    )


def top_products_per_region(clean: DataFrame, n: int = 3) -> DataFrame:
    """The n products with the most revenue within each region, ranked 1..n."""
    per_pair = revenue_by(clean, "region", "product")
    w = Window.partitionBy("region").orderBy(F.col("_revenue").desc(), F.col("product").asc())
    return (
        per_pair.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(
            "region",
            F.col("rank").cast("bigint").alias("rank"),
            "product",
            to_double("_revenue").alias("revenue"),
        )
    )


def top_customers_per_month(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n customers with the most revenue in each month, with their share of the month.

    Plan: the rank filter becomes a group limit applied before the shuffle, so
    each task sends at most n customers per month.
    """
    per_pair = revenue_by(clean, "month", "customer_id")
    month_totals = per_pair.groupBy("month").agg(F.sum("_revenue").alias("_month_revenue"))
    w = Window.partitionBy("month").orderBy(F.col("_revenue").desc(), F.col("customer_id").asc())
    top = per_pair.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return join_null_safe(top, month_totals, "month", "inner").select(
        "month",
        F.col("rank").cast("bigint").alias("rank"),
        "customer_id",
        to_double("_revenue").alias("revenue"),
        pct_1dp("_revenue", "_month_revenue").alias("month_share_pct"),
    )


def region_share_by_month(clean: DataFrame) -> DataFrame:
    """Each region's share of its month's revenue."""
    per_pair = revenue_by(clean, "month", "region")
    month_totals = per_pair.groupBy("month").agg(F.sum("_revenue").alias("_month_revenue"))
    return join_null_safe(per_pair, month_totals, "month", "inner").select(
        "month",
        "region",
        to_double("_revenue").alias("revenue"),
        pct_1dp("_revenue", "_month_revenue").alias("share_pct"),
    )


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Revenue against the calendar month just before; gaps are not bridged."""
    per_month = revenue_by(clean, "month").select(
        "month", F.col("_revenue"), F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("_start")
    )
    previous = per_month.select(
        F.date_format(F.add_months("_start", 1), "yyyy-MM").alias("month"),
        F.col("_revenue").alias("_prev"),
    )
    return per_month.join(previous, "month", "left").select(
        "month",
        to_double("_revenue").alias("revenue"),
        to_double("_prev").alias("prev_revenue"),
        (
            F.lit(100.0)
            * F.try_divide(to_double(F.col("_revenue") - F.col("_prev")), to_double("_prev"))
        ).alias("growth_pct"),
    )


def cumulative_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Month revenue and year-to-date revenue.

    The window runs over the per-month table, one row per month with sales,
    partitioned by year.
    """
    per_month = revenue_by(clean, "month").withColumn("_year", F.substring("month", 1, 4))
    w = Window.partitionBy("_year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "month",
        to_double("_revenue").alias("revenue"),
        to_double(F.sum("_revenue").over(w)).alias("year_to_date"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, lines and distinct order ids per order day with sales."""
    return revenue_by(clean, "order_date", _orders=F.count_distinct("order_id")).select(
        "order_date",
        to_double("_revenue").alias("revenue"),
        F.col("_lines").cast("bigint").alias("orders"),
        F.col("_orders").cast("bigint").alias("distinct_orders"),
    )


def customer_order_span(clean: DataFrame) -> DataFrame:
    """Per customer: first and last order date, distinct orders, lines and revenue."""
    return revenue_by(
        clean,
        "customer_id",
        _first=F.min("order_date"),
        _last=F.max("order_date"),
        _orders=F.count_distinct("order_id"),
    ).select(
        "customer_id",
        F.col("_first").alias("first_order_date"),
        F.col("_last").alias("last_order_date"),
        F.col("_orders").cast("bigint").alias("orders"),
        F.col("_lines").cast("bigint").alias("lines"),
        to_double("_revenue").alias("revenue"),
    )


def revenue_reconciliation(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw versus clean rows and revenue per raw month: what cleaning removes."""
    raw_side = raw.groupBy("month").agg(
        F.count(F.lit(1)).alias("raw_rows"), money_sum("revenue").alias("_raw_revenue")
    )
    clean_side = revenue_by(clean, "month")
    zero = F.lit(0).cast("decimal(38,4)")
    raw_rev = F.coalesce(F.col("_raw_revenue"), zero)
    clean_rev = F.coalesce(F.col("_revenue"), zero)
    return join_null_safe(raw_side, clean_side, "month").select(
        "month",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("clean_rows"),
        to_double(raw_rev).alias("raw_revenue"),
        to_double(clean_rev).alias("clean_revenue"),
        to_double(raw_rev - clean_rev).alias("removed_revenue"),
    )


def customer_revenue_ranking(clean: DataFrame) -> DataFrame:
    """Every customer ranked by revenue with the cumulative share of all revenue (Pareto view).

    A window over all customers without a partition key would sort every
    customer in one task. Instead customers fall into some thousand fixed ranges
    of revenue, from the leading bits of its whole part; each range is ranked and
    summed by itself, and what precedes it comes from a table with one row per
    range. The ranges depend on nothing but the revenue.
    """
    order = [F.col("_revenue").desc(), F.col("customer_id").asc()]
    whole = F.abs(F.col("_revenue")).cast("long") + 1
    bits = F.length(F.bin(whole))
    leading = F.expr("cast(substring(rpad(bin(cast(abs(_revenue) as bigint) + 1), 64, '0'), 2, 6) as string)")
    part = F.signum(F.col("_revenue").cast("double")).cast("int") * (bits * 64 + F.conv(leading, 2, 10).cast("int"))
    ranged = revenue_by(clean, "customer_id").select("customer_id", "_revenue", part.alias("_part"))
    local_w = Window.partitionBy("_part").orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "customer_id",
        "_revenue",
        "_part",
        F.row_number().over(local_w).alias("_local_rank"),
        F.sum("_revenue").over(running).alias("_local_cum"),
    )
    per_part = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_revenue").alias("_part_revenue")
    )
    before = Window.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_part_revenue").over(before), F.lit(0)).alias("_revenue_offset"),
    )
    total = per_part.select(F.sum("_part_revenue")).scalar()
    return local.join(F.broadcast(offsets), "_part").select(
        "customer_id",
        to_double("_revenue").alias("revenue"),
        (F.col("_rank_offset") + F.col("_local_rank")).cast("bigint").alias("rank"),
        (
            F.try_divide(to_double(F.col("_revenue_offset") + F.col("_local_cum")), to_double(total))
            * F.lit(100.0)
        ).alias("cumulative_share_pct"),
    )


def discount_profile(clean: DataFrame, max_fraction: str = "0.30") -> DataFrame:
    """Per product: clean lines, mean and largest discount, and lines whose discount looks mis-keyed.

    A discount above 1 was keyed as a whole percent; one above `max_fraction`
    is outside the allowed range. Cleaning keeps both, so they reach revenue.
    """
    d = F.col("discount").cast("decimal(7,2)")
    return clean.groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(d).alias("_sum"),
        F.max("discount").alias("max_discount"),
        F.count_if(F.col("discount") > 1).alias("whole_percent_lines"),
        F.count_if(d > F.lit(max_fraction).cast("decimal(7,2)")).alias("above_range_lines"),
    ).select(
        "product",
        F.col("lines").cast("bigint").alias("lines"),
        ratio("_sum", "lines").alias("mean_discount"),
        "max_discount",
        F.col("whole_percent_lines").cast("bigint").alias("whole_percent_lines"),
        F.col("above_range_lines").cast("bigint").alias("above_range_lines"),
    )
