"""Cheap estimates for very large feeds: sketches, seeded samples and a trend line.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark) merged on the map side, so they never shuffle the values themselves;
a sketch is a fixed-size binary state whatever the cardinality. Quantiles use the Greenwald-Khanna
summary. Samples are chosen by a hash of (seed, row_seq), so the same seed
keeps the same lines on any cluster and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_invalid, is_missing, money_sum, to_double
from ledgerline.schema import DUP_KEY

# log2 of the sketch's bucket count: relative error is about 1.04 / 2**(lg_k / 2),
# 0.41% at 16 and 0.2% at 18.
CUSTOMER_SKETCH_LG_K = 16
KEY_SKETCH_LG_K = 18


def sketch_distinct(c: Column, lg_k: int) -> Column:
    """Estimated number of distinct non-null values of a string or integer column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def seeded_uniform(seed: int, *cols: str | Column) -> Column:
    """A repeatable value in [0, 1) from a hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def approx_distinct_customers(raw: DataFrame, lg_k: int = CUSTOMER_SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct non-null customer ids, compared as stored."""
    return raw.agg(sketch_distinct(F.col("customer_id"), lg_k).alias("estimated_customers"))


def approx_monthly_distinct_customers(clean: DataFrame, lg_k: int = CUSTOMER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers with clean lines, per month."""
    return clean.groupBy("month").agg(sketch_distinct(F.col("customer_id"), lg_k).alias("estimated_customers"))


def approx_order_value_quantiles(
    clean: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Estimated quantiles of clean line revenue, one row per quantile (rank error about 1/accuracy)."""
    est = clean.agg(F.percentile_approx("revenue", list(quantiles), accuracy).alias("_v"))
    # With no clean rows the estimate is null: every quantile is reported with a null revenue.
    values = F.coalesce(F.col("_v"), F.array(*[F.lit(None).cast("double") for _ in quantiles]))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), values.alias("revenue"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("revenue").cast("double").alias("revenue")
    )


def approx_duplicate_rows(raw: DataFrame, keys=DUP_KEY, lg_k: int = KEY_SKETCH_LG_K) -> DataFrame:
    """Exact row count, estimated distinct duplicate keys, and the surplus rows they imply.

    The key is sketched as its JSON text, in which a null field is left out by
    name, so nulls equal nulls and two keys differing only in where a null sits
    stay distinct.
    """
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        sketch_distinct(F.to_json(F.struct(*keys)), lg_k).alias("_keys"),
    )
    return agg.select(
        "total_records",
        F.col("_keys").cast("double").alias("estimated_distinct_keys"),
        (F.col("total_records") - F.col("_keys")).cast("double").alias("estimated_duplicate_rows"),
    )


def sampled_quality_scorecard(raw: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Missing and invalid rates estimated from a seeded sample of stored lines."""
    sample = raw.filter(seeded_uniform(seed, "row_seq") < F.lit(fraction))
    agg = sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_if(is_missing()).alias("_missing"),
        F.count_if(is_invalid()).alias("_invalid"),
    )
    return agg.select(
        "sample_rows",
        (F.col("sample_rows") / F.lit(float(fraction))).alias("est_total_records"),
        (F.lit(100.0) * F.try_divide(to_double("_missing"), to_double("sample_rows"))).alias("missing_pct"),
        (F.lit(100.0) * F.try_divide(to_double("_invalid"), to_double("sample_rows"))).alias("invalid_pct"),
    )


def approx_top_customers(raw: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Customers holding at least `min_share_pct` percent of lines with a customer, and their estimated share.

    One pass builds a frequent-items sketch of fixed size, whose counts are off by
    less than 0.05% of all lines. Customers just under the threshold are reported
    too, so that none above it is missed.
    """
    least = 0.95 * min_share_pct
    sketch = F.expr(f"approx_top_k(customer_id, {int(100 / least) + 7}, 10000)")
    found = raw.filter(F.col("customer_id").isNotNull()).agg(sketch.alias("top"), F.count("customer_id").alias("lines"))
    share = F.lit(100.0) * F.try_divide(F.col("x.count").cast("double"), F.col("lines").cast("double"))
    return (
        found.select("lines", F.explode("top").alias("x"))
        .select(F.col("x.item").alias("customer_id"), share.alias("estimated_share_pct"))
        .filter(F.col("estimated_share_pct") >= F.lit(least))
    )


def monthly_revenue_forecast(clean: DataFrame, horizon: int = 3, window_months: int = 24) -> DataFrame:
    """Clean monthly revenue extended `horizon` months past the latest month by a least-squares line.

    t counts calendar months from 2024-01. The fit uses the months with sales
    among the `window_months` months ending at the latest one, each weighted
    equally. Fewer than two months give a flat line at their mean. Everything
    after the monthly grouping runs on one row per month.
    """
    per_month = clean.groupBy("month").agg(money_sum("revenue").alias("_revenue"))
    t_expr = F.months_between(F.to_date(F.concat(F.col("month"), F.lit("-01"))), F.lit("2024-01-01").cast("date"))
    months = per_month.select(t_expr.cast("int").alias("t"), to_double("_revenue").alias("y"))
    latest = months.select(F.max("t")).scalar()
    fitted = months.filter(F.col("t") > latest - F.lit(window_months)).agg(
        F.max("t").alias("L"),
        F.count(F.lit(1)).alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("n") >= 2, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(
        F.lit(0.0)
    )
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    coef = fitted.filter(F.col("n") > 0).select("L", slope.alias("b"), intercept.alias("a"))
    ahead = coef.select("a", "b", F.explode(F.sequence(F.col("L") + 1, F.col("L") + horizon)).alias("t"))
    return ahead.select(
        F.date_format(F.add_months(F.lit("2024-01-01").cast("date"), F.col("t")), "yyyy-MM").alias("month"),
        (F.col("a") + F.col("b") * F.col("t")).alias("forecast_revenue"),
    )
