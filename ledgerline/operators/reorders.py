"""How likely each customer is to order again soon, learned from how often customers ordered before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 365


def customer_reorder_score(clean: DataFrame, cutoff: dt.date = dt.date(2025, 10, 1), horizon: int = 90) -> DataFrame:
    """Each earlier customer's chance of ordering within `horizon` days from `cutoff`, and whether it happened.

    A customer is taken to order at a steady rate of their own, and rates to vary
    between customers as a gamma distribution, fitted to the mean and variance of
    their orders so far. A customer with few orders is thus drawn towards the
    average. The season counts too: the rate is scaled by how busy the same days were
    a year ago, against that whole year. Only lines dated before `cutoff` teach
    anything; later ones only say who did order (`reordered`).
    """
    date, start = F.col("order_date"), F.lit(cutoff)
    before = date < start
    last_year = cutoff - dt.timedelta(days=YEAR)
    same_days = before & (date >= F.lit(last_year)) & (date < F.lit(last_year + dt.timedelta(days=horizon)))
    orders = clean.groupBy("customer_id", "order_id").agg(
        F.min(F.when(before, date)).alias("_date"),
        F.bool_or(same_days).alias("_season"),
        F.bool_or(~before & (date < F.lit(cutoff + dt.timedelta(days=horizon)))).alias("_next"),
    )
    known = F.col("_date").isNotNull()
    customers = orders.groupBy("customer_id").agg(
        F.count_if(known).alias("n"),
        F.count_if(F.col("_season")).alias("season"),
        F.count_if(F.col("_date") >= F.lit(last_year)).alias("year"),
        F.coalesce(F.bool_or("_next"), F.lit(False)).alias("reordered"),
    ).filter("n > 0")

    # Orders before the cut-off are spread over twice their median age. A few stray dates do not move that.
    age = orders.filter(known).agg(F.percentile_approx(F.date_diff(start, "_date"), 0.5)).first()[0]
    days = 2.0 * (age or 1)
    # The largest customers would dominate the variance, so they count as the 99th percentile.
    most = customers.agg(F.percentile_approx("n", 0.99)).first()[0] or 1
    count = F.least(F.col("n"), F.lit(most))
    # Whole numbers add up to the same sums in every run, so a score never depends on the order of rows.
    sums = {"total": count, "squares": count * count, "season": F.col("season"), "year": F.col("year")}
    fit = customers.agg(F.count("*").alias("customers"), *(F.sum(x).alias(name) for name, x in sums.items())).first()
    mean = fit["total"] / fit["customers"] if fit["customers"] else 1.0
    spread = fit["squares"] / fit["customers"] - mean * mean if fit["customers"] else 0.0
    shape = max(mean * mean / max(spread - mean, 0.01 * mean), 0.1)
    busy = (fit["season"] / horizon) / (fit["year"] / YEAR) if fit["season"] and fit["year"] else 1.0
    seen = days * (shape / mean + 1)
    none = F.pow(F.lit(seen / (seen + horizon * busy)), F.col("n") + F.lit(shape))
    return customers.select("customer_id", "reordered", (F.lit(1.0) - none).alias("score"))
