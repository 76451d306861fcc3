"""Results stay exact when one key, one customer or one group of copies holds a third of all lines."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare, duckdb_connection
from ledgerline.operators import audit, cleaning, duckdb_sql, ingest, reports
from ledgerline.sources.tables import read_order_feed


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    """The odd tables plus hot groups made up for the test, written as a table folder."""
    folder = os.path.join(data_root, "odd")
    feed = read_order_feed(spark, folder)
    n = feed.count()
    hot_key = feed.filter("customer_id IS NOT NULL AND unit_price > 0 AND region IS NOT NULL").limit(1)
    # One duplicate key repeated under n/3 fresh row_seq values.
    repeats = spark.range(n // 3).crossJoin(hot_key.drop("row_seq")).select(
        (F.col("id") + F.lit(10**12)).alias("row_seq"), *[c for c in feed.columns if c != "row_seq"]
    )
    # One line delivered n/6 times, identical in every column.
    copies = spark.range(n // 6).crossJoin(hot_key.withColumn("row_seq", F.lit(5 * 10**12))).drop("id")
    out = tmp_path_factory.mktemp("skewed")
    feed.unionByName(repeats).unionByName(copies.select(*feed.columns)).repartition(8).write.parquet(
        str(out / "order_feed.parquet")
    )
    for t in ("customer_accounts", "price_list"):
        spark.read.parquet(os.path.join(folder, f"{t}.parquet")).write.parquet(str(out / f"{t}.parquet"))
    return str(out)


@pytest.mark.parametrize(
    "name", ["QUALITY_SCORECARD", "QUALITY_FLAGS", "DUPLICATE_REPORT", "CLEAN_SALES", "TOP_CUSTOMERS", "QUARANTINE_PREVIEW"]
)
def test_skewed_results_match(spark, skewed, name):
    from ledgerline.plans import jobs

    job = getattr(jobs, name.lower())
    problems = compare(job(spark, skewed), duckdb_connection(skewed), getattr(duckdb_sql, name))
    assert not problems, problems


def test_hot_key_keeps_one_first_row(spark, skewed):
    raw = ingest.typed_raw(read_order_feed(spark, skewed))
    flags = audit.quality_flags(raw)
    hot = flags.filter(F.col("row_seq") == 5 * 10**12)
    assert hot.filter(~F.col("is_duplicate")).count() <= 1
    clean = cleaning.clean_sales(raw)
    assert clean.groupBy("order_id", "customer_id", "product", "quantity", "unit_price").count().filter("count > 1").count() == 0
    ranked = reports.customer_revenue_ranking(clean).orderBy("rank").collect()
    assert ranked[-1].cumulative_share_pct == pytest.approx(100.0, abs=1e-9)


def test_copy_expansion_is_exact_and_spread(spark):
    from ledgerline.operators.audit import expand_copies

    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 250_001)], "k string, n bigint")
    out = expand_copies(df, "n", block=100_000)
    assert sorted(tuple(r) for r in out.groupBy("k").count().collect()) == [("b", 1), ("c", 7), ("d", 250_001)]
    tasks = out.filter("k = 'd'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
