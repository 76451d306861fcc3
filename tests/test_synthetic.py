"""The seeded generator and defect injection are repeatable and hit their rates."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, synthetic
from ledgerline.sources.tables import read_price_list


def _within(count, n, rate):
    return abs(count - rate * n) <= 4 * math.sqrt(n * rate * (1 - rate)) + 1


@pytest.fixture(scope="module")
def prices(spark, data_root):
    return read_price_list(spark, os.path.join(data_root, "sf0.001"))


def test_generation_is_repeatable_and_partition_independent(spark, prices):
    a = synthetic.generate_orders(spark, prices, n=5000, seed=3)
    b = synthetic.generate_orders(spark, prices, n=5000, seed=3).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.generate_orders(spark, prices, n=5000, seed=4)
    assert a.exceptAll(c).count() > 0


def test_generated_domains(spark, prices):
    n = 20000
    g = synthetic.generate_orders(spark, prices, n=n, seed=42).cache()
    assert g.count() == n
    assert g.filter(F.col("row_seq").isNull() | F.col("customer_id").isNull() | F.col("unit_price").isNull()).count() == 0
    for r in g.groupBy("region").count().collect():
        assert _within(r["count"], n, 1 / 5)
    joined = g.join(prices, "product")
    assert joined.count() == n
    assert joined.filter((F.col("unit_price") < F.col("list_price") * 0.9 - 0.005) | (F.col("unit_price") > F.col("list_price") * 1.1 + 0.005)).count() == 0
    assert g.filter((F.col("discount") < 0) | (F.col("discount") > 0.3)).count() == 0


def test_dirty_rates(spark, prices):
    n = 20000
    d = synthetic.generate_dirty_orders(spark, prices, n=n, seed=42)
    base = d.filter(F.col("row_seq") < synthetic.COPY_OFFSET).cache()
    assert base.count() == n
    assert _within(d.count() - n, n, synthetic.DUPLICATE_RATE)
    assert _within(base.filter("customer_id IS NULL").count(), n, 0.04)
    assert _within(base.filter("quantity <= 0").count(), n, 0.024)
    assert _within(base.filter("unit_price < 0").count(), n, 0.016)


def test_dedupe_undoes_injected_copies(spark, data_root):
    from ledgerline.plans import jobs

    clean = jobs.clean_orders(spark, os.path.join(data_root, "sf0.001"))
    with_copies = synthetic.inject_duplicates(clean, seed=9)
    assert with_copies.count() > clean.count()
    back = cleaning.dedupe_first(with_copies)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_injection_changes_only_chosen_values(spark, data_root):
    from ledgerline.plans import jobs

    clean = jobs.clean_orders(spark, os.path.join(data_root, "sf0.01")).cache()
    n = clean.count()
    nulled = synthetic.inject_nulls(clean, seed=5).alias("o").join(clean.alias("i"), "row_seq")
    for c, rate in synthetic.NULL_RATES.items():
        assert nulled.filter(F.col(f"o.{c}").isNotNull() & (F.col(f"o.{c}") != F.col(f"i.{c}"))).count() == 0
        assert _within(nulled.filter(F.col(f"o.{c}").isNull()).count(), n, rate)
    bad = synthetic.inject_invalid(clean, seed=5).alias("o").join(clean.alias("i"), "row_seq")
    changed_q = bad.filter(F.col("o.quantity") != F.col("i.quantity")).select("o.quantity").distinct().collect()
    assert {r.quantity for r in changed_q} <= set(synthetic.QUANTITY_VALUES)
    changed_p = bad.filter(F.col("o.unit_price") != F.col("i.unit_price")).select("o.unit_price").distinct().collect()
    assert {r.unit_price for r in changed_p} <= set(synthetic.PRICE_VALUES)
    assert bad.filter(F.col("o.status") != F.col("i.status")).count() == 0
    other_seed = synthetic.inject_nulls(clean, seed=6)
    assert synthetic.inject_nulls(clean, seed=5).exceptAll(other_seed).count() > 0
