"""The star of clean sales: whole facts, each member once, and keys that last. All hand-built rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_ROWS, feed
from ledgerline.operators.star import KEYS
from ledgerline.plans import jobs, outputs
from ledgerline.schema import CUSTOMER_ACCOUNTS_SCHEMA, PRICE_LIST_SCHEMA
from ledgerline.sources.tables import read_customer_accounts, read_price_list

TABLES = {"customer": "customer_id", "product": "product", "region": "region"}


def _store(spark, folder, rows, accounts, prices):
    feed(spark, rows).write.parquet(f"{folder}/order_feed.parquet")
    spark.createDataFrame(accounts, CUSTOMER_ACCOUNTS_SCHEMA).write.parquet(f"{folder}/customer_accounts.parquet")
    spark.createDataFrame(prices, PRICE_LIST_SCHEMA).write.parquet(f"{folder}/price_list.parquet")
    return str(folder)


def _keys(spark, target):
    return {(t, r[m]): r[KEYS[m]] for t, m in TABLES.items() for r in spark.read.parquet(f"{target}/{t}").collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_the_joined_star_equals_the_clean_table_with_its_lookups(spark, data_root, tmp_path, dataset):
    folder = os.path.join(data_root, dataset)
    got = outputs.sales_star_schema(spark, folder, str(tmp_path))
    accounts = read_customer_accounts(spark, folder).select("customer_id", "segment", "home_region")
    prices = read_price_list(spark, folder).select("product", "category", "list_price")
    want = jobs.clean_orders(spark, folder).join(accounts, "customer_id", "left").join(prices, "product", "left")
    columns = [c for c in got.columns if c not in KEYS.values()]
    assert got.count() == want.count() > 0
    assert got.select(*columns).exceptAll(want.select(*columns)).isEmpty()
    for table, member in TABLES.items():
        stored = spark.read.parquet(str(tmp_path / table))
        counts = stored.select(F.count("*"), F.count_distinct(member), F.count_distinct(KEYS[member])).first()
        assert len(set(counts)) == 1
    assert not set(KEYS) & set(spark.read.parquet(str(tmp_path / "sales")).columns)


def test_a_longer_feed_keeps_the_keys(spark, tmp_path):
    account, price = ("C1", "One", "North", "Retail", None, None), ("Laptop", "Computers", 120.0, None)
    target = str(tmp_path / "star")
    first = _store(spark, tmp_path / "a", EDGE_ROWS[:3], [account], [price])
    outputs.sales_star_schema(spark, first, target)
    before = _keys(spark, target)
    assert set(before) == {("customer", "C1"), ("customer", "C2"), ("product", "Laptop"), ("product", "Phone"), ("region", "North"), ("region", "East")}

    odd = (20, "Z", "2024-05-01", "c1 ", "laptop", "north", 1, 5.0, 0.0, "Completed")
    moved = [("C1", "One", "Far North", "Business", None, None), ("C9", "Nine", None, None, None, None)]
    longer = _store(spark, tmp_path / "b", [*EDGE_ROWS, odd], moved, [price])
    rows = {r["row_seq"]: r for r in outputs.sales_star_schema(spark, longer, target).collect()}
    after = _keys(spark, target)
    assert before.items() <= after.items() and len(set(after)) > len(before)
    assert {("customer", "c1 "), ("customer", "C9"), ("product", "laptop"), ("region", "north"), ("region", "Far North")} <= set(after)
    assert (rows[1]["segment"], rows[1]["home_region"], rows[1]["category"]) == ("Business", "Far North", "Computers")
    assert (rows[20]["segment"], rows[20]["list_price"]) == (None, None)
    outputs.sales_star_schema(spark, longer, target)
    assert _keys(spark, target) == after


def test_an_empty_feed_gives_an_empty_star(spark, tmp_path):
    empty = _store(spark, tmp_path / "a", [], [], [])
    assert outputs.sales_star_schema(spark, empty, str(tmp_path / "star")).count() == 0
