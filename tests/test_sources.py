"""Readers accept every provided table set and keep the declared types."""

import os

import pytest

from ledgerline.schema import CUSTOMER_ACCOUNTS_SCHEMA, ORDER_FEED_SCHEMA, PRICE_LIST_SCHEMA
from ledgerline.sources.tables import read_customer_accounts, read_order_feed, read_price_list


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_readers_use_declared_schemas(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    for reader, schema in (
        (read_order_feed, ORDER_FEED_SCHEMA),
        (read_customer_accounts, CUSTOMER_ACCOUNTS_SCHEMA),
        (read_price_list, PRICE_LIST_SCHEMA),
    ):
        df = reader(spark, folder)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
