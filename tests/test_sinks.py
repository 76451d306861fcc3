"""Writers replace earlier output and readers refuse drifted schemas."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import outputs
from ledgerline.sources.tables import SchemaMismatch, read_order_feed


def test_export_round_trip_and_rerun(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "clean")
    first = outputs.export_clean(spark, folder, target).count()
    second = outputs.export_clean(spark, folder, target).count()
    assert first == second > 0
    months = spark.read.parquet(target).select("month").distinct().count()
    assert months > 1


def test_run_summary_is_rerunnable(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    a = outputs.run_summary(spark, folder, str(tmp_path / "run")).first()
    b = outputs.run_summary(spark, folder, str(tmp_path / "run")).first()
    assert tuple(a) == tuple(b)


def test_drifted_schema_fails(spark, data_root, tmp_path):
    feed = read_order_feed(spark, os.path.join(data_root, "sf0.001"))
    bad = tmp_path / "bad"
    os.makedirs(bad)
    feed.withColumn("quantity", F.col("quantity").cast("string")).write.parquet(str(bad / "order_feed.parquet"))
    with pytest.raises(SchemaMismatch):
        read_order_feed(spark, str(bad))
    missing = tmp_path / "missing"
    os.makedirs(missing)
    feed.drop("region").write.parquet(str(missing / "order_feed.parquet"))
    with pytest.raises(SchemaMismatch):
        read_order_feed(spark, str(missing))
