"""The incrementally merged clean table always equals a full clean run over the lines landed so far."""

import os
import shutil

import pytest

from fixtures import EDGE_ROWS, feed_rows
from ledgerline.operators import cleaning, ingest
from ledgerline.plans import incremental
from ledgerline.schema import ORDER_FEED_SCHEMA
from ledgerline.sources.tables import SchemaMismatch, read_order_feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(spark, folder, days):
    """Made-up lines landing over some days of March 2025, later days carrying smaller row_seq values."""
    rows = feed_rows(list(reversed(EDGE_ROWS)))
    landed = []
    for i, r in enumerate(rows):
        day = 1 + i % 4
        if day in days:
            landed.append(r[:10] + (r[10].replace(year=2025, month=3, day=day),) + r[11:])
    spark.createDataFrame(landed, ORDER_FEED_SCHEMA).write.mode("append").parquet(os.path.join(folder, "order_feed.parquet"))


def _clean(spark, folder):
    return cleaning.clean_sales(ingest.typed_raw(read_order_feed(spark, folder)))


def test_whole_feed_and_rerun(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    state = str(tmp_path / "inc")
    first = incremental.incremental_clean_merge(spark, folder, state)
    expected = _clean(spark, folder)
    assert _same(first, expected)
    assert _same(incremental.incremental_clean_merge(spark, folder, state), expected)


def _stored_days(state):
    return sorted(name.split("=")[1] for name in os.listdir(state) if name.startswith("landing_day="))


def test_every_day_with_clean_lines_is_a_partition(spark, tmp_path):
    folder, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for day in (1, 2, 3, 4):
        _land(spark, folder, {day})
        assert _same(incremental.incremental_clean_merge(spark, folder, state), _clean(spark, folder))
        assert _stored_days(state) == [f"2025-03-0{x}" for x in (1, 3, 4) if x <= day]


def test_a_day_that_goes_on_landing_is_completed(spark, tmp_path):
    folder, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _land(spark, folder, {1, 3})
    incremental.incremental_clean_merge(spark, folder, state)
    # A made-up later line of the last day that is already stored.
    line = feed_rows([(99, "Z", "2025-02-01", "C9", "Lamp", "North", 1, 5.0, 0.0, "Completed")])[0]
    late = line[:10] + (line[10].replace(year=2025, month=3, day=3),) + line[11:]
    spark.createDataFrame([late], ORDER_FEED_SCHEMA).write.mode("append").parquet(f"{folder}/order_feed.parquet")
    merged = incremental.incremental_clean_merge(spark, folder, state)
    assert _same(merged, _clean(spark, folder)) and merged.filter("row_seq = 99").count() == 1


@pytest.mark.parametrize("lost", [1, 3])
def test_days_that_a_stop_left_out_are_added(spark, tmp_path, lost):
    folder, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _land(spark, folder, {1, 2, 3})
    incremental.incremental_clean_merge(spark, folder, state)
    # A stop while days are moved into place leaves some of them out.
    shutil.rmtree(f"{state}/landing_day=2025-03-0{lost}")
    _land(spark, folder, {4})
    assert _same(incremental.incremental_clean_merge(spark, folder, state), _clean(spark, folder))


def test_no_surviving_line_gives_no_rows(spark, tmp_path):
    folder = str(tmp_path / "feed")
    rows = [r[:6] + (-1,) + r[7:] for r in feed_rows(EDGE_ROWS)]
    spark.createDataFrame(rows, ORDER_FEED_SCHEMA).write.parquet(f"{folder}/order_feed.parquet")
    assert incremental.incremental_clean_merge(spark, folder, str(tmp_path / "state")).count() == 0


@pytest.mark.parametrize("names", [("a", "b"), ("b", "a")])
def test_a_file_without_a_column_fails_the_read(spark, tmp_path, names):
    rows = spark.createDataFrame(feed_rows(EDGE_ROWS), ORDER_FEED_SCHEMA).coalesce(1)
    folder = tmp_path / "order_feed.parquet"
    rows.write.parquet(str(folder / names[0]))
    rows.drop("region").write.parquet(str(folder / names[1]))
    flat = tmp_path / "flat" / "order_feed.parquet"
    flat.mkdir(parents=True)
    for name in names:
        part = next((folder / name).glob("*.parquet"))
        (flat / f"{name}.parquet").write_bytes(part.read_bytes())
    with pytest.raises(SchemaMismatch, match="region: absent"):
        read_order_feed(spark, str(tmp_path / "flat"))


def test_reading_many_files_starts_a_fixed_number_of_jobs(spark, tmp_path):
    rows = spark.createDataFrame(feed_rows(EDGE_ROWS), ORDER_FEED_SCHEMA)
    counts = []
    for files in (5, 60):
        folder = tmp_path / str(files)
        rows.unionByName(rows).repartition(files, "row_seq", "product").sample(1.0).write.option("maxRecordsPerFile", 1 if files > 5 else 100).parquet(str(folder / "order_feed.parquet"))
        spark.sparkContext.setJobGroup(f"read-{files}", "read")
        read_order_feed(spark, str(folder))
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"read-{files}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert counts[0] == counts[1] <= 4
