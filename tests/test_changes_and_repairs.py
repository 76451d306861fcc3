"""Hand-built cases and laws of the restatement, repair, publishing and cohort jobs. All rows are made up."""

import datetime as dt
import os
import random

from fixtures import EDGE_ROWS, feed_rows, raw
from ledgerline.operators import cleaning, cohorts, ingest, reorders, repairs, restatements, returns
from ledgerline.plans import jobs, outputs
from ledgerline.schema import CUSTOMER_ACCOUNTS_SCHEMA, ORDER_FEED_SCHEMA, PRICE_LIST_SCHEMA


def _line(seq, order, day, customer="C1", product="Lamp", region="North", quantity=1, price=10.0, status="Completed"):
    return (seq, order, day, customer, product, region, quantity, price, 0.0, status)


def _landed(spark, lines):
    """Typed raw lines from (line, landing day)."""
    rows = [feed_rows([line])[0][:10] + (dt.datetime.fromisoformat(day), "landing/test.parquet") for line, day in lines]
    return ingest.typed_raw(spark.createDataFrame(rows, ORDER_FEED_SCHEMA))


def _accounts(spark, rows):
    filled = [(c, None, region, None, None, None) for c, region in rows]
    return spark.createDataFrame(filled, CUSTOMER_ACCOUNTS_SCHEMA)


def test_a_line_that_lands_later_restates_its_months(spark):
    lines = [
        (_line(5, "A", "2024-01-10"), "2024-01-11"),
        (_line(2, "A", "2024-02-01"), "2024-03-02"),  # the same sale with an earlier number moves to February
        (_line(9, "A", "2024-03-01"), "2024-03-03"),  # a later copy changes nothing
        (_line(7, "B", "2024-01-20", price=5.0), "2024-03-31"),
    ]
    got = sorted(tuple(r) for r in restatements.revenue_restatements(_landed(spark, lines)).collect())
    assert got == [("2024-01", "2024-01", 10.0, 1), ("2024-02", "2024-01", 10.0, 1), ("2024-03", "2024-01", 5.0, 1), ("2024-03", "2024-02", 10.0, 1)]


def test_drivers_add_up_to_the_change(spark, data_root):
    clean = jobs.clean_orders(spark, os.path.join(data_root, "sf0.001"))
    rows = restatements.revenue_change_drivers(clean).collect()
    assert rows
    for r in rows:
        assert abs(r["volume_effect"] + r["price_effect"] + r["discount_effect"] - r["revenue_change"]) < 1e-3


def test_gaps_are_filled_in_order(spark):
    rows = [
        _line(1, "A", "2024-01-01"),
        _line(2, "A", "2024-01-01", customer=None, product="Desk", region=None, price=None),
        _line(3, "B", "2024-01-01", customer=None),
        _line(4, "C", "2024-01-01", customer="C2", product="Desk", price=3.0),
        _line(5, "D", "2024-01-01", customer="C2", product="Desk", price=3.25),
        _line(6, "E", "2024-01-01", customer="C3", region=None),
    ]
    filled = repairs.fill_gaps(raw(spark, rows), _accounts(spark, [("C1", "West"), ("C3", None)]))
    assert filled.count() == len(rows)
    got = {r["row_seq"]: r for r in repairs.repaired_sales(filled).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert tuple(got[2][c] for c in ("customer_id", "region", "unit_price", "revenue", *repairs.FILLED)) == ("C1", "West", 3.125, 3.125, True, True, True)
    assert not any(got[1][c] for c in repairs.FILLED)


def test_names_with_rivals_stay(spark):
    accounts = _accounts(spark, [("C1", "Søndervang"), ("c7", "West"), ("C7", "WEST")])
    prices = spark.createDataFrame([("Lamp", "Lighting", 1.0, None)], PRICE_LIST_SCHEMA)
    rows = [_line(1, "A", "2024-01-01", "c1 ", "LAMP", " SØNDERVANG"), _line(2, "A", "2024-01-01", "C7 ", "Other", "west"), _line(3, "A", "2024-01-01", None, "Lamp", None)]
    once = repairs.conform_names(raw(spark, rows), accounts, prices)
    names = sorted(tuple(r) for r in once.select("row_seq", "customer_id", "product", "region").collect())
    assert names == [(1, "C1", "Lamp", "Søndervang"), (2, "C7 ", "Other", "west"), (3, None, "Lamp", None)]
    twice = repairs.conform_names(once, accounts, prices)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_orders_billed_twice(spark):
    rows = [
        _line(1, "A", "2024-01-01", quantity=2), _line(2, "A", "2024-01-01", product="Desk"),
        _line(3, "B", "2024-01-08", product="Desk", price=9.0), _line(4, "B", "2024-01-08"), _line(5, "B", "2024-01-08", price=11.0),
        _line(6, "C", "2024-01-16", quantity=2), _line(7, "C", "2024-01-16", product="Desk"),  # eight days after B
        _line(8, "D", "2024-01-08", customer="C2", quantity=2), _line(9, "E", "2024-01-08", quantity=3),
    ]
    got = cohorts.double_billed_orders(cleaning.clean_sales(raw(spark, rows))).collect()
    assert [(r["order_id"], r["earlier_order_id"], r["revenue"]) for r in got] == [("B", "A", 30.0)]


def test_failed_days_are_held_back_and_reruns_repeat_nothing(spark, tmp_path):
    good = [(_line(k, f"G{k}", "2024-01-02"), "2024-01-02") for k in range(10, 20)]
    bad = [(_line(1, "G10", "2024-01-01"), "2024-01-01"), (_line(2, "X", "2024-01-01", region=None), "2024-01-01")]
    feed = _landed(spark, good + bad).select("row_seq", "order_id", *[f"{c}" for c in ORDER_FEED_SCHEMA.names[2:]])
    feed = feed.withColumn("order_date", feed["order_date"].cast("timestamp_ntz"))
    feed.write.parquet(str(tmp_path / "order_feed.parquet"))
    for _ in range(2):
        got = outputs.publish_passing_days(spark, str(tmp_path), str(tmp_path / "out")).orderBy("landing_day").collect()
        assert [(r["status"], r["total_records"], r["published_rows"]) for r in got] == [("FAIL", 2, 0), ("PASS", 10, 10)]
        assert sorted(r["row_seq"] for r in spark.read.parquet(str(tmp_path / "out" / "held_back")).collect()) == [1, 2]
        assert spark.read.parquet(str(tmp_path / "out" / "clean_orders")).count() == 10


def test_cohorts_and_pairs_by_hand(spark):
    rows = [
        _line(1, "A", "2024-01-05"), _line(2, "A", "2024-01-05", product="Desk"), _line(3, "B", "2024-03-05", price=4.0),
        _line(4, "C", "2024-01-09", customer="C2", product="Desk"), _line(5, "A", "2024-01-06", status="Pending"),
    ]
    table = raw(spark, rows)
    clean = cleaning.clean_sales(table)
    cohort = sorted(tuple(r)[:5] for r in cohorts.customer_retention_cohorts(clean).collect())
    assert cohort == [("2024-01", 0, 2, 2, 100.0), ("2024-01", 2, 2, 1, 50.0)]
    prices = spark.createDataFrame([("Lamp", "Lighting", 1.0, dt.date(2024, 2, 20)), ("Chair", "Office", 1.0, dt.date(2024, 1, 1))], PRICE_LIST_SCHEMA)
    launched = sorted((r["months_since_launch"], r["revenue"]) for r in cohorts.product_launch_cohorts(clean, prices).collect())
    assert launched == [(-1, 10.0), (1, 4.0)]


def test_repairs_keep_every_clean_key(spark):
    table = raw(spark, EDGE_ROWS)
    filled = repairs.fill_gaps(table, _accounts(spark, [("C3", "East")]))
    keys = ["order_id", "customer_id", "product", "quantity", "unit_price"]
    assert cleaning.clean_sales(table).select(*keys).exceptAll(repairs.repaired_sales(filled).select(*keys)).count() == 0


def _matched_one_by_one(sales, back):
    """Returns taken in turn, each unit from the first earlier sale that has one left."""
    left = {s["row_seq"]: s["quantity"] for s in sales}
    out = {}
    for r in sorted(back, key=lambda x: x["row_seq"]):
        wanted = -r["quantity"]
        for s in sorted(sales, key=lambda x: x["row_seq"]):
            if s["row_seq"] < r["row_seq"] and (s["customer_id"], s["product"]) == (r["customer_id"], r["product"]):
                units = min(wanted, left[s["row_seq"]])
                if units:
                    out[r["row_seq"], s["row_seq"]] = (units, round(units * s["unit_price"] * (1 - s["discount"]), 6))
                left[s["row_seq"]] -= units
                wanted -= units
        if wanted:
            out[r["row_seq"], None] = (wanted, None)
    return out, left


def test_returns_take_the_first_units_left(spark, tmp_path):
    draw = random.Random(11)
    rows = [
        _line(k, f"O{k}", "2024-01-01", customer=draw.choice(["C1", "C1", "C2"]), product=draw.choice(["Lamp", "Desk"]),
              quantity=draw.choice([1, 2, 5, -1, -2, -4]), price=draw.choice([2.5, 10.0]))
        for k in range(1, 300)
    ]
    table = raw(spark, rows)
    clean = cleaning.clean_sales(table)
    matches = returns.match_returns(table, clean)
    want, left = _matched_one_by_one(clean.collect(), returns.returned_lines(table).collect())
    got = {(r["return_row_seq"], r["sale_row_seq"]): (r["units"], r["refund"]) for r in matches.collect()}
    assert got == want and any(sale is None for _, sale in got)
    net = {r["row_seq"]: r["quantity"] for r in returns.net_of_returns(clean, matches).collect()}
    assert net == left
    assert returns.match_returns(table.limit(0), clean.limit(0)).count() == 0


def test_reorder_scores_rank_customers_and_know_nothing_later(spark, data_root):
    clean = jobs.clean_orders(spark, os.path.join(data_root, "sf0.01"))
    rows = reorders.customer_reorder_score(clean).collect()
    again, lost = ([r["score"] for r in rows if r["reordered"] is x] for x in (True, False))
    assert len(rows) >= 1000 and len(again) + len(lost) == len(rows)
    ahead = sum((a > b) + (a == b) / 2 for a in again for b in lost) / len(again) / len(lost)
    share = len(again) / len(rows)
    off = sum((r["score"] - r["reordered"]) ** 2 for r in rows) / len(rows)
    assert ahead >= 0.6 and off < share * (1 - share)
    earlier = reorders.customer_reorder_score(clean.filter("order_date < '2025-10-01'")).collect()
    assert {r["customer_id"]: r["score"] for r in earlier} == {r["customer_id"]: r["score"] for r in rows}
    assert not any(r["reordered"] for r in earlier)
    assert reorders.customer_reorder_score(clean.limit(0)).count() == 0
