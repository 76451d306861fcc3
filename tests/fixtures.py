"""Small hand-built order feeds with known answers.

The rows are made up for the tests; each one exercises one rule of the audit
or of cleaning.
"""

import datetime as dt

from ledgerline.operators.ingest import typed_raw
from ledgerline.schema import ORDER_FEED_SCHEMA

NAN = float("nan")


def _ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


# row_seq, order_id, order_date, customer_id, product, region, quantity, unit_price, discount, status
EDGE_ROWS = [
    (1, "A", "2024-01-05", "C1", "Laptop", "North", 2, 100.00, 0.10, "Completed"),  # kept first copy
    (2, "A", "2024-02-05", "C1", "Laptop", "South", 2, 100.00, 0.20, "Pending"),  # duplicate, other columns differ
    (3, "A", "2024-01-20", "C2", "Phone", "East", 1, 180.00, 0.00, "Cancelled"),  # same order id, kept
    (4, "B", "2024-03-01", None, "Mouse", "West", 1, 10.00, 0.00, "Completed"),  # missing customer
    (5, "B", "2024-03-01", None, "Mouse", "West", 1, 10.00, 0.00, "Completed"),  # duplicate with a null key
    (6, "C", "2024-03-02", "C3", "Tablet", None, 1, 50.00, 0.00, "Completed"),  # first copy filtered out
    (7, "C", "2024-03-02", "C3", "Tablet", "West", 1, 50.00, 0.00, "Completed"),  # audited duplicate, yet kept
    (8, "D", "2024-04-01", "C4", "Mouse", "South", 0, 10.00, 0.00, "Completed"),  # breaks both quantity rules
    (9, "E", "2024-04-02", "C4", "Mouse", "South", -5, -1.00, 0.00, "Completed"),  # two rules, one invalid row
    (10, "F", "2024-04-03", "C4", "Phone", "South", -1, None, 0.00, "Pending"),  # missing and invalid
    (11, "G", "2024-04-04", "C4", "Phone", "South", 3, None, 0.00, "Pending"),  # missing, not invalid
    (12, "H", "2024-04-05", "C5", "Webcam", "Central", 1, 0.00, 0.00, "Completed"),  # passes audit, not a sale
    (13, "I", "2024-12-31", "C5", "Mouse", "Central", 1, 2.50, 0.00, "Pending"),  # rounding tie, month gap
]


def feed_rows(rows, hour: int = 0):
    out = []
    for r in rows:
        seq, oid, day, cust, prod, reg, qty, price, disc, status = r
        out.append(
            (seq, oid, _ts(day, hour), cust, prod, reg, qty, price, disc, status, _ts(day, hour + 5), "landing/test.parquet")
        )
    return out


def feed(spark, rows, hour: int = 0):
    return spark.createDataFrame(feed_rows(rows, hour), ORDER_FEED_SCHEMA)


def raw(spark, rows, hour: int = 0):
    return typed_raw(feed(spark, rows, hour))
