"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("order_feed", "customer_accounts", "price_list")

SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str, exact_floats: bool = True) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when equal)."""
    problems = []
    rel = con.sql(sql)
    d_types = [str(t) for t in rel.types]
    d_names = list(rel.columns)
    s_names = [f.name for f in spark_df.schema.fields]
    s_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    if s_names != d_names:
        problems.append(f"columns: spark {s_names} duckdb {d_names}")
    if s_types != d_types:
        problems.append(f"types: spark {s_types} duckdb {d_types}")
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_rows = rel.fetchall()
    if exact_floats:
        a = sorted(s_rows, key=_key)
        b = sorted(d_rows, key=_key)
        a = [tuple(_exact(v) for v in r) for r in a]
        b = [tuple(_exact(v) for v in r) for r in b]
    else:
        a, b = normalised_rows(s_rows), normalised_rows(d_rows)
    if len(a) != len(b):
        problems.append(f"row count: spark {len(a)} duckdb {len(b)}")
    mism = [(x, y) for x, y in zip(a, b) if x != y]
    if mism:
        problems.append(f"{len(mism)} differing rows, first: spark {mism[0][0]} duckdb {mism[0][1]}")
    return problems


def _exact(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v
