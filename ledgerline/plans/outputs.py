"""Jobs that write tables: ingestion, exports, quarantine and the whole reporting run.

Each job writes under the output root (see sources.sinks), replaces any
earlier copy, and returns what it wrote, read back from storage.

The whole run writes the typed raw table first and reads every later step
from that written table, so the landed feed is parsed once and each later
stage starts from stored files: a lost executor redoes reads, not the
upstream computation. The clean table is likewise written once (the clean
export) and the sales reports are computed from it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_missing
from ledgerline.functions.frames import join_null_safe
from ledgerline.operators import audit, cleaning, ingest, repairs, reports, returns, star
from ledgerline.schema import CLEAN_COLUMNS, EXPORT_COLUMNS, RAW_COLUMNS
from ledgerline.sources.batches import stored_rows
from ledgerline.sources.sinks import output_path, read_table, write_and_read, write_table
from ledgerline.sources.tables import read_customer_accounts, read_order_feed, read_price_list

# Report tables written concurrently by one run.
WRITE_THREADS = 5

AUDIT_TABLES = ("quality_scorecard", "missing_profile", "rule_violations", "duplicate_report", "clean_summary")
SALES_TABLES = ("sales_kpis", "monthly_revenue", "top_customers", "region_performance", "product_performance")


def ingest_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read the feed with its declared schema and write the typed raw table, replacing any earlier copy.

    A required column that is absent or of another type fails the run before
    anything is written.
    """
    target = target or output_path(spark, "raw_orders")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    return write_and_read(raw, target)


def export_raw(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every stored line, defects included, in the fixed export column order."""
    target = target or output_path(spark, "export_raw")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    return write_and_read(raw.select(*EXPORT_COLUMNS), target)


def _export_clean(clean: DataFrame, target: str) -> DataFrame:
    # One task per month, or several for a large one, so that no month gets a file from every task.
    exported = clean.select(*EXPORT_COLUMNS).hint("rebalance", "month")
    write_table(exported, target, partition_by="month")
    return read_table(clean.sparkSession, target, exported.schema).select(*EXPORT_COLUMNS)


def export_clean(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The clean table without row_seq, partitioned by month, in the fixed export column order."""
    target = target or output_path(spark, "export_clean")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    return _export_clean(cleaning.clean_sales(raw), target)


def _write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table under its name; return the written tables as read back.

    The tables are independent, so their write jobs are submitted from a few
    threads at once and Spark schedules their tasks side by side.
    """
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = {name: pool.submit(write_and_read, df, f"{root}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _write_named(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table under its name and return (table_name, row_count) of what was read back."""
    counts = []
    for name, back in _write_tables(tables, root).items():
        counts.append(back.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def audit_tables(raw: DataFrame, clean: DataFrame, root: str) -> dict[str, DataFrame]:
    """The five audit tables. Their counts are taken once, by key and by scan, and kept under `root`."""
    counts = _write_tables({"keys": audit.key_totals(raw), "profile": audit.profile_counts(raw)}, f"{root}/audit_counts")
    return {
        "quality_scorecard": audit.scorecard_from_totals(counts["keys"]),
        "missing_profile": audit.missing_profile_from_counts(counts["profile"]),
        "rule_violations": audit.rule_violations_from_counts(counts["profile"]),
        "duplicate_report": audit.duplicate_report_from_totals(counts["keys"]),
        "clean_summary": reports.clean_summary(clean),
    }


def sales_tables(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "sales_kpis": reports.sales_kpis(clean),
        "monthly_revenue": reports.monthly_revenue(clean),
        "top_customers": reports.top_customers(clean),
        "region_performance": reports.region_performance(clean),
        "product_performance": reports.product_performance(clean),
    }


def export_quality_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five audit tables under their names; return their row counts as read back."""
    target = target or output_path(spark, "quality_report")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    return _write_named(audit_tables(raw, cleaning.clean_sales(raw), target), target)


def export_sales_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean table once and the five sales reports from it; return the reports' row counts as read back."""
    target = target or output_path(spark, "sales_report")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    clean = write_and_read(cleaning.clean_sales(raw), f"{target}/clean_orders")
    return _write_named(sales_tables(clean), target)


def quarantine_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every line cleaning removes, with all raw columns and the reason, to its own table."""
    target = target or output_path(spark, "quarantine")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    written = write_and_read(audit.quarantine(raw).select(*RAW_COLUMNS, "reason"), target)
    return written.select("row_seq", "order_id", "source_file", "reason")


def repaired_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fill gaps by the audit's remedies and write the clean table that results.

    Lines that still lack a required value go to a review table, with all raw columns.
    Both replace any earlier copy.
    """
    target = target or output_path(spark, "repaired_sales")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    filled = repairs.fill_gaps(raw, read_customer_accounts(spark, folder))
    write_table(filled.filter(is_missing()).select(*RAW_COLUMNS), f"{target}/review")
    return write_and_read(repairs.repaired_sales(filled), f"{target}/clean_orders")


def publish_passing_days(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Audit each landing day, publish the clean lines of those that pass and hold the others back.

    The audit is written first and decides. The published table is the clean table of
    all passing days together, so a line of a failed day never displaces a later copy.
    Rows of failed days are written to a held-back table, with all raw columns. A
    rerun replaces all three tables.
    """
    target = target or output_path(spark, "published_days")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    days = write_and_read(audit.daily_scorecard(raw), f"{target}/audit")
    # One row per calendar day, so this table stays small at any data size.
    verdicts = F.broadcast(days.select("landing_day", (F.col("status") == "PASS").alias("_passed")))
    judged = join_null_safe(raw.withColumn("landing_day", F.to_date("ingested_at")), verdicts, "landing_day")
    write_table(judged.filter(~F.col("_passed")).select(*RAW_COLUMNS), f"{target}/held_back")
    survivors = cleaning.keep_valid(cleaning.drop_incomplete(judged.filter("_passed")))
    published = write_and_read(cleaning.dedupe_first(survivors).select(*CLEAN_COLUMNS, "landing_day"), f"{target}/clean_orders")
    counts = published.groupBy("landing_day").agg(F.count(F.lit(1)).alias("_published"))
    return join_null_safe(days, counts, "landing_day").select(
        "landing_day", "total_records", "clean_records", "quality_score", "status",
        F.coalesce("_published", F.lit(0)).cast("bigint").alias("published_rows"),
    )


def match_returns(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Match returns to earlier sales, and write the matches and the clean table net of them."""
    target = target or output_path(spark, "returns")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    clean = cleaning.clean_sales(raw)
    matches = write_and_read(returns.match_returns(raw, clean), f"{target}/matches")
    write_table(returns.net_of_returns(clean, matches), f"{target}/net_orders")
    return matches


def sales_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write clean sales as a fact table with customer, product and region tables; return them joined.

    The keys of customers, products and regions are kept in tables that only grow, so
    a rerun over a longer feed keeps every key given before. All other tables are
    replaced, and thus show the present segment, home region, category and list price.
    Two runs must not write to one target at the same time.
    """
    target = target or output_path(spark, "sales_star")
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    clean = write_and_read(cleaning.clean_sales(raw), f"{target}/clean_orders")
    accounts = read_customer_accounts(spark, folder).select("customer_id", "segment", "home_region")
    known = {
        "customer_id": accounts,
        "product": read_price_list(spark, folder).select("product", "category", "list_price"),
        "region": accounts.select(F.col("home_region").alias("region")),
    }
    dimensions = {}
    for member, about in known.items():
        found = star.members(clean, member, about)
        path, schema = f"{target}/keys/{member}", star.key_schema(member)
        star.new_keys(found, member, stored_rows(spark, path, schema)).write.mode("append").parquet(path)
        keyed = stored_rows(spark, path, schema).join(found, member)
        dimensions[member] = write_and_read(keyed, f"{target}/{member.removesuffix('_id')}")
    facts = star.facts(clean, dimensions).hint("rebalance", "month")
    return star.joined(write_and_read(facts, f"{target}/sales", partition_by="month"), dimensions)


def run_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole reporting run; returns raw rows, clean rows and the audit's quality score.

    Steps: ingest to the typed raw table; raw export; the five audit tables;
    the clean export partitioned by month; the five sales tables from it.
    Every output is replaced on a rerun.
    """
    root = target or output_path(spark, "run")
    raw = write_and_read(ingest.typed_raw(read_order_feed(spark, folder)), f"{root}/raw_orders")
    write_table(raw.select(*EXPORT_COLUMNS), f"{root}/export_raw")
    clean_written = cleaning.clean_sales(raw)
    clean = _export_clean(clean_written, f"{root}/export_clean")
    reports_out = {f"quality_report/{k}": v for k, v in audit_tables(raw, clean, root).items()}
    reports_out.update({f"sales_report/{k}": v for k, v in sales_tables(clean).items()})
    _write_tables(reports_out, root)
    card = read_table(spark, f"{root}/quality_report/quality_scorecard")
    raw_rows = read_table(spark, f"{root}/raw_orders").select(F.count(F.lit(1))).scalar()
    clean_rows = clean.select(F.count(F.lit(1))).scalar()
    return card.select(
        raw_rows.alias("raw_rows"),
        clean_rows.alias("clean_rows"),
        F.col("quality_score"),
    )

