"""The data-quality audit over the typed raw order table.

All counts are taken over stored rows, repeated deliveries included, and
every percentage divides by the raw row count.

Duplicate counting never sorts whole key groups. Surplus rows are "rows minus
distinct keys", taken from a hash aggregate on the duplicate key that
pre-aggregates on the map side, so a key held by a large share of the table
shuffles as one partial row per task. Where a per-row flag is needed, the
first row of each key is found the same way and matched back by `row_seq`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    is_invalid,
    is_missing,
    is_valid_for_sale,
    pct_1dp,
    price_missing,
    status_when,
)
from ledgerline.functions.frames import join_null_safe
from ledgerline.functions.rules import (
    DUPLICATE_CHECKS,
    INVALID_RULES,
    MISSING_CHECKS,
    catalogue_rows,
)
from ledgerline.llm.membership import likely
from ledgerline.operators.cleaning import dedupe_first, drop_incomplete, keep_valid
from ledgerline.schema import DUP_KEY, ORDER_FEED_SCHEMA

PASS_THRESHOLD = 80.0


# Copies of one line are regenerated in blocks of at most this many rows, so
# no task holds a large array and a line delivered very many times is
# expanded by many tasks.
COPY_BLOCK = 100_000

# Numbers that one task counts when looking for lines that share theirs.
LINES_A_TASK = 500_000


def expand_copies(df: DataFrame, count_col: str, block: int = COPY_BLOCK) -> DataFrame:
    """One row per unit of `count_col` (rows with a count of 0 vanish), other columns repeated.

    Counts up to `block` expand in place. Larger counts are first cut into
    blocks, the block rows are spread over tasks, and each block expands
    there, so the work and memory for one huge count are shared.
    """
    n = F.col(count_col).cast("bigint")
    one = F.lit(1).cast("bigint")
    rest = [c for c in df.columns if c != count_col]
    small = df.filter((n > 0) & (n <= block)).select(*rest, F.explode(F.sequence(one, n)).alias("_unit"))
    last_block = ((n - one) / F.lit(block)).cast("bigint")
    blocks = (
        df.filter(n > block)
        .select(*rest, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_block"))
        # An explicit partition count keeps adaptive execution from merging
        # these few, small block rows back into one task.
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block", *rest)
    )
    block_size = F.least(F.lit(block).cast("bigint"), F.col("_n") - F.col("_block") * F.lit(block))
    big = blocks.select(*rest, F.explode(F.sequence(one, block_size)).alias("_unit"))
    return small.unionByName(big).drop("_unit")


def quality_flags(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """Flag every stored row as missing, invalid, duplicate on `keys`, duplicate on order_id.

    The first row of a key group is the one with the smallest row_seq; of
    identical copies sharing that row_seq exactly one counts as first.

    Plan: the smallest row_seq of each key comes from a map-side-combined
    aggregate, that of each order_id from the per-key table (a key group never
    spans two order ids). The stored rows and these firsts are stacked and
    aggregated once by row_seq, so the lines are shuffled once and joined with
    nothing. Rows sharing a row_seq are identical, so a line delivered many
    times becomes one row with a count. Each line is then expanded back to its
    copies: one copy takes the line's own flags, the others are duplicates.
    """
    key_first = raw.groupBy(*keys).agg(F.min("row_seq").alias("row_seq"))
    order_first = key_first.groupBy("order_id").agg(F.min("row_seq").alias("row_seq"))
    no = F.lit(False)
    stacked = (
        raw.select("row_seq", is_missing().alias("is_missing"), is_invalid().alias("is_invalid"), F.lit(1).alias("_n"), no.alias("_on_key"), no.alias("_on_order"))
        .unionByName(key_first.select("row_seq", no.alias("is_missing"), no.alias("is_invalid"), F.lit(0).alias("_n"), F.lit(True).alias("_on_key"), no.alias("_on_order")))
        .unionByName(order_first.select("row_seq", no.alias("is_missing"), no.alias("is_invalid"), F.lit(0).alias("_n"), no.alias("_on_key"), F.lit(True).alias("_on_order")))
    )
    joined = stacked.groupBy("row_seq").agg(
        F.sum("_n").alias("_copies"), *(F.bool_or(x).alias(x) for x in ("is_missing", "is_invalid", "_on_key", "_on_order"))
    )
    on_key, on_order = F.col("_on_key"), F.col("_on_order")
    variants = F.array(
        F.struct(
            (~on_key).alias("is_duplicate"),
            (~on_order).alias("is_duplicate_order_id"),
            F.lit(1).cast("bigint").alias("n"),
        ),
        F.struct(
            F.lit(True).alias("is_duplicate"),
            F.lit(True).alias("is_duplicate_order_id"),
            (F.col("_copies") - 1).alias("n"),
        ),
    )
    per_variant = joined.select("row_seq", "is_missing", "is_invalid", F.inline(variants))
    return expand_copies(per_variant, "n").select(
        "row_seq", "is_missing", "is_invalid", "is_duplicate", "is_duplicate_order_id"
    )


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), F.count_if(is_missing()).alias("_missing"), F.count_if(is_invalid()).alias("_invalid")]


def _key_counts(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """Rows, missing rows and invalid rows per value of the duplicate key."""
    return raw.groupBy(*keys).agg(*_counts())


def quality_scorecard(raw: DataFrame, keys=DUP_KEY, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """One row: total, missing, invalid and surplus duplicate rows, the clean count and score.

    clean_records subtracts three overlapping counts, so a row with two
    defects is subtracted twice and the count can go negative; it is the
    audit's own figure, not the size of the clean table.
    """
    totals = _key_counts(raw, keys).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum("_invalid"), F.lit(0)).cast("bigint").alias("invalid_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return scorecard_from_totals(totals, threshold)


def scorecard_from_counts(counts: DataFrame, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """Add clean_records, quality_score and status to total/missing/invalid/duplicate counts."""
    clean = (
        F.col("total_records") - F.col("missing_rows") - F.col("invalid_rows") - F.col("duplicate_rows")
    )
    score = pct_1dp(clean, "total_records")
    return counts.select(
        "total_records",
        "missing_rows",
        "invalid_rows",
        "duplicate_rows",
        clean.cast("bigint").alias("clean_records"),
        score.alias("quality_score"),
        status_when(F.coalesce(score >= threshold, F.lit(False)), "PASS", "FAIL").alias("status"),
    )


def profile_counts(raw: DataFrame, checks=MISSING_CHECKS, rules=INVALID_RULES) -> DataFrame:
    """One row from one scan: the total, rows missing each required column and rows breaking each rule."""
    missing = [price_missing(c.column) if c.column == "unit_price" else F.col(c.column).isNull() for c in checks]
    return raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(x).alias(f"_missing{i}") for i, x in enumerate(missing)],
        *[F.count_if(F.coalesce(r.predicate(), F.lit(False))).alias(f"_broken{i}") for i, r in enumerate(rules)],
    )


def missing_profile(raw: DataFrame, checks=MISSING_CHECKS) -> DataFrame:
    """Null count and share per required column, with severity, impact, action and status."""
    return missing_profile_from_counts(profile_counts(raw, checks, ()), checks)


def missing_profile_from_counts(counts: DataFrame, checks=MISSING_CHECKS) -> DataFrame:
    """The missing-value profile of a row of `profile_counts`."""
    rows = catalogue_rows(
        counts,
        [
            {
                "column_name": c.column,
                "missing_count": F.col(f"_missing{i}"),
                "severity": c.severity,
                "impact": c.impact,
                "action": c.action,
            }
            for i, c in enumerate(checks)
        ],
    )
    return rows.select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        pct_1dp("missing_count", "_total").alias("missing_pct"),
        "severity",
        "impact",
        "action",
        status_when(F.col("missing_count") > 0, "FAIL", "PASS").alias("status"),
    )


def rule_violations(raw: DataFrame, rules=INVALID_RULES) -> DataFrame:
    """Rows breaking each validity rule; a row breaking several counts under each."""
    return rule_violations_from_counts(profile_counts(raw, (), rules), rules)


def rule_violations_from_counts(counts: DataFrame, rules=INVALID_RULES) -> DataFrame:
    """The violation report of a row of `profile_counts`."""
    rows = catalogue_rows(
        counts,
        [
            {"rule": r.name, "violation_count": F.col(f"_broken{i}"), "severity": r.severity, "action": r.action}
            for i, r in enumerate(rules)
        ],
    )
    return rows.select(
        "rule",
        F.col("violation_count").cast("bigint").alias("violation_count"),
        pct_1dp("violation_count", "_total").alias("violation_pct"),
        "severity",
        "action",
    )


def key_totals(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """One row: total, missing and invalid rows, distinct duplicate keys and distinct order ids.

    Distinct order ids are counted from the per-key table, which is already
    reduced, instead of shuffling the raw rows a second time.
    """
    counts = ("_rows", "_missing", "_invalid")
    per_order = _key_counts(raw, keys).groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in counts], F.count(F.lit(1)).alias("_keys")
    )
    sums = zip((*counts, "_keys"), ("total_records", "missing_rows", "invalid_rows", "distinct_keys"))
    return per_order.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for c, name in sums],
        F.count(F.lit(1)).alias("distinct_order_ids"),
    )


def scorecard_from_totals(totals: DataFrame, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """The scorecard of a row of `key_totals`."""
    surplus = (F.col("total_records") - F.col("distinct_keys")).cast("bigint")
    return scorecard_from_counts(totals.withColumn("duplicate_rows", surplus), threshold)


def duplicate_report(raw: DataFrame, keys=DUP_KEY, checks=DUPLICATE_CHECKS) -> DataFrame:
    """Surplus rows on the duplicate key and on order_id alone, with share, action and status."""
    return duplicate_report_from_totals(key_totals(raw, keys), checks)


def duplicate_report_from_totals(counts: DataFrame, checks=DUPLICATE_CHECKS) -> DataFrame:
    """The duplicate report of a row of `key_totals`."""
    surplus = {
        "key": F.col("total_records") - F.col("distinct_keys"),
        "order_id": F.col("total_records") - F.col("distinct_order_ids"),
    }
    rows = catalogue_rows(
        counts,
        [
            {
                "check_type": c.name,
                "duplicate_count": surplus[c.scope],
                "severity": c.severity,
                "action": c.action,
            }
            for c in checks
        ],
        keep=["total_records"],
    )
    return rows.select(
        "check_type",
        F.col("duplicate_count").cast("bigint").alias("duplicate_count"),
        pct_1dp("duplicate_count", "total_records").alias("duplicate_pct"),
        "severity",
        "action",
        status_when(F.col("duplicate_count") > 0, "WARN", "PASS").alias("status"),
    )


def null_cooccurrence(raw: DataFrame) -> DataFrame:
    """How the three required-column gaps combine, with the invalid rows of each combination."""
    return raw.groupBy(
        F.col("customer_id").isNull().alias("customer_missing"),
        price_missing("unit_price").alias("price_missing"),
        F.col("region").isNull().alias("region_missing"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_invalid()).alias("invalid_rows"),
    )


def _first_rows_per(raw: DataFrame, by: str, keys=DUP_KEY) -> DataFrame:
    """Count of key-group first rows falling in each value of `by`."""
    firsts = dedupe_first(raw.select("row_seq", *keys, by), keys)
    return firsts.groupBy(by).agg(F.count(F.lit(1)).alias("_first_rows"))


def monthly_quality_scorecard(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """The scorecard per order month; duplicates are judged across the whole feed.

    A month's duplicate rows are its rows minus the key-group first rows that
    fall in it, so the per-month counts add up to the whole-feed scorecard.
    """
    per_month = raw.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_missing()).alias("missing_rows"),
        F.count_if(is_invalid()).alias("invalid_rows"),
    )
    counts = join_null_safe(per_month, _first_rows_per(raw, "month", keys), "month").withColumn(
        "duplicate_rows",
        (F.col("total_records") - F.coalesce(F.col("_first_rows"), F.lit(0))).cast("bigint"),
    )
    return _grouped_scorecard(counts, "month")


def daily_scorecard(raw: DataFrame, keys=DUP_KEY, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """The scorecard of each landing day's lines alone, with its status; duplicates count only within the day."""
    per_key = raw.withColumn("landing_day", F.to_date("ingested_at")).groupBy("landing_day", *keys).agg(*_counts())
    per_day = per_key.groupBy("landing_day").agg(
        F.sum("_rows").alias("total_records"),
        F.sum("_missing").alias("missing_rows"),
        F.sum("_invalid").alias("invalid_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("duplicate_rows"),
    )
    passed = F.coalesce(F.col("quality_score") >= threshold, F.lit(False))
    return _grouped_scorecard(per_day, "landing_day").withColumn("status", status_when(passed, "PASS", "FAIL"))


def _grouped_scorecard(counts: DataFrame, by: str) -> DataFrame:
    """Scorecard columns for per-group counts (no pass/fail per group)."""
    clean = F.col("total_records") - F.col("missing_rows") - F.col("invalid_rows") - F.col("duplicate_rows")
    return counts.select(
        by,
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("missing_rows").cast("bigint").alias("missing_rows"),
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        clean.cast("bigint").alias("clean_records"),
        pct_1dp(clean, "total_records").alias("quality_score"),
    )


def quality_by_source_file(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """Defect counts and landing window per source file, to find a bad delivery."""
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_missing()).alias("missing_rows"),
        F.count_if(is_invalid()).alias("invalid_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    counts = join_null_safe(per_file, _first_rows_per(raw, "source_file", keys), "source_file")
    return counts.select(
        "source_file",
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("missing_rows").cast("bigint").alias("missing_rows"),
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
        (F.col("total_records") - F.coalesce(F.col("_first_rows"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        "first_ingested_at",
        "last_ingested_at",
    )


def duplicate_order_ids(raw: DataFrame) -> DataFrame:
    """Each order_id held by two or more stored rows, for the double-billing check."""
    return (
        raw.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.min("row_seq").alias("first_row_seq"),
            F.max("row_seq").alias("last_row_seq"),
        )
        .filter(F.col("occurrences") >= 2)
    )


def duplicate_key_groups(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """Each duplicate-key group with two or more rows, the row cleaning keeps, and how many differ.

    A row differs when its order_date, region, discount or status is not that
    of the kept row (null equals null). Rows are first counted per key and
    attribute tuple; the tuple with the smallest row_seq is the kept row's, so
    the rows that differ are the group's rows minus that tuple's, with no join.
    """
    attrs = ["order_date", "region", "discount", "status"]
    per_tuple = raw.groupBy(*keys, *attrs).agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_seq").alias("_first")
    )
    per_key = per_tuple.groupBy(*keys).agg(
        F.sum("_n").alias("occurrences"),
        F.min("_first").alias("kept_row_seq"),
        F.min_by("_n", "_first").alias("_same_as_kept"),
    )
    return per_key.filter(F.col("occurrences") >= 2).select(
        *keys,
        F.col("occurrences").cast("bigint").alias("occurrences"),
        "kept_row_seq",
        (F.col("occurrences") - F.col("_same_as_kept")).cast("bigint").alias("differing_rows"),
    )


def _may_recur(rows: DataFrame, line: Column) -> DataFrame:
    """The rows whose `line`, a bigint, may occur again; none that does is lost.

    The numbers are counted alone, in as many tasks as the table's length asks
    for. Two filters of fixed size then tell which rows may share theirs, so no
    whole row is moved for it.
    """
    tasks = rows.count() // LINES_A_TASK + 1
    marked = rows.withColumns({"_line": line, "_inverse": F.bitwise_not(line)})
    counted = marked.select("_line").repartition(tasks, "_line").groupBy("_line").agg(F.count(F.lit(1)).alias("_n"))
    again = counted.filter(F.col("_n") >= 2).select("_line", F.bitwise_not("_line").alias("_inverse"))
    for key in ("_line", "_inverse"):
        marked = likely(marked, again, key)
    return marked.select(*rows.columns)


def exact_redeliveries(feed: DataFrame) -> DataFrame:
    """Groups of stored rows identical in every column (as stored), with their copy count.

    Grouping compares nulls as equal and NaN as equal to NaN. Identical rows
    share their row_seq, so only rows whose row_seq may occur again are grouped,
    and memory follows the redelivered rows, not the feed.
    """
    cols = [f.name for f in ORDER_FEED_SCHEMA.fields]
    return (
        _may_recur(feed, F.coalesce("row_seq", F.lit(-1).cast("bigint")))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("row_seq", "source_file", "ingested_at", "copies")
    )


def quarantine(raw: DataFrame, keys=DUP_KEY) -> DataFrame:
    """Every stored row cleaning removes, with the first step that removed it.

    'missing' and 'invalid' are decided row by row. Among the survivors of
    both filters, a line alone on its key stays. Of the others, identical copies
    are counted per line by a map-side-combined aggregate; each key keeps its
    line with the smallest row_seq, and every other copy is quarantined as
    'duplicate', regenerated in spread blocks so a line delivered very many
    times is not expanded by one task.
    """
    missing = is_missing()
    reason = (
        F.when(missing, F.lit("missing"))
        .when(~is_valid_for_sale(), F.lit("invalid"))
        .otherwise(F.lit(None))
    )
    filtered_out = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    columns = raw.columns
    shared = _may_recur(keep_valid(drop_incomplete(raw)), F.xxhash64(*keys))
    lines = shared.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = lines.groupBy(*keys).agg(F.min("row_seq").alias("row_seq")).select("row_seq", F.lit(1).alias("_kept"))
    surplus = lines.join(kept, "row_seq", "left").select(
        *columns, (F.col("_copies") - F.coalesce(F.col("_kept"), F.lit(0))).alias("_n")
    )
    duplicates = expand_copies(surplus, "_n").withColumn("reason", F.lit("duplicate"))
    return filtered_out.unionByName(duplicates)
