"""Independent statements of what each query returns, as DuckDB SQL.

They run over the stored tables registered as views `order_feed`,
`customer_accounts` and `price_list`, and use plain window functions and
joins with none of the Spark-side plan choices, so comparing the two catches
mistakes in either. Each constant is named for the result it computes.
"""

from __future__ import annotations

# count_if is wrapped in coalesce(..., 0) throughout: over no rows DuckDB returns NULL.

# Typed raw lines: calendar date, NaN price as null, exact revenue, month.
RAW_CTE = """
feed AS (
    SELECT * REPLACE (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price)
    FROM order_feed
),
raw AS (
    SELECT row_seq, order_id, CAST(order_date AS DATE) AS order_date, customer_id, product, region,
           quantity, unit_price, discount, status, ingested_at, source_file,
           CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))
                * (1 - CAST(discount AS DECIMAL(7,2))) AS DOUBLE) AS revenue,
           strftime(CAST(order_date AS DATE), '%Y-%m') AS month,
           (customer_id IS NULL OR unit_price IS NULL OR region IS NULL) AS is_missing,
           (coalesce(quantity <= 0, false) OR coalesce(unit_price < 0, false)) AS is_invalid
    FROM feed
)"""

# Clean lines: drop incomplete, keep valid, first row_seq per duplicate key.
CLEAN_CTE = (
    RAW_CTE
    + """,
survivors AS (
    SELECT * FROM raw
    WHERE NOT is_missing AND quantity > 0 AND unit_price > 0
),
clean AS (
    SELECT row_seq, order_id, order_date, customer_id, product, region, quantity, unit_price,
           discount, status, revenue, month
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, customer_id, product, quantity, unit_price ORDER BY row_seq) AS rn
        FROM survivors
    ) WHERE rn = 1
),
total AS (SELECT sum(CAST(revenue AS DECIMAL(30,4))) AS t FROM clean)"""
)


def _pct(part: str, whole: str) -> str:
    """100 x part / whole, half-to-even at 1 dp, null when whole is 0."""
    return (
        f"(round_even(CAST({part} AS DOUBLE) * 1000.0 / CAST(NULLIF({whole}, 0) AS DOUBLE), 0) / 10.0)"
    )


def _money(expr: str) -> str:
    return f"sum(CAST({expr} AS DECIMAL(30,4)))"


QUALITY_FLAGS = f"""WITH {RAW_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY row_seq) AS copy_no FROM raw
)
SELECT row_seq, is_missing, is_invalid,
       row_number() OVER (PARTITION BY order_id, customer_id, product, quantity, unit_price
                          ORDER BY row_seq, copy_no) > 1 AS is_duplicate,
       row_number() OVER (PARTITION BY order_id ORDER BY row_seq, copy_no) > 1 AS is_duplicate_order_id
FROM numbered"""

QUALITY_SCORECARD = f"""WITH {RAW_CTE},
c AS (
    SELECT count(*) AS total_records,
           CAST(coalesce(count_if(is_missing), 0) AS BIGINT) AS missing_rows,
           CAST(coalesce(count_if(is_invalid), 0) AS BIGINT) AS invalid_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product, quantity,
                                                            unit_price FROM raw)) AS duplicate_rows
    FROM raw
)
SELECT total_records, missing_rows, invalid_rows, CAST(duplicate_rows AS BIGINT) AS duplicate_rows,
       CAST(total_records - missing_rows - invalid_rows - duplicate_rows AS BIGINT) AS clean_records,
       {_pct("total_records - missing_rows - invalid_rows - duplicate_rows", "total_records")} AS quality_score,
       CASE WHEN {_pct("total_records - missing_rows - invalid_rows - duplicate_rows", "total_records")} >= 80
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM c"""

MISSING_PROFILE = f"""WITH {RAW_CTE},
c AS (
    SELECT count(*) AS n,
           coalesce(count_if(customer_id IS NULL), 0) AS c1, coalesce(count_if(unit_price IS NULL), 0) AS c2,
           coalesce(count_if(region IS NULL), 0) AS c3
    FROM raw
),
r AS (
    SELECT 'customer_id' AS column_name, c1 AS k, n, 'Revenue attribution lost' AS impact,
           'Lookup from CRM / flag for review' AS action FROM c
    UNION ALL
    SELECT 'unit_price', c2, n, 'Revenue calc impossible', 'Impute median or exclude' FROM c
    UNION ALL
    SELECT 'region', c3, n, 'Regional analysis skewed', 'Geo-code from customer address' FROM c
)
SELECT column_name, CAST(k AS BIGINT) AS missing_count, {_pct("k", "n")} AS missing_pct,
       'HIGH' AS severity, impact, action, CASE WHEN k > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM r"""

RULE_VIOLATIONS = f"""WITH {RAW_CTE},
c AS (
    SELECT count(*) AS n, coalesce(count_if(quantity <= 0), 0) AS c1, coalesce(count_if(quantity = 0), 0) AS c2,
           coalesce(count_if(unit_price < 0), 0) AS c3
    FROM raw
),
r AS (
    SELECT 'Negative Quantity' AS rule, c1 AS k, n, 'HIGH' AS severity,
           'Remove or reclassify as returns' AS action FROM c
    UNION ALL SELECT 'Zero Quantity', c2, n, 'MEDIUM', 'Verify if sample/gift; remove if error' FROM c
    UNION ALL SELECT 'Negative Unit Price', c3, n, 'HIGH', 'Correct pricing data or remove' FROM c
)
SELECT rule, CAST(k AS BIGINT) AS violation_count, {_pct("k", "n")} AS violation_pct, severity, action
FROM r"""

DUPLICATE_REPORT = f"""WITH {RAW_CTE},
c AS (
    SELECT count(*) AS n,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product, quantity,
                                                            unit_price FROM raw)) AS d1,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw)) AS d2
    FROM raw
),
r AS (
    SELECT 'Exact Row Duplicates' AS check_type, d1 AS k, n,
           'Remove duplicates; keep first occurrence' AS action FROM c
    UNION ALL SELECT 'Duplicate Order IDs', d2, n, 'Investigate – possible double-billing' FROM c
)
SELECT check_type, CAST(k AS BIGINT) AS duplicate_count, {_pct("k", "n")} AS duplicate_pct,
       'MEDIUM' AS severity, action, CASE WHEN k > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM r"""

NULL_COOCCURRENCE = f"""WITH {RAW_CTE}
SELECT customer_id IS NULL AS customer_missing, unit_price IS NULL AS price_missing,
       region IS NULL AS region_missing, count(*) AS rows, CAST(coalesce(count_if(is_invalid), 0) AS BIGINT) AS invalid_rows
FROM raw GROUP BY ALL"""

_FLAGGED_CTE = f"""{RAW_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY row_seq) AS copy_no FROM raw),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product, quantity, unit_price
                                 ORDER BY row_seq, copy_no) > 1 AS is_duplicate
    FROM numbered
)"""

MONTHLY_QUALITY_SCORECARD = f"""WITH {_FLAGGED_CTE},
c AS (
    SELECT month, count(*) AS t, CAST(coalesce(count_if(is_missing), 0) AS BIGINT) AS m,
           CAST(coalesce(count_if(is_invalid), 0) AS BIGINT) AS i, CAST(coalesce(count_if(is_duplicate), 0) AS BIGINT) AS d
    FROM flagged GROUP BY month
)
SELECT month, t AS total_records, m AS missing_rows, i AS invalid_rows, d AS duplicate_rows,
       CAST(t - m - i - d AS BIGINT) AS clean_records, {_pct("t - m - i - d", "t")} AS quality_score
FROM c"""

QUALITY_BY_SOURCE_FILE = f"""WITH {_FLAGGED_CTE}
SELECT source_file, count(*) AS total_records, CAST(coalesce(count_if(is_missing), 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(count_if(is_invalid), 0) AS BIGINT) AS invalid_rows,
       CAST(coalesce(count_if(is_duplicate), 0) AS BIGINT) AS duplicate_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM flagged GROUP BY source_file"""

DUPLICATE_ORDER_IDS = f"""WITH {RAW_CTE}
SELECT order_id, count(*) AS occurrences, count(DISTINCT customer_id) AS distinct_customers,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM raw GROUP BY order_id HAVING count(*) >= 2"""

DUPLICATE_KEY_GROUPS = f"""WITH {RAW_CTE},
g AS (
    SELECT order_id, customer_id, product, quantity, unit_price, count(*) AS occurrences,
           min(row_seq) AS kept_row_seq
    FROM raw GROUP BY ALL HAVING count(*) >= 2
),
kept AS (
    SELECT DISTINCT g.*, r.order_date AS k_date, r.region AS k_region, r.discount AS k_discount,
           r.status AS k_status
    FROM g JOIN raw r ON r.row_seq = g.kept_row_seq
)
SELECT k.order_id, k.customer_id, k.product, k.quantity, k.unit_price, k.occurrences, k.kept_row_seq,
       CAST(coalesce(count_if(r.order_date IS DISTINCT FROM k.k_date OR r.region IS DISTINCT FROM k.k_region
                     OR r.discount IS DISTINCT FROM k.k_discount OR r.status IS DISTINCT FROM k.k_status), 0)
            AS BIGINT) AS differing_rows
FROM kept k JOIN raw r
  ON r.order_id IS NOT DISTINCT FROM k.order_id AND r.customer_id IS NOT DISTINCT FROM k.customer_id
 AND r.product IS NOT DISTINCT FROM k.product AND r.quantity IS NOT DISTINCT FROM k.quantity
 AND r.unit_price IS NOT DISTINCT FROM k.unit_price
GROUP BY k.order_id, k.customer_id, k.product, k.quantity, k.unit_price, k.occurrences, k.kept_row_seq"""

EXACT_REDELIVERIES = """SELECT row_seq, source_file, ingested_at, count(*) AS copies
FROM order_feed GROUP BY ALL HAVING count(*) >= 2"""

_RAW_ORDER_COLUMNS = (
    "row_seq, order_id, order_date, customer_id, product, region, quantity, unit_price, discount, status"
)

DERIVE_COLUMNS = f"WITH {RAW_CTE} SELECT row_seq, revenue, month FROM raw"

DROP_INCOMPLETE = f"WITH {RAW_CTE} SELECT {_RAW_ORDER_COLUMNS} FROM raw WHERE NOT is_missing"

KEEP_VALID = f"WITH {RAW_CTE} SELECT {_RAW_ORDER_COLUMNS} FROM raw WHERE quantity > 0 AND unit_price > 0"

DEDUPE_FIRST = f"""WITH {RAW_CTE}
SELECT {_RAW_ORDER_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product, quantity, unit_price
                                 ORDER BY row_seq) AS rn
    FROM raw
) WHERE rn = 1"""

CLEAN_SALES = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEAN_SUMMARY = f"""WITH {CLEAN_CTE}
SELECT count(*) AS clean_rows, CAST(coalesce({_money("revenue")}, 0) AS DOUBLE) AS total_revenue,
       CAST({_money("revenue")} AS DOUBLE) / NULLIF(count(*), 0) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers, min(order_date) AS first_date,
       max(order_date) AS last_date
FROM clean"""

SALES_KPIS = f"""WITH {CLEAN_CTE},
per_region AS (SELECT region, {_money("revenue")} AS r FROM clean GROUP BY region)
SELECT CAST(coalesce((SELECT t FROM total), 0) AS DOUBLE) AS total_revenue,
       (SELECT count(*) FROM clean) AS total_orders,
       CAST((SELECT t FROM total) AS DOUBLE) / NULLIF((SELECT count(*) FROM clean), 0) AS avg_order_value,
       (SELECT region FROM per_region ORDER BY r DESC, region LIMIT 1) AS top_region"""

MONTHLY_REVENUE = f"""WITH {CLEAN_CTE}
SELECT month, CAST(round_even({_money("revenue")}, 0) AS DOUBLE) AS revenue
FROM clean GROUP BY month ORDER BY month"""

TOP_CUSTOMERS = f"""WITH {CLEAN_CTE},
per_customer AS (SELECT customer_id, {_money("revenue")} AS r FROM clean GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY r DESC, customer_id) AS rank, customer_id,
       CAST(round_even(r, 0) AS DOUBLE) AS revenue, {_pct("r", "(SELECT t FROM total)")} AS share_pct
FROM per_customer ORDER BY r DESC, customer_id LIMIT 10"""

REGION_PERFORMANCE = f"""WITH {CLEAN_CTE},
g AS (SELECT region, {_money("revenue")} AS r, count(*) AS n FROM clean GROUP BY region)
SELECT region, CAST(round_even(r, 0) AS DOUBLE) AS revenue, n AS orders,
       round_even(CAST(r AS DOUBLE) / n, 0) AS avg_order_value,
       {_pct("r", "(SELECT t FROM total)")} AS share_pct
FROM g ORDER BY r DESC, region"""

PRODUCT_PERFORMANCE = f"""WITH {CLEAN_CTE},
g AS (SELECT product, {_money("revenue")} AS r, CAST(sum(quantity) AS BIGINT) AS u FROM clean GROUP BY product)
SELECT product, CAST(round_even(r, 0) AS DOUBLE) AS revenue, u AS units,
       {_pct("r", "(SELECT t FROM total)")} AS share_pct
FROM g ORDER BY r DESC, product"""

REVENUE_BY_STATUS = f"""WITH {CLEAN_CTE}
SELECT status, CAST({_money("revenue")} AS DOUBLE) AS revenue, count(*) AS orders,
       {_pct(_money("revenue"), "(SELECT t FROM total)")} AS share_pct
FROM clean GROUP BY status"""

REVENUE_BY_MONTH_REGION = f"""WITH {CLEAN_CTE}
SELECT month, region, CAST({_money("revenue")} AS DOUBLE) AS revenue, count(*) AS orders
FROM clean GROUP BY month, region"""

REVENUE_ROLLUP_REGION_PRODUCT = f"""WITH {CLEAN_CTE}
SELECT region, product, CAST(coalesce({_money("revenue")}, 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM clean GROUP BY ROLLUP (region, product)"""

TOP_PRODUCTS_PER_REGION = f"""WITH {CLEAN_CTE},
g AS (SELECT region, product, {_money("revenue")} AS r FROM clean GROUP BY region, product)
SELECT region, rank, product, revenue FROM (
    SELECT region, row_number() OVER (PARTITION BY region ORDER BY r DESC, product) AS rank, product,
           CAST(r AS DOUBLE) AS revenue
    FROM g
) WHERE rank <= 3"""

TOP_CUSTOMERS_PER_MONTH = f"""WITH {CLEAN_CTE},
g AS (SELECT month, customer_id, {_money("revenue")} AS r FROM clean GROUP BY month, customer_id),
m AS (SELECT month, {_money("revenue")} AS mt FROM clean GROUP BY month)
SELECT month, rank, customer_id, revenue, month_share_pct FROM (
    SELECT g.month, row_number() OVER (PARTITION BY g.month ORDER BY r DESC, customer_id) AS rank,
           customer_id, CAST(r AS DOUBLE) AS revenue, {_pct("r", "mt")} AS month_share_pct
    FROM g JOIN m ON g.month IS NOT DISTINCT FROM m.month
) WHERE rank <= 5"""

CUSTOMER_REVENUE_RANKING = f"""WITH {CLEAN_CTE},
g AS (SELECT customer_id, {_money("revenue")} AS r FROM clean GROUP BY customer_id)
SELECT customer_id, CAST(r AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY r DESC, customer_id) AS rank,
       CAST(sum(r) OVER (ORDER BY r DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE) * 100.0 AS cumulative_share_pct
FROM g"""

MONTHLY_GROWTH = f"""WITH {CLEAN_CTE},
g AS (SELECT month, {_money("revenue")} AS r FROM clean GROUP BY month)
SELECT g.month, CAST(g.r AS DOUBLE) AS revenue, CAST(p.r AS DOUBLE) AS prev_revenue,
       100.0 * (CAST(g.r - p.r AS DOUBLE) / CAST(NULLIF(p.r, 0) AS DOUBLE)) AS growth_pct
FROM g LEFT JOIN g p
  ON p.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

CUMULATIVE_MONTHLY_REVENUE = f"""WITH {CLEAN_CTE},
g AS (SELECT month, {_money("revenue")} AS r FROM clean GROUP BY month)
SELECT month, CAST(r AS DOUBLE) AS revenue,
       CAST(sum(r) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month) AS DOUBLE) AS year_to_date
FROM g"""

DAILY_REVENUE = f"""WITH {CLEAN_CTE}
SELECT order_date, CAST({_money("revenue")} AS DOUBLE) AS revenue, count(*) AS orders,
       count(DISTINCT order_id) AS distinct_orders
FROM clean GROUP BY order_date"""

CUSTOMER_ORDER_SPAN = f"""WITH {CLEAN_CTE}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST({_money("revenue")} AS DOUBLE) AS revenue
FROM clean GROUP BY customer_id"""

REGION_SHARE_BY_MONTH = f"""WITH {CLEAN_CTE},
g AS (SELECT month, region, {_money("revenue")} AS r FROM clean GROUP BY month, region),
m AS (SELECT month, {_money("revenue")} AS mt FROM clean GROUP BY month)
SELECT g.month, region, CAST(r AS DOUBLE) AS revenue, {_pct("r", "mt")} AS share_pct
FROM g JOIN m ON g.month IS NOT DISTINCT FROM m.month"""

REVENUE_RECONCILIATION = f"""WITH {CLEAN_CTE},
r AS (SELECT month, count(*) AS raw_rows, coalesce({_money("revenue")}, 0) AS rr FROM raw GROUP BY month),
c AS (SELECT month, count(*) AS clean_rows, {_money("revenue")} AS cr FROM clean GROUP BY month)
SELECT r.month, raw_rows, coalesce(clean_rows, 0) AS clean_rows, CAST(rr AS DOUBLE) AS raw_revenue,
       CAST(coalesce(cr, 0) AS DOUBLE) AS clean_revenue, CAST(rr - coalesce(cr, 0) AS DOUBLE) AS removed_revenue
FROM r LEFT JOIN c ON r.month IS NOT DISTINCT FROM c.month"""

TOP_REGION = f"""WITH {CLEAN_CTE},
per_region AS (SELECT region, {_money("revenue")} AS r FROM clean GROUP BY region)
SELECT region FROM per_region ORDER BY r DESC, region LIMIT 1"""

LIST_PRICE_LOOKUP = f"""WITH {RAW_CTE}
SELECT r.row_seq, r.product, p.list_price, p.category
FROM raw r LEFT JOIN price_list p ON p.product = r.product"""

REVENUE_BY_CATEGORY = f"""WITH {CLEAN_CTE}
SELECT p.category, CAST({_money("c.revenue")} AS DOUBLE) AS revenue, CAST(sum(c.quantity) AS BIGINT) AS units,
       count(DISTINCT c.product) AS products, count(*) AS lines
FROM clean c LEFT JOIN price_list p ON p.product = c.product
GROUP BY p.category"""

UNKNOWN_PRODUCTS = f"""WITH {CLEAN_CTE}
SELECT r.product, count(*) AS rows,
       (SELECT count(*) FROM clean c WHERE c.product = r.product) AS clean_rows
FROM raw r WHERE r.product NOT IN (SELECT product FROM price_list)
GROUP BY r.product"""

PRICE_DEVIATION_CHECK = f"""WITH {RAW_CTE}
SELECT r.row_seq, r.product, r.unit_price, p.list_price, r.unit_price / p.list_price AS ratio
FROM raw r JOIN price_list p ON p.product = r.product
WHERE r.unit_price > 0
  AND (CAST(r.unit_price AS DECIMAL(18,2)) < CAST(p.list_price AS DECIMAL(18,2)) * 0.90
       OR CAST(r.unit_price AS DECIMAL(18,2)) > CAST(p.list_price AS DECIMAL(18,2)) * 1.10)"""

ORPHAN_CUSTOMER_IDS = f"""WITH {RAW_CTE}
SELECT customer_id, count(*) AS rows, min(row_seq) AS first_row_seq
FROM raw
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts)
GROUP BY customer_id"""

REGION_BACKFILL_FROM_ACCOUNTS = f"""WITH {RAW_CTE}
SELECT r.row_seq, r.customer_id, a.home_region AS backfilled_region
FROM raw r LEFT JOIN customer_accounts a ON a.customer_id = r.customer_id
WHERE r.region IS NULL"""

CUSTOMER_BACKFILL_FROM_ORDER = f"""WITH {RAW_CTE},
per_order AS (
    SELECT order_id, count(DISTINCT customer_id) AS n, min(customer_id) AS one
    FROM raw WHERE customer_id IS NOT NULL GROUP BY order_id
)
SELECT r.row_seq, r.order_id, coalesce(p.n, 0) AS candidates,
       CASE WHEN p.n = 1 THEN p.one END AS backfilled_customer_id
FROM raw r LEFT JOIN per_order p ON p.order_id = r.order_id
WHERE r.customer_id IS NULL"""

IMPUTE_MISSING_PRICE = f"""WITH {RAW_CTE},
med AS (SELECT product, median(unit_price) AS m FROM raw WHERE unit_price > 0 GROUP BY product)
SELECT r.row_seq, r.product, CAST(med.m AS DOUBLE) AS imputed_price
FROM raw r LEFT JOIN med ON med.product = r.product
WHERE r.unit_price IS NULL"""

LATE_ARRIVALS = """WITH d AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
           date_diff('microsecond', order_date, ingested_at) AS us
    FROM order_feed
)
SELECT month, count(*) AS rows, CAST(coalesce(count_if(us > 259200000000), 0) AS BIGINT) AS late_rows,
       """ + _pct("coalesce(count_if(us > 259200000000), 0)", "count(*)") + """ AS late_pct,
       CAST(floor(max(us) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM d GROUP BY month"""

QUARANTINE_PREVIEW = f"""WITH {RAW_CTE},
survivors AS (SELECT * FROM raw WHERE NOT is_missing AND quantity > 0 AND unit_price > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product, quantity, unit_price
                                 ORDER BY row_seq) AS rn
    FROM survivors
)
SELECT row_seq, order_id, source_file, 'missing' AS reason FROM raw WHERE is_missing
UNION ALL
SELECT row_seq, order_id, source_file, 'invalid' FROM raw
WHERE NOT is_missing AND NOT (quantity > 0 AND unit_price > 0)
UNION ALL
SELECT row_seq, order_id, source_file, 'duplicate' FROM ranked WHERE rn > 1"""

INGEST_ORDERS = f"""WITH {RAW_CTE}
SELECT row_seq, order_id, order_date, customer_id, product, region, quantity, unit_price, discount,
       status, ingested_at, source_file, revenue, month
FROM raw"""

_EXPORT_COLUMNS = (
    "order_id, order_date, customer_id, product, region, quantity, unit_price, discount, status, revenue, month"
)

EXPORT_RAW = f"WITH {RAW_CTE} SELECT {_EXPORT_COLUMNS} FROM raw"

EXPORT_CLEAN = f"WITH {CLEAN_CTE} SELECT {_EXPORT_COLUMNS} FROM clean"

QUARANTINE_ROWS = QUARANTINE_PREVIEW

RUN_SUMMARY = f"""WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT quality_score FROM ({QUALITY_SCORECARD})) AS quality_score"""

EXPORT_QUALITY_REPORT = """SELECT * FROM (VALUES ('quality_scorecard', 1::BIGINT), ('missing_profile', 3::BIGINT),
    ('rule_violations', 3::BIGINT), ('duplicate_report', 2::BIGINT), ('clean_summary', 1::BIGINT))
    AS t(table_name, row_count)"""

EXPORT_SALES_REPORT = f"""WITH {CLEAN_CTE}
SELECT 'sales_kpis' AS table_name, 1::BIGINT AS row_count
UNION ALL SELECT 'monthly_revenue', count(DISTINCT month) FROM clean
UNION ALL SELECT 'top_customers', least(count(DISTINCT customer_id), 10) FROM clean
UNION ALL SELECT 'region_performance', count(DISTINCT region) FROM clean
UNION ALL SELECT 'product_performance', count(DISTINCT product) FROM clean"""

CUSTOMER_SEGMENT_REVENUE = f"""WITH {CLEAN_CTE}
SELECT a.segment, CAST({_money("c.revenue")} AS DOUBLE) AS revenue, count(*) AS lines,
       count(DISTINCT c.customer_id) AS customers
FROM clean c LEFT JOIN customer_accounts a ON a.customer_id = c.customer_id
GROUP BY a.segment"""

REGION_MISMATCH = f"""WITH {CLEAN_CTE}
SELECT c.customer_id, a.home_region, c.region, count(*) AS lines, CAST({_money("c.revenue")} AS DOUBLE) AS revenue
FROM clean c JOIN customer_accounts a ON a.customer_id = c.customer_id
WHERE a.home_region IS NOT NULL AND c.region <> a.home_region
GROUP BY c.customer_id, a.home_region, c.region"""

DISCOUNT_PROFILE = f"""WITH {CLEAN_CTE}
SELECT product, count(*) AS lines,
       CAST(sum(CAST(discount AS DECIMAL(7,2))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_discount,
       max(discount) AS max_discount, CAST(coalesce(count_if(discount > 1), 0) AS BIGINT) AS whole_percent_lines,
       CAST(coalesce(count_if(CAST(discount AS DECIMAL(7,2)) > 0.30), 0) AS BIGINT) AS above_range_lines
FROM clean GROUP BY product"""

KPI_DISPLAY = f"""WITH card AS ({QUALITY_SCORECARD}),
summary AS ({CLEAN_SUMMARY}),
kpis AS ({SALES_KPIS}),
tiles AS (
    SELECT 1 AS pos, 'Total Records' AS metric, CAST(total_records AS VARCHAR) AS value FROM card
    UNION ALL SELECT 2, 'Missing Values', CAST(missing_rows AS VARCHAR) FROM card
    UNION ALL SELECT 3, 'Invalid Orders', CAST(invalid_rows AS VARCHAR) FROM card
    UNION ALL SELECT 4, 'Duplicate Rows', CAST(duplicate_rows AS VARCHAR) FROM card
    UNION ALL SELECT 5, 'Clean Records', CAST(clean_records AS VARCHAR) FROM card
    UNION ALL SELECT 6, 'Quality Score', format('{{:.1f}}%', quality_score) FROM card
    UNION ALL SELECT 7, 'Clean Record Count', CAST(clean_rows AS VARCHAR) FROM summary
    UNION ALL SELECT 8, 'Unique Customers', CAST(unique_customers AS VARCHAR) FROM summary
    UNION ALL SELECT 9, 'Total Revenue', '$' || format('{{:,.0f}}', round_even(total_revenue, 0)) FROM summary
    UNION ALL SELECT 10, 'Avg Order Value', '$' || format('{{:,.0f}}', round_even(avg_order_value, 0)) FROM summary
    UNION ALL SELECT 11, 'Date Range', strftime(first_date, '%Y-%m-%d') || ' → ' || strftime(last_date, '%Y-%m-%d')
        FROM summary
    UNION ALL SELECT 12, 'Total Orders', format('{{:,}}', total_orders) FROM kpis
    UNION ALL SELECT 13, 'Top Region', top_region FROM kpis
)
SELECT metric, coalesce(value, '') AS value FROM tiles"""

_MONTHS = "(CAST(substr({0}, 1, 4) AS BIGINT) * 12 + CAST(substr({0}, 6, 2) AS BIGINT))"

PRODUCT_LAUNCH_COHORTS = f"""WITH {CLEAN_CTE}
SELECT product, launched_on,
       {_MONTHS.format("month")} - {_MONTHS.format("strftime(launched_on, '%Y-%m')")} AS months_since_launch,
       CAST({_money("revenue")} AS DOUBLE) AS revenue
FROM clean JOIN price_list USING (product)
GROUP BY product, launched_on, month"""

CUSTOMER_RETENTION_COHORTS = f"""WITH {CLEAN_CTE},
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM clean GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, {_MONTHS.format("month")} - {_MONTHS.format("cohort_month")} AS months_since_first,
       cohort_customers, count(DISTINCT customer_id) AS active_customers,
       100.0::DOUBLE * count(DISTINCT customer_id) / cohort_customers AS retention_pct,
       CAST({_money("revenue")} AS DOUBLE) AS revenue
FROM clean JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers"""

ORDER_LINE_HISTORY = f"""WITH {RAW_CTE},
marked AS (
    SELECT *, row_number() OVER w AS place, (order_date, region, discount, status)
           IS DISTINCT FROM lag((order_date, region, discount, status)) OVER w AS changed
    FROM (SELECT DISTINCT * FROM raw)
    WINDOW w AS (PARTITION BY order_id, customer_id, product, quantity, unit_price ORDER BY row_seq)
)
SELECT row_seq, order_id, order_date, customer_id, product, region, quantity, unit_price, discount, status,
       row_number() OVER w AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       lead(row_seq) OVER w IS NULL AS is_current
FROM marked WHERE place = 1 OR changed
WINDOW w AS (PARTITION BY order_id, customer_id, product, quantity, unit_price ORDER BY row_seq)"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {CLEAN_CTE},
held AS (SELECT DISTINCT order_id, customer_id, product FROM clean),
single AS (SELECT product, count(*) AS orders FROM held GROUP BY product),
n AS (SELECT count(*) AS orders FROM (SELECT DISTINCT order_id, customer_id FROM held)),
pairs AS (
    SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders_together
    FROM held x JOIN held y ON x.order_id = y.order_id AND x.customer_id = y.customer_id AND x.product < y.product
    GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(n.orders AS DOUBLE) * orders_together / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b, n"""

REVENUE_RESTATEMENTS = f"""WITH {RAW_CTE},
ends AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS start
    FROM raw
),
landed AS (
    SELECT e.start, r.month, r.revenue,
           row_number() OVER (PARTITION BY e.start, order_id, customer_id, product, quantity, unit_price ORDER BY row_seq) AS rn
    FROM ends e JOIN raw r ON r.ingested_at < e.start + INTERVAL 1 MONTH
    WHERE NOT is_missing AND quantity > 0 AND unit_price > 0
)
SELECT strftime(start, '%Y-%m') AS as_of_month, month, CAST({_money("revenue")} AS DOUBLE) AS revenue, count(*) AS lines
FROM landed WHERE rn = 1 GROUP BY ALL"""

REVENUE_CHANGE_DRIVERS = f"""WITH {CLEAN_CTE},
t AS (
    SELECT date_trunc('month', order_date) AS start, product, CAST(sum(quantity) AS DOUBLE) AS u,
           CAST(sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE) AS g, {_money("revenue")} AS r
    FROM clean GROUP BY ALL
),
months AS (SELECT DISTINCT start FROM t),
compared AS (SELECT a.start FROM months a JOIN months b ON b.start + INTERVAL 1 MONTH = a.start),
pairs AS (
    SELECT coalesce(n.start, b.start + INTERVAL 1 MONTH) AS start, coalesce(n.product, b.product) AS product,
           n.u AS u1, n.g AS g1, n.r AS r1, b.u AS u0, b.g AS g0, b.r AS r0
    FROM t n FULL JOIN t b ON b.start + INTERVAL 1 MONTH = n.start AND b.product = n.product
),
c AS (SELECT *, CAST(coalesce(r1, 0) - coalesce(r0, 0) AS DOUBLE) AS change, u1 IS NOT NULL AND u0 IS NOT NULL AS whole FROM pairs)
SELECT strftime(start, '%Y-%m') AS month, product, change AS revenue_change,
       CASE WHEN whole THEN (u1 - u0) * CAST(r0 AS DOUBLE) / u0 ELSE change END AS volume_effect,
       CASE WHEN whole THEN (g1 - u1 * g0 / u0) * (CAST(r0 AS DOUBLE) / g0) ELSE 0.0::DOUBLE END AS price_effect,
       CASE WHEN whole THEN CAST(r1 AS DOUBLE) - g1 * (CAST(r0 AS DOUBLE) / g0) ELSE 0.0::DOUBLE END AS discount_effect
FROM c WHERE start IN (SELECT start FROM compared)"""

DOUBLE_BILLED_ORDERS = f"""WITH {CLEAN_CTE},
baskets AS (
    SELECT order_id, customer_id, list({{'p': product, 'u': units}} ORDER BY product) AS basket,
           min(d) AS order_date, min(first) AS first, sum(r) AS r
    FROM (SELECT order_id, customer_id, product, sum(quantity) AS units, min(order_date) AS d, min(row_seq) AS first,
                 {_money("revenue")} AS r FROM clean GROUP BY ALL)
    GROUP BY order_id, customer_id
),
sequenced AS (
    SELECT *, lag(order_id) OVER w AS earlier_order_id, lag(order_date) OVER w AS earlier_order_date
    FROM baskets WINDOW w AS (PARTITION BY customer_id, basket ORDER BY order_date, first)
)
SELECT order_id, customer_id, order_date, earlier_order_id, earlier_order_date, CAST(r AS DOUBLE) AS revenue
FROM sequenced WHERE order_date - earlier_order_date <= 7"""


def _conformed(column: str, names: str) -> str:
    return f"""coalesce((SELECT min(n) FROM ({names}) k WHERE lower(trim(n, ' ')) = lower(trim(r.{column}, ' '))
              HAVING count(*) = 1), r.{column}) AS {column}"""


CONFORM_NAMES = f"""WITH {RAW_CTE}
SELECT row_seq, order_id, order_date, {_conformed("customer_id", "SELECT customer_id AS n FROM customer_accounts")},
       {_conformed("product", "SELECT product AS n FROM price_list")},
       {_conformed("region", "SELECT DISTINCT home_region AS n FROM customer_accounts WHERE home_region IS NOT NULL")},
       quantity, unit_price, discount, status
FROM raw r"""

PUBLISH_PASSING_DAYS = f"""WITH {RAW_CTE},
keyed AS (
    SELECT *, CAST(ingested_at AS DATE) AS day, row_number() OVER (
        PARTITION BY CAST(ingested_at AS DATE), order_id, customer_id, product, quantity, unit_price ORDER BY row_seq) AS copy
    FROM raw
),
days AS (
    SELECT day, count(*) AS total, count(*) - count_if(is_missing) - count_if(is_invalid) - count_if(copy > 1) AS clean
    FROM keyed GROUP BY day
),
scored AS (SELECT *, {_pct("clean", "total")} AS score FROM days),
published AS (
    SELECT day, row_number() OVER (PARTITION BY order_id, customer_id, product, quantity, unit_price ORDER BY row_seq) AS rn
    FROM keyed JOIN scored USING (day)
    WHERE score >= 80 AND NOT is_missing AND quantity > 0 AND unit_price > 0
)
SELECT day AS landing_day, total AS total_records, CAST(clean AS BIGINT) AS clean_records, score AS quality_score,
       CASE WHEN score >= 80 THEN 'PASS' ELSE 'FAIL' END AS status,
       (SELECT count(*) FROM published p WHERE p.day = scored.day AND rn = 1) AS published_rows
FROM scored"""

REPAIRED_SALES = f"""WITH {RAW_CTE},
agreed AS (
    SELECT order_id, min(customer_id) AS one FROM raw WHERE customer_id IS NOT NULL
    GROUP BY order_id HAVING count(DISTINCT customer_id) = 1
),
med AS (SELECT product, median(unit_price) AS m FROM raw WHERE unit_price > 0 GROUP BY product),
named AS (SELECT r.*, coalesce(r.customer_id, g.one) AS who FROM raw r LEFT JOIN agreed g USING (order_id)),
filled AS (
    SELECT n.row_seq, n.order_id, n.order_date, who AS customer_id, n.product, coalesce(n.region, a.home_region) AS region,
           n.quantity, coalesce(n.unit_price, med.m) AS unit_price, n.discount, n.status, n.month,
           n.customer_id IS NULL AS customer_filled, n.region IS NULL AS region_filled, n.unit_price IS NULL AS price_filled
    FROM named n LEFT JOIN customer_accounts a ON a.customer_id = n.who LEFT JOIN med ON med.product = n.product
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product, quantity, unit_price ORDER BY row_seq) AS rn
    FROM filled WHERE customer_id IS NOT NULL AND region IS NOT NULL AND quantity > 0 AND unit_price > 0
)
SELECT row_seq, order_id, order_date, customer_id, product, region, quantity, unit_price, discount, status,
       CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,3)) * (1 - CAST(discount AS DECIMAL(7,2))) AS DOUBLE) AS revenue,
       month, customer_filled, region_filled, price_filled
FROM ranked WHERE rn = 1"""
