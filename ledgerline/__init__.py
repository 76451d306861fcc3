"""ledgerline: auditing, cleaning and revenue reporting for landed order data on Spark.

Modules:

- `schema`: declared schemas, required columns and the duplicate key.
- `functions`: shared column expressions (money, months, percentages) and the audit rule catalogue.
- `sources`: readers with schema checks, table writers, and the per-batch partitions of incremental jobs.
- `operators`: DataFrame-to-DataFrame steps: ingestion, audit, cleaning, reports, lookups,
  estimates, display strings and synthetic test input.
- `plans`: jobs that read the tables from a folder and return or write results.
- `streaming`: Structured Streaming versions of ingestion, audit, cleaning and monthly revenue.
"""
