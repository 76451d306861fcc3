"""Command-line runner: `python -m ledgerline JOB FOLDER [options]`.

Runs one job over the tables in FOLDER and either shows its first rows or
writes the whole result as Parquet. `--list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.plans import incremental, jobs, outputs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, outputs, incremental):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding order_feed, customer_accounts, price_list")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it) instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared checkpoint folder, if the cluster names none")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"ledgerline-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = found[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
