"""The command-line runner lists the jobs and runs one."""

import os

from ledgerline.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    for name in ("quality_scorecard", "clean_sales", "run_summary", "incremental_clean_merge"):
        assert name in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "kpis")
    assert main(["sales_kpis", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
