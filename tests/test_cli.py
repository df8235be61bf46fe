"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import os

from shelterlens.__main__ import available_jobs, main
from shelterlens.session import new_run_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "outcome_counts" in listed and "status_history_stream" in listed
    assert "analytics_versions" in available_jobs()


def test_runs_a_job_to_parquet(spark, sf_small):
    out = os.path.join(new_run_dir(spark, "test_cli"), "out")
    assert main(["outcome_counts", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["endState", "count"]
