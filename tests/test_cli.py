"""The command line lists jobs and runs one into Parquet."""

from __future__ import annotations

import os

from fiberlens.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert "daily_fiber_footprint:" in printed
    assert len(printed.strip().splitlines()) == len(available_jobs()) > 60


def test_run_writes_parquet(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch_dir, "offices")
    assert main(["run", "office_fiber_availability", "--base", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
