"""The command-line runner lists jobs and writes a job's result."""

import os

from cabspark.__main__ import jobs, main


def test_lists_only_jobs():
    names = jobs()
    assert {"load_and_enrich", "heatmap_grid", "run_durations", "stream_run_durations"} <= set(names)
    assert "warehouse" not in names


def test_writes_a_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "years")
    assert main(["passengers_by_year", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
