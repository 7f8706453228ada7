"""The command-line runner."""

from __future__ import annotations

import tempfile

from retail_panel.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert {"wide_table", "hierarchy_sales_averages", "sales_submission", "train_ingest",
            "streaming_city_sales"} <= set(names)


def test_runs_a_job_and_writes_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="rp-cli-") + "/out"
    assert main(["family_counts", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
