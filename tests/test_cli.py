"""The command line lists the jobs and writes a job's result to a new folder."""

from __future__ import annotations

from tests.conftest import data_dir
from tillroll import __main__ as cli
from tillroll.plans import jobs


def test_job_names_cover_the_jobs():
    names = cli.job_names()
    assert {"sales_dashboard", "most_ordered_pairs", "stream_cart_expiry", "upsert_products"} <= set(names)
    assert "tables_of" not in names and "report_clock" not in names


def test_run_writes_result(spark, tmp_path):
    out = str(tmp_path / "pairs")
    cli.main(["most_ordered_pairs", data_dir("sf0.01"), "--out", out])
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == sorted(
        map(tuple, jobs.most_ordered_pairs(spark, data_dir("sf0.01")).collect()))
