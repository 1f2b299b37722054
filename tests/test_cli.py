"""The command-line runner finds the jobs and writes a result."""

import os

from lineloom.__main__ import available_jobs, main
from tests.conftest import data_root


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("column_lineage", "pair_events", "write_archive", "group_sum", "top_domains_by_views"):
        assert name in jobs


def test_runs_a_job_into_a_folder(spark, scratch):
    target = os.path.join(scratch, "sums")
    assert main(["group_sum", os.path.join(data_root(), "sf0.001"), "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0
