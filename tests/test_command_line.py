"""The command-line entry point lists the jobs and stores a job's result."""

from __future__ import annotations

import os

from roadwatch.__main__ import job_table, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    jobs = job_table()
    assert {"count_by_type", "store_to_results", "answer_search_log", "read_seed_records"} <= set(jobs)
    assert all(not n.startswith("_") for n in jobs)


def test_run_a_job_to_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    assert main(["count_by_type", data_dir("sf0.001"), "--out", out], spark=spark) == 0
    got = {r["event_type"]: r["count"] for r in spark.read.parquet(out).collect()}
    expected = {r["event_type"]: r["count"] for r in job_table()["count_by_type"](spark, data_dir("sf0.001")).collect()}
    assert got == expected
