"""The command-line entry point lists and runs catalog jobs."""

from __future__ import annotations

from recallflow.__main__ import jobs, main
from recallflow.session import fresh_folder


def test_runs_a_job_to_parquet(spark, sf0001):
    target = fresh_folder(spark, "cli")
    assert main(["word_difficulty", sf0001, "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0
