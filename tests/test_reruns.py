"""Jobs that run again, under Spark's default settings, keep what earlier runs stored."""

from __future__ import annotations

import pytest
from recallflow.operators.summaries import request_resolution
from recallflow.plans.quality import read_verdicts, split_valid
from recallflow.schema import RAW_TRACE_SCHEMA
from recallflow.session import fresh_folder


@pytest.fixture(autouse=True)
def default_overwrite(spark):
    kept = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", kept)


def trace(spark, *rows):
    """Made-up traces: row_id, user_id, lexeme_id, batch_stamp; the other fields are fixed."""
    full = [(i, u, 1, "en", "de", w, "w/w<n>", 60, 0.5, 2, 1, 2, 1, b) for i, u, w, b in rows]
    return spark.createDataFrame(full, RAW_TRACE_SCHEMA)


def test_validation_of_clean_and_repaired_batches(spark):
    work = fresh_folder(spark, "validation")
    tables = f"{work}/clean", f"{work}/quarantine"
    broken = trace(spark, (1, None, "x", "20240101_000000"), (2, "u", "x", "20240102_000000"))
    split_valid(broken, *tables)
    assert {(r.row_id, r.valid) for r in read_verdicts(spark, *tables).collect()} == {(1, False), (2, True)}
    split_valid(trace(spark, (1, "u", "x", "20240101_000000")), *tables)
    assert {(r.row_id, r.valid) for r in read_verdicts(spark, *tables).collect()} == {(1, True), (2, True)}


def test_requests_of_learners_without_words_and_without_id(spark):
    traces = trace(spark, (1, "u", None, "b"), (2, "", "x", "b"), (3, "v", "x", "b"), (4, "v", "x", "b"))
    requests = spark.createDataFrame([(1, "u"), (2, ""), (3, "v"), (4, None)], "request_id long, user_id string")
    found = {r.request_id: (r.known, r.words) for r in request_resolution(requests, traces).collect()}
    assert found == {1: (True, 0), 2: (False, 0), 3: (True, 1), 4: (False, 0)}
