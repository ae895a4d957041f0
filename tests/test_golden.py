"""Hand-worked traces with known answers, including zero denominators and
nulls, plus the edge cases of formatting, ranking and the review rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from recallflow.functions.review import review_interval
from recallflow.operators import dedup, features
from recallflow.schema import RAW_TRACE_SCHEMA

# Six made-up traces: two learners, a word practised twice, a word string
# shared by two ids, a comma in the text, a non-ASCII word and a trace whose
# counts are all zero (so every ratio has a zero denominator).
GOLDEN = [
    (0, "u:2", 1704067200, "de", "en", "a1", "hund/hund<n>", 86400, 1.0, 4, 3, 2, 2, "20240101_000000"),
    (1, "u:2", 1704110400, "de", "en", "a1", "hund/hund<n>", 43200, 0.25, 10, 5, 4, 1, "20240101_000000"),
    (2, "u:2", 1704110400, "de", "en", "b2", "in/in<pr>", 172800, 0.5, 8, 1, 2, 1, "20240101_000000"),
    (3, "u:10", 1704153600, "en", "es", "c3", "in/in<pr>", 21600, 0.0, 5, 4, 1, 0, "20240102_000000"),
    (4, "u:10", 1704153600, "en", "es", "d4", "a,b/a<det>", 0, 1.0, 2, 2, 3, 3, "20240102_000000"),
    (5, "u:10", 1704240000, "en", "es", "e5", "café/café<n>", 604800, None, 0, 0, 0, 0, "20240102_000000"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, RAW_TRACE_SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_ratios(golden):
    rows = {r.row_id: r for r in features.trace_ratios(golden).collect()}
    expected = {
        0: (0.75, 1.0, 1.0, 0.0),
        1: (0.5, 0.25, 0.5, 0.75),
        2: (0.125, 0.5, 2.0, 0.5),
        3: (0.8, 0.0, 0.25, 1.0),
        4: (1.0, 1.0, 0.0, 0.0),
        5: (None, None, 7.0, None),
    }
    for row_id, values in expected.items():
        r = rows[row_id]
        got = (r.accuracy_rate, r.session_accuracy, r.delta_days, r.error_rate)
        assert all(_close(a, b) for a, b in zip(got, values)), (row_id, got, values)


def test_first_trace_per_word(golden):
    kept = sorted(r.row_id for r in dedup.first_trace_per_word(golden).collect())
    assert kept == [0, 2, 3, 4, 5]


def test_review_interval_bounds(spark):
    df = spark.createDataFrame([(0.81,), (0.8,), (0.51,), (0.5,), (None,)], "x double")
    got = [r.d for r in df.select(review_interval(F.col("x")).alias("d")).collect()]
    assert got == [7, 3, 3, 1, 1]
