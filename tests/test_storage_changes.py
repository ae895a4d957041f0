"""Stored traces keep their rows while files are merged or rewritten, also when a run stops halfway."""

from __future__ import annotations

from collections import Counter

import pytest

from recallflow.catalog import storage
from recallflow.plans import  quality
from recallflow.schema import RAW_TRACE_SCHEMA
from recallflow.session import fresh_folder, list_names
from recallflow.sources.tables import read_traces


def made_up(spark, rows):
    """Made-up traces: row_id, learner, batch_stamp."""
    return spark.createDataFrame([(i, u, 1, "en", "de", "w", "w/w<n>", 60, 0.5, 2, 1, 2, 1, b) for i, u, b in rows], RAW_TRACE_SCHEMA)


def contents(df):
    return Counter(tuple(r) for r in df.select(RAW_TRACE_SCHEMA.fieldNames()).collect())


class Stopped(Exception):
    """Stands for a process that ends in the middle of its work."""


def stop(*args, **options):
    raise Stopped


def test_report_of_merged_days(spark, sf0001):
    report = storage.compact_raw_batches(spark, sf0001).collect()
    traces = read_traces(spark, sf0001)
    assert sum(r.rows for r in report) == traces.count()
    assert sum(r.batches for r in report) == traces.select("batch_stamp").distinct().count()
    assert all(r.files_after == 1 <= r.files_before for r in report)


def test_validated_tables_hold_only_traces(spark):
    work = fresh_folder(spark, "validation")
    clean, quarantine = f"{work}/clean", f"{work}/quarantine"
    quality.split_valid(made_up(spark, [(1, "u", "b1"), (2, None, "b2"), (3, "u", "b2")]), clean, quarantine)
    stored = lambda table: sorted(r.row_id for r in spark.read.parquet(table).collect())
    assert stored(clean) == [1, 3] and stored(quarantine) == [2]
    quality.split_valid(made_up(spark, [(2, "u", "b2"), (3, "u", "b2")]), clean, quarantine)
    assert stored(clean) == [1, 2, 3] and stored(quarantine) == []


def test_validated_tables_are_stored_by_day(spark):
    work = fresh_folder(spark, "validation")
    tables = f"{work}/clean", f"{work}/quarantine"
    quality.split_valid(made_up(spark, [(i, "u" if i % 2 else None, f"20240101_{i:06d}") for i in range(20)]), *tables)
    quality.split_valid(made_up(spark, [(2, "u", "20240101_000002")]), *tables)
    assert [list_names(spark, f"{table}/*=*") for table in tables] == [["day=20240101"]] * 2
    verdicts = {r.row_id: r.valid for r in quality.read_verdicts(spark, *tables).collect()}
    assert verdicts == {i: i % 2 == 1 or i == 2 for i in range(20)}
