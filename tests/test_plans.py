"""Physical plans stay in the JVM, push filters into the scan and never
funnel trace-sized data through one partition."""

from __future__ import annotations

import pytest

from recallflow.catalog import storage, traces
from recallflow.operators import dedup
from recallflow.operators.adjusted import adjusted_word_difficulty
from recallflow.plans import merge
from recallflow.sources.tables import read_traces


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["word_difficulty", "weakest_words", "learner_summary", "first_trace_per_word", "recall_format",
     "due_reviews", "daily_activity", "trace_validation"],
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(traces, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_learner_filter_reaches_the_scan(spark, sf0001):
    df = traces.learner_lookup(spark, sf0001, user_id="u:x")
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u:x)]" in _plan(df)
    assert df.count() == 0


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(traces.word_difficulty(spark, sf0001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ui_language" not in scan and "user_id" not in scan


def test_batch_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(storage.raw_batch_scan(spark, sf0001, batch="20240226_003820"))
    assert "EqualTo(batch_stamp,20240226_003820)" in plan


@pytest.mark.parametrize("name", ["first_trace_per_word", "weakest_words", "word_recall_change", "learner_summary"])
def test_no_single_partition_exchange(spark, sf0001, name):
    assert "SinglePartition" not in _plan(getattr(traces, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["hardest_words", "most_active_learners"])
def test_top_k_reports_are_bounded(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(traces, name)(spark, sf0001))


def test_small_dictionaries_are_broadcast(spark, sf0001):
    from recallflow.catalog import model

    plan = _plan(model.label_encode(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_top_ten_per_learner_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(traces.weakest_words(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["trace_dedup", "first_trace_per_word", "latest_trace_per_word", "batch_summary"])
def test_rows_are_dealt_out_before_they_are_sorted_or_counted(spark, sf0001, name):
    below_first_exchange = _plan(getattr(traces, name)(spark, sf0001)).rsplit("Exchange ", 1)[1]
    assert "Scan parquet" in below_first_exchange
    assert "Sort" not in below_first_exchange and "Aggregate" not in below_first_exchange


def test_state_merge_deals_rows_out_before_it_sorts(spark, sf0001):
    below_first_exchange = _plan(merge.LATEST_TRACES.start(read_traces(spark, sf0001))).rsplit("Exchange ", 1)[1]
    assert "Scan parquet" in below_first_exchange and "Sort" not in below_first_exchange


@pytest.mark.parametrize("name", ["trace_dedup", "first_trace_per_word", "latest_trace_per_word"])
def test_a_larger_table_is_dealt_to_more_tasks(spark, sf0001, monkeypatch, name):
    before = getattr(traces, name)(spark, sf0001)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    after = getattr(traces, name)(spark, sf0001)
    assert after.rdd.getNumPartitions() >= read_traces(spark, sf0001).count() // 100 > before.rdd.getNumPartitions()
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def test_steps_join_words_without_moving_learner_word_counts(spark, monkeypatch):
    rows = spark.range(300).selectExpr("id AS row_id", "'b' AS batch_stamp", "concat('u', id % 17) AS user_id", "concat('w', id % 23) AS lexeme_id", "id % 4 / 4.0D AS p_recall")
    plans, store = [], type(rows).checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, *args, **kwargs)

    monkeypatch.setattr(type(rows), "checkpoint", noted)
    # As for a table too large to be sent along by its estimated size.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert adjusted_word_difficulty(rows).count() == 23
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) > 2 and all("BroadcastHashJoin [lexeme_id" in p for p in plans[2:])
