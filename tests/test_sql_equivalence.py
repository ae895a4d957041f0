"""Each query against the same result stated in SQL and computed by DuckDB."""

from __future__ import annotations

import pytest

from recallflow.catalog import listing, model, storage, traces
from tests.compare import assert_same

CASES = [
    (traces, name)
    for name in (
        "training_features", "learner_history", "serving_features", "trace_ratios", "learner_lookup",
        "word_difficulty", "word_difficulty_by_batch", "hardest_words", "first_trace_per_word",
        "latest_trace_per_word", "trace_dedup", "learner_summary", "language_summary", "daily_activity",
        "late_arrivals", "batch_summary", "recall_by_interval", "most_active_learners", "word_recall_change",
        "request_resolution", "trace_validation", "recall_format", "mastery_flag", "weakest_words",
        "review_schedule", "due_reviews", "train_test_split", "recall_mse", "prediction_sample",
        "table_preview", "review_load_by_day", "recommendation_payload", "learner_retention",
        "recommendation_backtest",
    )
] + [
    (traces, name, sql)
    for name, sql in (
        ("accuracy_rate_column", "ACCURACY_RATE_SQL"), ("session_accuracy_column", "SESSION_ACCURACY_SQL"),
        ("delta_days_column", "DELTA_DAYS_SQL"), ("error_rate_column", "ERROR_RATE_SQL"),
        ("review_interval_column", "REVIEW_INTERVAL_SQL"),
    )
] + [
    (listing, name)
    for name in (
        "batch_stamp_parse", "batch_stamp_format", "latest_raw_batch", "latest_staged_output",
        "staged_output_status", "model_bundle_load",
    )
] + [
    (model, name) for name in ("label_dictionary", "label_encode", "feature_vector")
] + [
    (storage, name)
    for name in (
        "raw_batch_write", "raw_batch_scan", "staged_csv_write", "warehouse_append", "refresh_tables",
        "refresh_all_new_batches", "word_difficulty_merge", "learner_word_state_merge",
        "message_encode", "message_publish", "backfill_trace_stream",
    )
]


CASES = [case if len(case) == 3 else (case[0], case[1], f"{case[1].upper()}_SQL") for case in CASES]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, module, name, sql, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    result = getattr(module, name)(spark, folder)
    assert_same(result, folder, getattr(module, sql))
