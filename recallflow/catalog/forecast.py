"""Jobs around the half-life model: training it, and forecasting what learners still remember."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.catalog.model import default_store
from recallflow.functions.ratios import SECONDS_PER_DAY
from recallflow.model.bundle import complete_stamps
from recallflow.model.half_life import (
    HalfLifeModel,
    evaluate_half_life,
    fit_half_life,
    load_half_life,
    practice_rows,
    recall_after,
    save_half_life,
)
from recallflow.operators.dedup import latest_trace_per_word
from recallflow.operators.ranking import DEFAULT_AS_OF
from recallflow.sources.tables import read_traces


def _store(spark: SparkSession, data_dir: str, store: str | None) -> str:
    return f"{store or default_store(spark, data_dir)}/half-life"


def _train(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    rows = practice_rows(read_traces(spark, data_dir))
    model = fit_half_life(rows.where(~F.col("held_out")))
    report = evaluate_half_life(model, rows).checkpoint()
    save_half_life(spark, target, model)
    return report


def half_life_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train the half-life model, store it for later forecasts and report its held-out error."""
    return _train(spark, data_dir, _store(spark, data_dir, store))


def forecast(traces: DataFrame, model: HalfLifeModel, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How well each learner remembers each word at ``as_of``, and when recall falls to one half.

    The learner's latest trace of the word counts, with its own session added
    to the history. Pairs whose latest trace lacks a time or count, or has a
    negative one, are left out.
    """
    counts = ("history_seen", "history_correct", "session_seen", "session_correct")
    latest = latest_trace_per_word(traces, require_keys=True)
    for column in ("timestamp", *counts):
        latest = latest.where(F.col(column) >= 0)
    latest = latest.withColumns({
        "seen": F.col("history_seen") + F.col("session_seen"),
        "correct": F.col("history_correct") + F.col("session_correct"),
    })
    scored = model.add_half_life(latest, "seen", "correct")
    days = F.greatest(F.lit(as_of.timestamp()) - F.col("timestamp"), F.lit(0.0)) / SECONDS_PER_DAY
    due = F.col("timestamp") + F.round(F.col("half_life_days") * SECONDS_PER_DAY).cast("long")
    return scored.select(
        "user_id",
        "lexeme_id",
        F.timestamp_seconds("timestamp").alias("last_practiced"),
        "half_life_days",
        recall_after(days, F.col("half_life_days")).alias("recall"),
        F.timestamp_seconds(due).alias("due_at"),
    )


def recall_forecast(spark: SparkSession, data_dir: str, store: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every learner's recall of every word at a given time, by the stored half-life model.

    A model is trained first only when the store holds none.
    """
    target = _store(spark, data_dir, store)
    if not complete_stamps(spark, target):
        _train(spark, data_dir, target)
    return forecast(read_traces(spark, data_dir), load_half_life(spark, target), as_of)
