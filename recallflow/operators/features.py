"""Derived trace tables: training features, learner history, serving features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallflow.functions.ratios import accuracy_rate, delta_days, error_rate, session_accuracy
from recallflow.schema import LEARNER_HISTORY_SCHEMA, TRAINING_SCHEMA

RATIO_COLUMNS = ("accuracy_rate", "session_accuracy", "delta_days")


def ratio_columns() -> list:
    return [
        accuracy_rate().alias("accuracy_rate"),
        session_accuracy().alias("session_accuracy"),
        delta_days().alias("delta_days"),
    ]


def training_features(traces: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The training table: ids, the recall label and the three ratio features.

    Every trace is kept, copies included; ``carry`` names extra columns to keep
    (such as batch_stamp).
    """
    return traces.select(
        "row_id", "user_id", "learning_language", "lexeme_id", "p_recall", *ratio_columns(), *carry
    )


def learner_history(traces: DataFrame) -> DataFrame:
    """The application's history table: each trace without its interface language."""
    return traces.select([f.name for f in LEARNER_HISTORY_SCHEMA.fields])


def serving_features(history: DataFrame) -> DataFrame:
    """History rows ready for scoring: the same ratio expressions as training,
    the word string kept beside them, label, time and raw counts dropped."""
    return history.select(
        "row_id", "user_id", "learning_language", "lexeme_id", "lexeme_string", *ratio_columns()
    )


def trace_ratios(traces: DataFrame) -> DataFrame:
    """All per-trace ratios, including the session error rate."""
    return traces.select("row_id", *ratio_columns(), error_rate().alias("error_rate"))


def training_columns() -> list[str]:
    return [f.name for f in TRAINING_SCHEMA.fields]


def lookup_learner(history: DataFrame, user_id: str) -> DataFrame:
    """One learner's rows by exact, case-sensitive id. The id is bound as a
    literal value, never spliced into query text; an unknown id gives an empty
    result with the full schema."""
    return history.where(F.col("user_id") == F.lit(user_id))


def lookup_learners(history: DataFrame, learners: DataFrame) -> DataFrame:
    """The rows of every learner listed in ``learners`` (a ``user_id`` column)."""
    return history.join(learners.select("user_id").distinct(), "user_id", "left_semi")
