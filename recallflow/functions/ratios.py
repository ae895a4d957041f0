"""Per-trace ratios shared by training, serving and the dashboard.

A ratio is null when an input is null or its denominator is zero; it is never
infinite or NaN, and it is not clipped to 0..1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.col(numerator).cast("double"), F.nullif(F.col(denominator), F.lit(0)).cast("double"))


def accuracy_rate() -> Column:
    """Share of past practices recalled: history_correct / history_seen."""
    return _ratio("history_correct", "history_seen")


def session_accuracy() -> Column:
    """Share recalled within the session: session_correct / session_seen."""
    return _ratio("session_correct", "session_seen")


def delta_days() -> Column:
    """Seconds since the last practice, as fractional days."""
    return F.col("delta").cast("double") / F.lit(float(SECONDS_PER_DAY))


def error_rate() -> Column:
    """Share missed within the session: 1 - session_accuracy."""
    return F.lit(1.0) - session_accuracy()
