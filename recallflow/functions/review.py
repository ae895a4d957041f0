"""Spaced-repetition review rule: how soon a word should come back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review intervals in days: recall above 0.8 waits a week, above 0.5 three
# days, anything else (null included) one day. Both bounds are strict.
LONG_INTERVAL_DAYS = 7
MEDIUM_INTERVAL_DAYS = 3
SHORT_INTERVAL_DAYS = 1
LONG_ABOVE = 0.8
MEDIUM_ABOVE = 0.5


def review_interval(score: Column) -> Column:
    """Days until the next review for a recall score."""
    return (
        F.when(score > F.lit(LONG_ABOVE), F.lit(LONG_INTERVAL_DAYS))
        .when(score > F.lit(MEDIUM_ABOVE), F.lit(MEDIUM_INTERVAL_DAYS))
        .otherwise(F.lit(SHORT_INTERVAL_DAYS))
        .cast("int")
    )


def review_priority(score: Column) -> Column:
    """Review priority: the chance of forgetting, 1 - score."""
    return F.lit(1.0) - score


def add_days(ts: Column, days: Column) -> Column:
    """A timestamp moved forward by whole 24-hour days.

    Computed on epoch seconds: interval arithmetic on timestamps follows the
    session time zone's calendar, which makes a day 23 or 25 hours long
    across a daylight-saving change.
    """
    return F.timestamp_seconds(F.unix_seconds(ts) + days.cast("bigint") * F.lit(86400))
