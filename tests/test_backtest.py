"""The backtest must not see what happened after the moment it looks back from."""

from __future__ import annotations

from pyspark.sql import functions as F

from recallflow.operators.backtest import recommendation_backtest
from recallflow.sources.tables import read_traces

CUTOFF = 1709510400


def test_later_traces_change_neither_rank_nor_pairs(spark, sf0001):
    traces = read_traces(spark, sf0001)
    ranks = lambda rows: {r["rank"]: r.pairs for r in recommendation_backtest(rows, CUTOFF).collect()}
    later = F.col("timestamp") >= CUTOFF
    changed = traces.withColumns({c: F.when(later, F.lit(0)).otherwise(F.col(c)) for c in ("history_correct", "p_recall")})
    assert ranks(traces) == ranks(changed) == ranks(traces.where(~later | F.col("timestamp").isNull()))


def test_weak_words_are_forgotten_more_often(spark):
    """Made-up learner: twelve words with rising accuracy, of which the weakest and the strongest are practised again."""
    row = lambda i, word, time, seen, correct, recall: (i, "b", "u", word, time, seen, correct, recall)
    rows = [row(i, f"w{i:02d}", 5, 100, i * 8, 0.9) for i in range(12)]
    rows += [row(20, "w00", 50, 0, 0, 0.25), row(21, "w00", 60, 0, 0, 1.0), row(22, "w11", 70, 0, 0, 1.0), row(23, "new", 70, 0, 0, 0.0)]
    names = "row_id long, batch_stamp string, user_id string, lexeme_id string, timestamp long, history_seen long, history_correct long, p_recall double"
    found = {r["rank"]: tuple(r)[1:] for r in recommendation_backtest(spark.createDataFrame(rows, names), 50).collect()}
    assert found == {0: (2, 1, 1.0), 1: (1, 1, 0.25), **{i: (1, 0, None) for i in range(2, 11)}}
