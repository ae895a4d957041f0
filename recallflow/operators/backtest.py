"""Testing recommendations on history: choose words at a past moment, then look at what came after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallflow.functions.formatting import recall_text_value
from recallflow.functions.ratios import accuracy_rate
from recallflow.operators.dedup import first_delivery

NEEDED = ("row_id", "batch_stamp", "user_id", "lexeme_id", "timestamp", "history_seen", "history_correct", "p_recall")


def recommendation_backtest(traces: DataFrame, cutoff: int, top: int = 10) -> DataFrame:
    """Later recall by the rank that words had at ``cutoff`` (epoch seconds).

    A learner's words are ranked by the past accuracy of their first trace
    before the cutoff, weakest first; unknown accuracy comes last and ties go by
    word. Words beyond ``top`` have rank 0. Returns rank, pairs (of learner and
    word), practised_again (pairs with a trace from the cutoff on) and
    avg_recall, the mean recall of each pair's first such trace. Later traces
    affect neither rank nor pairs.
    """
    known = first_delivery(traces.select(*NEEDED)).where("user_id is not null and lexeme_id is not null and timestamp is not null")
    past = F.col("timestamp") < cutoff
    before = F.min(F.when(past, F.struct("row_id", accuracy_rate().alias("score"))))
    after = F.min(F.when(~past, F.struct("row_id", "p_recall")))
    pairs = known.groupBy("user_id", "lexeme_id").agg(before.alias("before"), after.alias("after")).where("before is not null")
    pairs = pairs.withColumn("score", recall_text_value("before.score"))
    weakest = Window.partitionBy("user_id").orderBy(F.col("score").asc_nulls_last(), "lexeme_id")
    place = F.row_number().over(weakest)
    return pairs.withColumn("rank", F.when(place <= top, place).otherwise(0)).groupBy("rank").agg(
        F.count("*").alias("pairs"), F.count("after").alias("practised_again"), F.avg("after.p_recall").alias("avg_recall")
    )
