"""Word difficulty corrected for who practises the word.

Recall is explained by an effect of the learner plus an effect of the word:
``recall = mean + learner + word``, fitted by ridge regression. The learners'
effects follow directly from the words' ones, so only the words' remain to be
found, by conjugate gradients. One step multiplies their system by a vector:
two joins of the learner-word counts with a column of numbers. The words'
numbers go to every task, so that the first join leaves the counts in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallflow.operators.dedup import first_delivery
from recallflow.session import shared_root

log = logging.getLogger(__name__)

PRECISION = 1e-4
FINEST = 1e-12
MOST_STEPS = 200
# Up to so many words, every task gets the whole column of their numbers.
MOST_SENT_WORDS = 1_000_000


def adjusted_word_difficulty(traces: DataFrame, ridge: float = 1.0, precision: float = PRECISION) -> DataFrame:
    """Per word: traces, avg_recall and adjusted_recall, the recall expected of an average learner.

    Each trace counts once, as its first delivery; traces without learner, word
    or recall are left out. ``ridge`` (above 0) pulls effects of rarely seen
    learners and words towards zero. Every adjusted_recall lies within
    ``precision`` of its exact value, relative to it: no eigenvalue of the system
    is below ``ridge``, so the residual's norm over ``ridge`` bounds the error of
    any effect, and steps go on until that bound is small enough for the
    smallest figure. An empty table gives no rows.
    """
    if ridge <= 0:
        raise ValueError("ridge must be above 0")
    shared_root(traces.sparkSession)
    known = first_delivery(traces.select("row_id", "batch_stamp", "user_id", "lexeme_id", "p_recall"))
    known = known.where("user_id is not null and lexeme_id is not null and p_recall is not null")
    pairs = known.groupBy("user_id", "lexeme_id").agg(F.count("*").alias("n"), F.sum("p_recall").alias("recall")).checkpoint()
    mean = pairs.agg(F.sum("recall") / F.sum("n")).first()[0]
    if mean is None:
        return pairs.select("lexeme_id", F.col("n").alias("traces"), F.col("recall").alias("avg_recall"), F.col("recall").alias("adjusted_recall"))

    surplus = F.col("recall") - F.col("n") * mean
    learners = pairs.groupBy("user_id").agg((F.sum("n") + ridge).alias("weight"), F.sum(surplus).alias("surplus"))
    shared = pairs.join(learners, "user_id").groupBy("lexeme_id").agg(
        F.sum("n").alias("traces"),
        F.sum("recall").alias("recall"),
        # The system's right-hand side and diagonal, with the learners' effects taken out.
        (F.sum(surplus) - F.sum(F.col("n") * F.col("surplus") / F.col("weight"))).alias("residual"),
        (F.sum("n") + ridge - F.sum(F.col("n") * F.col("n") / F.col("weight"))).alias("scale"),
    )
    state = shared.withColumns({"effect": F.lit(0.0), "step": F.col("residual") / F.col("scale")}).checkpoint()

    sent = F.broadcast if state.count() <= MOST_SENT_WORDS else lambda words: words
    dot = lambda a, b: F.sum(F.col(a) * F.col(b))
    scaled = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("scale"))
    for number in range(MOST_STEPS):
        led = pairs.join(sent(state.select("lexeme_id", "step")), "lexeme_id").groupBy("user_id")
        led = led.agg(dot("n", "step").alias("led"), (F.sum("n") + ridge).alias("weight"))
        passed = pairs.join(led, "user_id").groupBy("lexeme_id").agg(F.sum(F.col("n") * F.col("led") / F.col("weight")).alias("passed"))
        image = (F.col("traces") + ridge) * F.col("step") - F.col("passed")
        state = state.join(passed, "lexeme_id").withColumn("image", image).drop("passed").checkpoint()
        size, smallest, along, left, cross, after = state.agg(
            F.sqrt(dot("residual", "residual")),
            F.min(F.abs(F.lit(mean) + F.col("effect"))),
            dot("step", "image"),
            scaled("residual", "residual"),
            scaled("residual", "image"),
            scaled("image", "image"),
        ).first()
        log.info("step %d: no effect is off by more than %.3g", number, size / ridge)
        if size / ridge <= max(precision * smallest, FINEST) or not along:
            break
        far = left / along
        turn = max(left - 2 * far * cross + far * far * after, 0.0) / left
        residual = F.col("residual") - far * F.col("image")
        state = state.select(
            "lexeme_id", "traces", "recall", "scale",
            (F.col("effect") + far * F.col("step")).alias("effect"),
            residual.alias("residual"),
            (residual / F.col("scale") + turn * F.col("step")).alias("step"),
        )
    else:
        raise RuntimeError(f"no solution of the asked precision after {MOST_STEPS} steps")
    return state.select(
        "lexeme_id",
        "traces",
        (F.col("recall") / F.col("traces")).alias("avg_recall"),
        (F.lit(mean) + F.col("effect")).alias("adjusted_recall"),
    )
