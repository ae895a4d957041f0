"""A model of forgetting: recall halves with every half-life that passes without practice.

Recall ``t`` days after the last practice is ``2 ** (-t / h)``. The half-life
``h`` is two to the power of a weighted sum: a few weights shared by all traces
(how often the word was recalled and missed before) and one weight per word. A
word that was never trained takes its language's mean weight.

All weights are fitted together by damped Gauss-Newton steps. One step is one
aggregation of the traces to sums per word. From these the shared weights follow
by solving a system as small as their number, and each word's weight from its
own sums, so a vocabulary of any size stays distributed.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.functions.ratios import SECONDS_PER_DAY
from recallflow.functions.split import held_out
from recallflow.model.bundle import MARKER, complete_stamps, new_version
from recallflow.session import shared_root

log = logging.getLogger(__name__)

SHORTEST_DAYS = 15 / (24 * 60)
LONGEST_DAYS = 274.0
FEATURES = ("always", "recalled", "missed", "share", "unseen")
COUNTS = ("history_seen", "history_correct")
START = (2.0, 0.5, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class FitSettings:
    """``ridge`` pulls word weights towards zero; fitting ends when a step lowers the error by less than ``tolerance`` of it."""

    ridge: float = 0.1
    tolerance: float = 1e-4
    most_steps: int = 20


@dataclass(frozen=True)
class HalfLifeModel:
    """Fitted weights: shared ones in the order of FEATURES, then tables of words and of languages."""

    shared: tuple[float, ...]
    words: DataFrame
    languages: DataFrame

    def add_half_life(self, rows: DataFrame, seen: str = "history_seen", correct: str = "history_correct") -> DataFrame:
        """Add ``half_life_days`` to rows of lexeme_id, learning_language and the two counts."""
        words = self.words.select(F.col("lexeme_id").alias("_word"), F.col("weight").alias("_w"))
        languages = self.languages.select(F.col("learning_language").alias("_language"), F.col("weight").alias("_l"))
        known = rows.join(words, F.col("lexeme_id") == F.col("_word"), "left")
        known = known.join(languages, F.col("learning_language") == F.col("_language"), "left")
        exponent = _exponent(self.shared, history_features(F.col(seen), F.col(correct)), F.coalesce("_w", "_l", F.lit(0.0)))
        return known.withColumn("half_life_days", F.pow(F.lit(2.0), exponent)).drop("_word", "_w", "_language", "_l")


def history_features(seen: Column, correct: Column) -> list[Column]:
    """What the counts of earlier practice tell, in the order of FEATURES."""
    log2 = lambda c: F.log2(c.cast("double") + 1)
    share = F.when(seen > 0, F.least(correct / seen, F.lit(1.0))).otherwise(0.0)
    return [F.lit(1.0), log2(correct), log2(F.greatest(seen - correct, F.lit(0))), share, (seen == 0).cast("double")]


def _exponent(shared: tuple[float, ...], features: list[Column], word: Column) -> Column:
    total = word
    for weight, feature in zip(shared, features, strict=True):
        total = total + F.lit(float(weight)) * feature
    return F.greatest(F.least(total, F.lit(math.log2(LONGEST_DAYS))), F.lit(math.log2(SHORTEST_DAYS)))


def recall_after(days: Column, half_life_days: Column) -> Column:
    """Expected recall when ``days`` have passed since the last practice."""
    return F.pow(F.lit(2.0), -days / half_life_days)


def practice_rows(traces: DataFrame) -> DataFrame:
    """Traces that can teach the model: recall, time since the last practice and earlier counts known and not negative."""
    needed = [F.col(c) >= 0 for c in ("p_recall", "delta", *COUNTS)]
    usable = traces.where(needed[0] & needed[1] & needed[2] & needed[3])
    days = (F.col("delta") / SECONDS_PER_DAY).alias("days")
    return usable.select("lexeme_id", "learning_language", *COUNTS, "p_recall", days, held_out("row_id").alias("held_out"))


def _sums(rows: DataFrame, weights: DataFrame, shared: tuple[float, ...]) -> DataFrame:
    """Per word: its weight, the squared error, and the sums that the next step needs."""
    weights = weights.select(F.col("lexeme_id").alias("_word"), "weight")
    known = rows.join(weights, F.col("lexeme_id").eqNullSafe(F.col("_word")), "left")
    known = known.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    features = history_features(*[F.col(c) for c in COUNTS])
    exponent = _exponent(shared, features, F.col("weight"))
    known = known.select("lexeme_id", "learning_language", "weight", "p_recall", "days", exponent.alias("e"), *[f.alias(n) for f, n in zip(features, FEATURES, strict=True)])
    passed = F.col("days") / F.pow(F.lit(2.0), F.col("e"))
    known = known.withColumn("passed", passed).withColumn("expected", F.pow(F.lit(2.0), -F.col("passed")))
    inside = (F.col("e") > math.log2(SHORTEST_DAYS)) & (F.col("e") < math.log2(LONGEST_DAYS))
    slope = F.when(inside, math.log(2) ** 2 * F.col("passed") * F.col("expected")).otherwise(0.0)
    known = known.withColumn("slope", slope).withColumn("miss", F.col("p_recall") - F.col("expected"))
    square, pull = F.col("slope") * F.col("slope"), F.col("slope") * F.col("miss")
    totals = [F.sum(F.col("miss") * F.col("miss")).alias("error"), F.sum(square).alias("square"), F.sum(pull).alias("pull")]
    totals += [F.sum(square * F.col(a)).alias(f"s_{a}") for a in FEATURES]
    totals += [F.sum(pull * F.col(a)).alias(f"p_{a}") for a in FEATURES]
    totals += [F.sum(square * F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    return known.groupBy("lexeme_id", "weight").agg(F.min("learning_language").alias("learning_language"), *totals)


def _shared_step(sums: DataFrame, damping: float, ridge: float) -> np.ndarray:
    """How much to change the shared weights, with the words' own changes taken out of the system."""
    own = F.col("square") + (ridge + damping)
    pull = F.col("pull") - ridge * F.col("weight")
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    row = sums.agg(
        *[F.sum(F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") / own) for a, b in pairs],
        *[F.sum(F.col(f"p_{a}") - F.col(f"s_{a}") * pull / own) for a in FEATURES],
    ).first()
    system = np.eye(len(FEATURES)) * (damping + 1e-6)
    for (a, b), value in zip(pairs, row, strict=False):
        i, j = FEATURES.index(a), FEATURES.index(b)
        system[i, j] += value
        system[j, i] += value if i != j else 0.0
    return np.linalg.solve(system, np.array(row[len(pairs) :], float))


def _word_step(sums: DataFrame, change: np.ndarray, damping: float, ridge: float) -> DataFrame:
    """The words' new weights after the shared ones changed."""
    pull = F.col("pull") - ridge * F.col("weight")
    for name, moved in zip(FEATURES, change, strict=True):
        pull = pull - F.lit(float(moved)) * F.col(f"s_{name}")
    return sums.select("lexeme_id", (F.col("weight") + pull / (F.col("square") + (ridge + damping))).alias("weight"))


def fit_half_life(rows: DataFrame, settings: FitSettings = FitSettings()) -> HalfLifeModel:
    """Fit the model to :func:`practice_rows`. Rows without a word count as one more word, whose weight is not kept."""
    spark = rows.sparkSession
    shared_root(spark)
    rows = rows.checkpoint()
    shared, damping, best = tuple(START), 1.0, None
    weights = spark.createDataFrame([], "lexeme_id string, weight double")
    for step in range(settings.most_steps):
        sums = _sums(rows, weights, shared).checkpoint()
        error = sums.agg(F.sum(F.col("error") + settings.ridge * F.col("weight") ** 2)).first()[0]
        if error is None:
            break
        log.info("step %d: squared error %.4f", step, error)
        if best is None or error < best[0]:
            done = best is not None and best[0] - error <= settings.tolerance * best[0]
            best, damping = (error, shared, sums), damping / 4
            if done:
                break
        else:
            damping *= 16  # too long a step: go back and take a shorter one
        _, shared, sums = best
        change = _shared_step(sums, damping, settings.ridge)
        weights = _word_step(sums, change, damping, settings.ridge)
        shared = tuple(float(a + b) for a, b in zip(shared, change, strict=True))
    if best is None:
        return HalfLifeModel(tuple(START), weights, spark.createDataFrame([], "learning_language string, weight double"))
    _, shared, sums = best
    mean = F.try_divide(F.sum(F.col("weight") * F.col("square")), F.sum("square"))
    languages = sums.where("learning_language is not null").groupBy("learning_language").agg(F.coalesce(mean, F.lit(0.0)).alias("weight"))
    return HalfLifeModel(shared, sums.where("lexeme_id is not null").select("lexeme_id", "weight"), languages)


def evaluate_half_life(model: HalfLifeModel, rows: DataFrame) -> DataFrame:
    """One row: train_rows, test_rows, and on held-out rows baseline_mse (of the training mean) and the model's mse."""
    trained = rows.where(~F.col("held_out")).agg(F.count("*").alias("n"), F.avg("p_recall").alias("mean")).first()
    scored = model.add_half_life(rows.where("held_out"))
    miss = F.col("p_recall") - recall_after(F.col("days"), F.col("half_life_days"))
    return scored.agg(
        F.lit(trained["n"]).cast("long").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.avg((F.col("p_recall") - F.lit(trained["mean"]).cast("double")) ** 2).alias("baseline_mse"),
        F.avg(miss**2).alias("mse"),
    )


def save_half_life(spark: SparkSession, store: str, model: HalfLifeModel, when: dt.datetime | None = None) -> str:
    """Store the model as a new version and return its stamp; readers see it once it is complete."""
    stamp = new_version(spark, store, when)
    folder = f"{store}/{stamp}"
    shared = spark.createDataFrame(list(zip(FEATURES, model.shared, strict=True)), "feature string, weight double")
    shared.coalesce(1).write.parquet(f"{folder}/shared")
    model.words.write.parquet(f"{folder}/words")
    model.languages.write.parquet(f"{folder}/languages")
    spark.createDataFrame([(stamp,)], "stamp string").coalesce(1).write.text(f"{folder}/{MARKER}")
    return stamp


def load_half_life(spark: SparkSession, store: str) -> HalfLifeModel:
    """The newest complete model of the store; fails when there is none."""
    stamps = complete_stamps(spark, store)
    if not stamps:
        raise FileNotFoundError(f"no complete half-life model in {store}")
    read = lambda part: spark.read.parquet(f"{store}/{stamps[-1]}/{part}")
    shared = dict(read("shared").collect())
    return HalfLifeModel(tuple(shared[f] for f in FEATURES), read("words"), read("languages"))
