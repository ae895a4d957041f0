"""Jobs over the practice trace history: derived tables, reports and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.functions.formatting import recall_text
from recallflow.functions.ratios import accuracy_rate
from recallflow.functions.split import held_out
from recallflow.operators import adjusted, backtest, dedup, difficulty, features, ranking, summaries
from recallflow.sources.tables import read_requests, read_traces

DEFAULT_AS_OF = ranking.DEFAULT_AS_OF

# --------------------------------------------------------------------------
# Derived tables


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table over every trace."""
    return features.training_features(read_traces(spark, data_dir))


TRAINING_FEATURES_SQL = """
SELECT row_id, user_id, learning_language, lexeme_id, p_recall,
       CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS accuracy_rate,
       CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS session_accuracy,
       CAST(delta AS DOUBLE) / 86400 AS delta_days
FROM practice_traces
"""


def learner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner history table: every trace without its interface language."""
    return features.learner_history(read_traces(spark, data_dir))


LEARNER_HISTORY_SQL = """
SELECT row_id, user_id, "timestamp", learning_language, lexeme_id, lexeme_string, delta, p_recall,
       history_seen, history_correct, session_seen, session_correct, batch_stamp
FROM practice_traces
"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring inputs for every history row."""
    return features.serving_features(features.learner_history(read_traces(spark, data_dir)))


SERVING_FEATURES_SQL = """
SELECT row_id, user_id, learning_language, lexeme_id, lexeme_string,
       CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS accuracy_rate,
       CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS session_accuracy,
       CAST(delta AS DOUBLE) / 86400 AS delta_days
FROM practice_traces
"""


def trace_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-trace ratios."""
    return features.trace_ratios(read_traces(spark, data_dir))


TRACE_RATIOS_SQL = """
SELECT row_id,
       CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS accuracy_rate,
       CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS session_accuracy,
       CAST(delta AS DOUBLE) / 86400 AS delta_days,
       1 - CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS error_rate
FROM practice_traces
"""


def learner_lookup(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """One learner's history by exact id; by default the most active learner."""
    traces = read_traces(spark, data_dir)
    if user_id is None:
        top = summaries.most_active_learners(traces, top=1).select("user_id").collect()
        user_id = top[0]["user_id"] if top else ""
    return features.lookup_learner(features.learner_history(traces), user_id)


LEARNER_LOOKUP_SQL = """
WITH top AS (
  SELECT user_id FROM (SELECT DISTINCT user_id, row_id FROM practice_traces WHERE user_id IS NOT NULL)
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT row_id, user_id, "timestamp", learning_language, lexeme_id, lexeme_string, delta, p_recall,
       history_seen, history_correct, session_seen, session_correct, batch_stamp
FROM practice_traces WHERE user_id = (SELECT user_id FROM top)
"""

# --------------------------------------------------------------------------
# Word difficulty


def word_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time difficulty of every word string."""
    return difficulty.word_difficulty(read_traces(spark, data_dir))


WORD_DIFFICULTY_SQL = """
SELECT lexeme_string,
       avg(p_recall) AS avg_recall,
       avg(1 - CAST(session_correct AS DOUBLE) / nullif(session_seen, 0)) AS error_rate,
       CAST(sum(session_seen) AS BIGINT) AS total_seen
FROM practice_traces GROUP BY lexeme_string
"""


def word_difficulty_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word difficulty per raw batch."""
    return difficulty.word_difficulty(read_traces(spark, data_dir), by=("batch_stamp",))


WORD_DIFFICULTY_BY_BATCH_SQL = """
SELECT batch_stamp, lexeme_string,
       avg(p_recall) AS avg_recall,
       avg(1 - CAST(session_correct AS DOUBLE) / nullif(session_seen, 0)) AS error_rate,
       CAST(sum(session_seen) AS BIGINT) AS total_seen
FROM practice_traces GROUP BY batch_stamp, lexeme_string
"""


def hardest_words(spark: SparkSession, data_dir: str, top: int = 20, min_seen: int = 1) -> DataFrame:
    """The hardest word strings by session error rate."""
    return difficulty.hardest_words(
        difficulty.word_difficulty(read_traces(spark, data_dir)), top=top, min_seen=min_seen
    )


HARDEST_WORDS_SQL = """
WITH d AS (
  SELECT lexeme_string,
         avg(1 - CAST(session_correct AS DOUBLE) / nullif(session_seen, 0)) AS error_rate,
         CAST(sum(session_seen) AS BIGINT) AS total_seen
  FROM practice_traces GROUP BY lexeme_string
), q AS (
  SELECT * FROM d WHERE lexeme_string IS NOT NULL AND error_rate IS NOT NULL AND total_seen >= 1
)
SELECT CAST(row_number() OVER (ORDER BY round(error_rate, 9) DESC, total_seen DESC, lexeme_string COLLATE "binary" ASC) AS INTEGER) AS rank,
       lexeme_string, error_rate, total_seen
FROM q QUALIFY rank <= 20
"""

# --------------------------------------------------------------------------
# Choosing one trace


def first_trace_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's first trace of each word (null ids are their own value)."""
    return dedup.first_trace_per_word(read_traces(spark, data_dir))


_PAIR_COLUMNS = """row_id, user_id, "timestamp", learning_language, lexeme_id, lexeme_string, delta, p_recall,
       history_seen, history_correct, session_seen, session_correct"""

FIRST_TRACE_PER_WORD_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM practice_traces
QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY row_id, batch_stamp) = 1
"""


def latest_trace_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's most recent trace of each word."""
    return dedup.latest_trace_per_word(read_traces(spark, data_dir))


LATEST_TRACE_PER_WORD_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM practice_traces
QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY row_id DESC, batch_stamp) = 1
"""


def trace_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trace: its first delivery."""
    return dedup.first_delivery(read_traces(spark, data_dir))


TRACE_DEDUP_SQL = """
SELECT * FROM practice_traces
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_stamp) = 1
"""

# --------------------------------------------------------------------------
# Reports


def learner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: distinct traces, words and languages, first and last session, mean recall."""
    return summaries.learner_summary(read_traces(spark, data_dir))


_DISTINCT_TRACES = """(SELECT * FROM practice_traces
 QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_stamp) = 1)"""

LEARNER_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS traces, count(DISTINCT lexeme_id) AS words,
       count(DISTINCT learning_language) AS languages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen, avg(p_recall) AS avg_recall
FROM {_DISTINCT_TRACES} t WHERE user_id IS NOT NULL GROUP BY user_id
"""


def language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per studied and interface language: traces, learners and mean recall."""
    return summaries.language_summary(read_traces(spark, data_dir))


LANGUAGE_SUMMARY_SQL = f"""
SELECT learning_language, ui_language, count(*) AS traces, count(DISTINCT user_id) AS learners,
       avg(p_recall) AS avg_recall
FROM {_DISTINCT_TRACES} t GROUP BY learning_language, ui_language
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and studied language: traces, active learners and items seen."""
    return summaries.daily_activity(read_traces(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
SELECT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, learning_language,
       count(*) AS traces, count(DISTINCT user_id) AS learners,
       CAST(coalesce(sum(session_seen), 0) AS BIGINT) AS items_seen
FROM {_DISTINCT_TRACES} t WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_seconds: int = 86400) -> DataFrame:
    """Traces stored in a batch more than a day (or max_delay_seconds) after their session."""
    return summaries.late_arrivals(read_traces(spark, data_dir), max_delay_seconds)


LATE_ARRIVALS_SQL = """
SELECT row_id, batch_stamp, "timestamp",
       CAST(epoch(strptime(batch_stamp, '%Y%m%d_%H%M%S')) AS BIGINT) - "timestamp" AS lateness_seconds
FROM practice_traces
WHERE "timestamp" IS NOT NULL
  AND CAST(epoch(strptime(batch_stamp, '%Y%m%d_%H%M%S')) AS BIGINT) - "timestamp" > 86400
"""


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw batch: rows, distinct traces and learners, session time range."""
    return summaries.batch_summary(read_traces(spark, data_dir))


BATCH_SUMMARY_SQL = """
SELECT batch_stamp, count(*) AS rows, count(DISTINCT row_id) AS traces, count(DISTINCT user_id) AS learners,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM practice_traces GROUP BY batch_stamp
"""


def recall_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forgetting curve: traces and mean recall per language and whole days since last practice."""
    return summaries.recall_by_interval(read_traces(spark, data_dir))


RECALL_BY_INTERVAL_SQL = f"""
SELECT learning_language, CAST(floor(delta / 86400) AS BIGINT) AS days, count(*) AS traces,
       avg(p_recall) AS avg_recall
FROM {_DISTINCT_TRACES} t WHERE delta IS NOT NULL AND learning_language IS NOT NULL GROUP BY 1, 2
"""


def most_active_learners(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten learners with the most distinct traces."""
    return summaries.most_active_learners(read_traces(spark, data_dir), top)


MOST_ACTIVE_LEARNERS_SQL = """
WITH c AS (
  SELECT user_id, count(DISTINCT row_id) AS traces FROM practice_traces
  WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY traces DESC, user_id COLLATE "binary") AS INTEGER) AS rank, user_id, traces
FROM c QUALIFY rank <= 10
"""


def word_recall_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: the previous trace of the same learner and word, and the change in recall."""
    return summaries.word_recall_change(read_traces(spark, data_dir))


WORD_RECALL_CHANGE_SQL = f"""
SELECT row_id, user_id, lexeme_id,
       lag(row_id) OVER w AS prev_row_id,
       p_recall - lag(p_recall) OVER w AS recall_change
FROM {_DISTINCT_TRACES} t WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id, lexeme_id ORDER BY row_id)
"""


def request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review request: whether the learner is known and how many words they have."""
    return summaries.request_resolution(read_requests(spark, data_dir), read_traces(spark, data_dir))


REQUEST_RESOLUTION_SQL = """
WITH w AS (
  SELECT user_id, count(DISTINCT lexeme_id) AS words FROM practice_traces
  WHERE user_id <> '' GROUP BY user_id
)
SELECT r.request_id, r.user_id, w.user_id IS NOT NULL AS known, CAST(coalesce(w.words, 0) AS BIGINT) AS words
FROM review_requests r LEFT JOIN w ON r.user_id = w.user_id
"""


def adjusted_word_difficulty(spark: SparkSession, data_dir: str, ridge: float = 1.0) -> DataFrame:
    """Each word's recall as an average learner would have it, beside its plain mean."""
    return adjusted.adjusted_word_difficulty(read_traces(spark, data_dir), ridge)


DEFAULT_CUTOFF = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How well learners later recalled the words they would have been recommended at ``cutoff``, against their other words."""
    return backtest.recommendation_backtest(read_traces(spark, data_dir), int(cutoff.timestamp()))


RECOMMENDATION_BACKTEST_SQL = """
WITH once AS (
  SELECT * FROM practice_traces QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_stamp) = 1
), known AS (
  SELECT *, "timestamp" < 1709510400 AS past FROM once
  WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL AND "timestamp" IS NOT NULL
), first AS (
  SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id, past ORDER BY row_id) = 1
), scored AS (
  SELECT user_id, lexeme_id, CAST(printf('%.2f', CAST(history_correct AS DOUBLE) / nullif(history_seen, 0)) AS DOUBLE) AS score
  FROM first WHERE past
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score NULLS LAST, lexeme_id) AS place FROM scored
)
SELECT CAST(CASE WHEN place <= 10 THEN place ELSE 0 END AS INTEGER) AS rank, count(*) AS pairs,
       count(f.row_id) AS practised_again, avg(f.p_recall) AS avg_recall
FROM ranked r LEFT JOIN first f ON NOT f.past AND f.user_id = r.user_id AND f.lexeme_id = r.lexeme_id
GROUP BY 1
"""


def trace_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every trace into a clean table and a quarantine table (with the
    broken rule), and return each trace's verdict as read back from both."""
    from recallflow.plans.quality import read_verdicts, split_valid
    from recallflow.session import fresh_folder

    folder = fresh_folder(spark, "validation")
    split_valid(read_traces(spark, data_dir), f"{folder}/clean", f"{folder}/quarantine")
    return read_verdicts(spark, f"{folder}/clean", f"{folder}/quarantine")


TRACE_VALIDATION_SQL = """
WITH r AS (
  SELECT row_id, batch_stamp,
         CASE WHEN user_id IS NULL THEN 'missing user_id'
              WHEN lexeme_id IS NULL THEN 'missing lexeme_id'
              WHEN "timestamp" IS NULL THEN 'missing timestamp'
              WHEN coalesce(history_seen < 0 OR history_correct < 0 OR session_seen < 0 OR session_correct < 0, false)
                THEN 'negative count'
              WHEN coalesce(history_correct > history_seen, false) THEN 'history_correct exceeds history_seen'
              WHEN coalesce(session_correct > session_seen, false) THEN 'session_correct exceeds session_seen'
              WHEN coalesce(p_recall < 0 OR p_recall > 1, false) THEN 'p_recall outside 0..1'
         END AS reason
  FROM practice_traces
)
SELECT row_id, batch_stamp, reason IS NULL AS valid, reason FROM r
"""


def approx_daily_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct learners per UTC day."""
    return summaries.approx_daily_learners(read_traces(spark, data_dir))


def approx_word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct learners who practised each word."""
    return summaries.approx_word_reach(read_traces(spark, data_dir))


def approx_recall_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of session recall per studied language."""
    return summaries.approx_recall_quantiles(read_traces(spark, data_dir))


# --------------------------------------------------------------------------
# Scores, formatting and ranking. Until a model scores them, a word's past
# accuracy stands in for its predicted recall.


def recall_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-decimal text of every trace's recall."""
    return read_traces(spark, data_dir).select("row_id", "p_recall", recall_text("p_recall").alias("recall_text"))


RECALL_FORMAT_SQL = """
SELECT row_id, p_recall, CASE WHEN p_recall IS NULL THEN NULL ELSE printf('%.2f', p_recall) END AS recall_text
FROM practice_traces
"""


def _scored_first_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    first = dedup.first_trace_per_word(read_traces(spark, data_dir), require_keys=True)
    return first.withColumn("score", accuracy_rate())


_FIRST_SCORED = """
WITH f AS (
  SELECT user_id, lexeme_id, lexeme_string, history_correct, history_seen, row_id FROM practice_traces
  WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY row_id, batch_stamp) = 1
), s AS (
  SELECT user_id, lexeme_id, lexeme_string, CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS score FROM f
), t AS (
  SELECT *, CASE WHEN score IS NULL THEN NULL ELSE printf('%.2f', score) END AS predicted_recall FROM s
)"""


def mastery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mastered words: the two-decimal score of the first trace is exactly 1.00."""
    text = recall_text(F.col("score"))
    return _scored_first_traces(spark, data_dir).select(
        "user_id", "lexeme_id", text.alias("predicted_recall"), ranking.mastery_flag(text).alias("mastered")
    )


MASTERY_FLAG_SQL = _FIRST_SCORED + """
SELECT user_id, lexeme_id, predicted_recall,
       CASE WHEN predicted_recall IS NULL THEN NULL ELSE predicted_recall = '1.00' END AS mastered
FROM t
"""


def weakest_words(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each learner's ten weakest words by the stand-in score."""
    ranked = ranking.weakest_words(_scored_first_traces(spark, data_dir), "score", top)
    return ranked.select("user_id", "rank", "lexeme_id", "lexeme_string", "predicted_recall")


WEAKEST_WORDS_SQL = _FIRST_SCORED + """
, r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
           ORDER BY CAST(predicted_recall AS DOUBLE) ASC NULLS LAST, lexeme_id COLLATE "binary") AS INTEGER) AS rank
  FROM t
)
SELECT user_id, rank, lexeme_id, lexeme_string, predicted_recall FROM r WHERE rank <= 10
"""


def recommendation_payload(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each learner's ranked words as the JSON response the app returns."""
    ranked = ranking.weakest_words(_scored_first_traces(spark, data_dir), "score", top)
    return ranking.recommendation_payload(ranked)


RECOMMENDATION_PAYLOAD_SQL = _FIRST_SCORED + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
           ORDER BY CAST(predicted_recall AS DOUBLE) ASC NULLS LAST, lexeme_id COLLATE "binary") AS rank
  FROM t
)
SELECT user_id,
       CAST(to_json(list(json_object('lexeme_id', lexeme_id, 'predicted_recall', predicted_recall,
                                     'lexeme_string', lexeme_string) ORDER BY rank)) AS VARCHAR) AS recommendations
FROM r WHERE rank <= 10 GROUP BY user_id
"""


def review_schedule(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Review priority and next review date of every trace from its recall."""
    return ranking.review_schedule(read_traces(spark, data_dir), "p_recall", as_of)


REVIEW_SCHEDULE_SQL = """
SELECT row_id, 1 - p_recall AS priority,
       CAST(CASE WHEN p_recall > 0.8 THEN 7 WHEN p_recall > 0.5 THEN 3 ELSE 1 END AS INTEGER) AS interval_days,
       TIMESTAMPTZ '2024-03-11 00:00:00+00' + to_days(CASE WHEN p_recall > 0.8 THEN 7 WHEN p_recall > 0.5 THEN 3 ELSE 1 END) AS next_review
FROM practice_traces
"""


def due_reviews(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Words due for review by ``as_of``."""
    latest = dedup.latest_trace_per_word(read_traces(spark, data_dir), require_keys=True)
    return ranking.due_reviews(latest, as_of)


DUE_REVIEWS_SQL = """
WITH l AS (
  SELECT user_id, lexeme_id, "timestamp", p_recall, row_id FROM practice_traces
  WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY row_id DESC, batch_stamp) = 1
), d AS (
  SELECT user_id, lexeme_id, to_timestamp("timestamp") AS last_practiced,
         CAST(CASE WHEN p_recall > 0.8 THEN 7 WHEN p_recall > 0.5 THEN 3 ELSE 1 END AS INTEGER) AS interval_days
  FROM l WHERE "timestamp" IS NOT NULL
)
SELECT user_id, lexeme_id, last_practiced, interval_days, last_practiced + to_days(interval_days) AS due_at
FROM d WHERE last_practiced + to_days(interval_days) <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace with its side of the reproducible 80/20 split."""
    return read_traces(spark, data_dir).select("row_id", held_out("row_id").alias("held_out"))


_HELD_OUT = "CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 20"

TRAIN_TEST_SPLIT_SQL = f"SELECT row_id, {_HELD_OUT} AS held_out FROM practice_traces"


def recall_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the stand-in score (past accuracy) against recall."""
    from recallflow.model.recall import mean_squared_error

    held = read_traces(spark, data_dir).where(held_out("row_id")).withColumn("prediction", accuracy_rate())
    return mean_squared_error(held, "p_recall", "prediction")


RECALL_MSE_SQL = f"""
WITH h AS (
  SELECT p_recall, CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS prediction
  FROM practice_traces WHERE {_HELD_OUT}
)
SELECT count(*) AS rows, avg((p_recall - prediction) * (p_recall - prediction)) AS mse
FROM h WHERE p_recall IS NOT NULL AND prediction IS NOT NULL
"""


def prediction_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first held-out labelled rows with true and stand-in predicted recall."""
    held = read_traces(spark, data_dir).where(held_out("row_id") & F.col("p_recall").isNotNull())
    first = held.orderBy("row_id", "batch_stamp").limit(n)
    return first.select(
        "row_id",
        recall_text("p_recall").alias("true_recall"),
        recall_text(accuracy_rate()).alias("predicted_recall"),
    )


PREDICTION_SAMPLE_SQL = f"""
SELECT row_id, printf('%.2f', p_recall) AS true_recall,
       CASE WHEN history_seen = 0 OR history_correct IS NULL OR history_seen IS NULL THEN NULL
            ELSE printf('%.2f', CAST(history_correct AS DOUBLE) / history_seen) END AS predicted_recall
FROM practice_traces WHERE {_HELD_OUT} AND p_recall IS NOT NULL
ORDER BY row_id, batch_stamp LIMIT 5
"""


# --------------------------------------------------------------------------
# Previews and single-column functions


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Print the trace table's schema and return its first ``n`` rows by row_id, then batch_stamp."""
    stored = read_traces(spark, data_dir)
    stored.printSchema()
    return stored.orderBy("row_id", "batch_stamp").limit(n)


TABLE_PREVIEW_SQL = "SELECT * FROM practice_traces ORDER BY row_id, batch_stamp LIMIT 20"


def accuracy_rate_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past accuracy of every trace."""
    return read_traces(spark, data_dir).select("row_id", accuracy_rate().alias("accuracy_rate"))


ACCURACY_RATE_SQL = "SELECT row_id, CAST(history_correct AS DOUBLE) / nullif(history_seen, 0) AS accuracy_rate FROM practice_traces"


def session_accuracy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session accuracy of every trace."""
    from recallflow.functions.ratios import session_accuracy

    return read_traces(spark, data_dir).select("row_id", session_accuracy().alias("session_accuracy"))


SESSION_ACCURACY_SQL = "SELECT row_id, CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS session_accuracy FROM practice_traces"


def delta_days_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last practice of every trace."""
    from recallflow.functions.ratios import delta_days

    return read_traces(spark, data_dir).select("row_id", delta_days().alias("delta_days"))


DELTA_DAYS_SQL = "SELECT row_id, CAST(delta AS DOUBLE) / 86400 AS delta_days FROM practice_traces"


def error_rate_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session error rate of every trace."""
    from recallflow.functions.ratios import error_rate

    return read_traces(spark, data_dir).select("row_id", error_rate().alias("error_rate"))


ERROR_RATE_SQL = "SELECT row_id, 1 - CAST(session_correct AS DOUBLE) / nullif(session_seen, 0) AS error_rate FROM practice_traces"


def review_interval_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until the next review of every trace, from its recall."""
    from recallflow.functions.review import review_interval

    return read_traces(spark, data_dir).select("row_id", review_interval(F.col("p_recall")).alias("interval_days"))


REVIEW_INTERVAL_SQL = """
SELECT row_id, CAST(CASE WHEN p_recall > 0.8 THEN 7 WHEN p_recall > 0.5 THEN 3 ELSE 1 END AS INTEGER) AS interval_days
FROM practice_traces
"""


def review_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words falling due per UTC day and language, from each word's latest trace:
    the review capacity each day needs."""
    latest = dedup.latest_trace_per_word(read_traces(spark, data_dir), require_keys=True)
    return ranking.review_dates(latest, "learning_language").groupBy(
        F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("due_at").cast("timestamp_ntz"))).alias("day"),
        "learning_language",
    ).agg(F.count(F.lit(1)).alias("words"), F.countDistinct("user_id").alias("learners"))


REVIEW_LOAD_BY_DAY_SQL = """
WITH l AS (
  SELECT user_id, lexeme_id, learning_language, "timestamp", p_recall FROM practice_traces
  WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, lexeme_id ORDER BY row_id DESC, batch_stamp) = 1
), d AS (
  SELECT user_id, learning_language,
         "timestamp" + 86400 * CASE WHEN p_recall > 0.8 THEN 7 WHEN p_recall > 0.5 THEN 3 ELSE 1 END AS due_s
  FROM l WHERE "timestamp" IS NOT NULL
)
SELECT CAST(to_timestamp(due_s) AT TIME ZONE 'UTC' AS DATE) AS day, learning_language,
       count(*) AS words, count(DISTINCT user_id) AS learners
FROM d GROUP BY 1, 2
"""


def learner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week retention of learners per studied language."""
    return summaries.learner_retention(read_traces(spark, data_dir))


LEARNER_RETENTION_SQL = f"""
WITH w AS (
  SELECT DISTINCT learning_language, user_id,
         CAST(date_trunc('week', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week
  FROM {_DISTINCT_TRACES} t
  WHERE learning_language IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT a.learning_language, a.week, count(*) AS active, count(b.user_id) AS retained
FROM w a LEFT JOIN w b
  ON a.learning_language = b.learning_language AND a.user_id = b.user_id AND b.week = a.week + INTERVAL 7 DAY
GROUP BY a.learning_language, a.week
"""


def word_forgetting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary ordered by how fast each word is forgotten."""
    return summaries.word_forgetting_rate(read_traces(spark, data_dir))


WORD_FORGETTING_RATE_SQL = f"""
WITH s AS (
  SELECT lexeme_id, count(*) FILTER (delta IS NOT NULL AND p_recall IS NOT NULL) AS traces,
         CASE WHEN count(DISTINCT delta) FILTER (p_recall IS NOT NULL) > 1 THEN regr_slope(p_recall, delta / 86400.0) END AS slope
  FROM {_DISTINCT_TRACES} t WHERE lexeme_id IS NOT NULL GROUP BY lexeme_id
)
SELECT lexeme_id, traces, slope,
       CASE WHEN slope IS NOT NULL THEN row_number() OVER (ORDER BY slope IS NULL, round(slope, 9), lexeme_id) END AS rank
FROM s
"""


def new_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten widely practised words per learner and language that the learner has not met."""
    return summaries.new_word_suggestions(read_traces(spark, data_dir))


NEW_WORD_SUGGESTIONS_SQL = """
WITH w AS (
  SELECT learning_language, lexeme_id, count(DISTINCT user_id) AS learners FROM practice_traces
  WHERE learning_language IS NOT NULL AND lexeme_id IS NOT NULL GROUP BY ALL
), s AS (
  SELECT DISTINCT user_id, learning_language FROM practice_traces WHERE user_id IS NOT NULL AND learning_language IS NOT NULL
), n AS (SELECT lexeme_id, min(lexeme_string) AS lexeme_string FROM practice_traces GROUP BY lexeme_id),
k AS (SELECT DISTINCT user_id, lexeme_id FROM practice_traces WHERE user_id IS NOT NULL AND lexeme_id IS NOT NULL)
SELECT s.user_id, s.learning_language,
       CAST(row_number() OVER (PARTITION BY s.user_id, s.learning_language ORDER BY learners DESC, w.lexeme_id) AS INTEGER) AS rank,
       w.lexeme_id, lexeme_string, learners
FROM s JOIN w USING (learning_language) JOIN n ON n.lexeme_id = w.lexeme_id
ANTI JOIN k ON k.user_id = s.user_id AND k.lexeme_id = w.lexeme_id
QUALIFY rank <= 10
"""
