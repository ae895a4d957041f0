"""Jobs around the recall model: dictionaries, features, fitting, prediction,
bundles, training and recommendations.

Training and serving share one model store per data folder, under the
session's shared checkpoint folder, unless a store is given: training adds a
bundle version, serving loads the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.model.bundle import complete_stamps, load_newest_bundle
from recallflow.model.features import coded_features, feature_array
from recallflow.model.recall import TreeSettings, predict_recall
from recallflow.operators.dictionary import label_dictionary as fit_dictionary
from recallflow.operators.dictionary import label_encode as encode
from recallflow.operators.features import learner_history, training_features
from recallflow.plans import recommend as recommend_plan
from recallflow.plans import training
from recallflow.schema import FEATURE_COLUMNS
from recallflow.session import fresh_folder, shared_root
from recallflow.sources.tables import read_requests, read_traces

# Features of the leak-free variant: session accuracy is left out because the
# recall label is that same ratio.
NO_LEAK_FEATURES = ("user_id", "learning_language", "lexeme_id", "accuracy_rate", "delta_days")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sorted codes of learners, languages and words over all traces."""
    return fit_dictionary(read_traces(spark, data_dir))


LABEL_DICTIONARY_SQL = """
SELECT 'user_id' AS "column", v AS value, CAST(dense_rank() OVER (ORDER BY v) - 1 AS BIGINT) AS code
FROM (SELECT DISTINCT user_id AS v FROM practice_traces WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'learning_language', v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS BIGINT)
FROM (SELECT DISTINCT learning_language AS v FROM practice_traces WHERE learning_language IS NOT NULL)
UNION ALL
SELECT 'lexeme_id', v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS BIGINT)
FROM (SELECT DISTINCT lexeme_id AS v FROM practice_traces WHERE lexeme_id IS NOT NULL)
"""


def label_encode(spark: SparkSession, data_dir: str, on_unseen: str = "error") -> DataFrame:
    """Every trace's learner, language and word codes."""
    traces = read_traces(spark, data_dir)
    dictionary = fit_dictionary(traces).checkpoint(eager=True)
    return encode(traces.select("row_id", "user_id", "learning_language", "lexeme_id"), dictionary, on_unseen).select(
        "row_id", "user_code", "language_code", "lexeme_code"
    )


LABEL_ENCODE_SQL = """
WITH u AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT user_id AS v FROM practice_traces WHERE user_id IS NOT NULL)),
     l AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT learning_language AS v FROM practice_traces WHERE learning_language IS NOT NULL)),
     x AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT lexeme_id AS v FROM practice_traces WHERE lexeme_id IS NOT NULL))
SELECT t.row_id, CAST(u.c AS BIGINT) AS user_code, CAST(l.c AS BIGINT) AS language_code, CAST(x.c AS BIGINT) AS lexeme_code
FROM practice_traces t
LEFT JOIN u ON t.user_id = u.v LEFT JOIN l ON t.learning_language = l.v LEFT JOIN x ON t.lexeme_id = x.v
"""


def feature_vector(spark: SparkSession, data_dir: str, features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """The model features of each labelled trace as one array, beside the label."""
    traces = read_traces(spark, data_dir)
    dictionary = fit_dictionary(traces).checkpoint(eager=True)
    return feature_array(coded_features(traces, dictionary, features), features)


FEATURE_VECTOR_SQL = """
WITH u AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT user_id AS v FROM practice_traces WHERE user_id IS NOT NULL)),
     l AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT learning_language AS v FROM practice_traces WHERE learning_language IS NOT NULL)),
     x AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT lexeme_id AS v FROM practice_traces WHERE lexeme_id IS NOT NULL))
SELECT t.row_id,
       [coalesce(CAST(u.c AS DOUBLE), -1), coalesce(CAST(l.c AS DOUBLE), -1), coalesce(CAST(x.c AS DOUBLE), -1),
        coalesce(CAST(history_correct AS DOUBLE) / nullif(history_seen, 0), -1),
        coalesce(CAST(session_correct AS DOUBLE) / nullif(session_seen, 0), -1),
        coalesce(CAST(delta AS DOUBLE) / 86400, -1)] AS features,
       t.p_recall AS label
FROM practice_traces t
LEFT JOIN u ON t.user_id = u.v LEFT JOIN l ON t.learning_language = l.v LEFT JOIN x ON t.lexeme_id = x.v
WHERE t.p_recall IS NOT NULL
"""


def _trained(spark: SparkSession, data_dir: str, features: tuple[str, ...] = FEATURE_COLUMNS):
    rows = training_features(read_traces(spark, data_dir))
    dictionary, coded = training.prepare(rows, features)
    model = training.fit(coded, features, TreeSettings())
    return dictionary, coded, model


def recall_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trees on the training rows; one row per feature with its importance."""
    _, coded, model = _trained(spark, data_dir)
    importances = model.featureImportances.toArray().tolist()
    train_rows = coded.where(~F.col("held_out")).count()
    return spark.createDataFrame(
        [(name, float(importances[i]), model.getNumTrees, train_rows) for i, name in enumerate(FEATURE_COLUMNS)],
        "feature string, importance double, trees int, train_rows bigint",
    )


def recall_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped predictions for every held-out labelled trace."""
    _, coded, model = _trained(spark, data_dir)
    held = coded.where(F.col("held_out"))
    return predict_recall(model, held).select("row_id", F.col("label").alias("p_recall"), "predicted_recall")


def recall_model_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a model without the label-copying session accuracy."""
    dictionary, coded, model = _trained(spark, data_dir, NO_LEAK_FEATURES)
    return training.evaluate(model, coded, NO_LEAK_FEATURES)


def default_store(spark: SparkSession, data_dir: str) -> str:
    """The model store shared by training and serving for one data folder.

    It lies under the configured ``spark.checkpoint.dir`` itself, which stays the
    same between applications, not in the folder Spark adds for each of them.
    """
    import hashlib

    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/model-store/{digest}"


def train_recall_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole training job over all traces; saves a new bundle version in the
    data folder's model store (or ``store``) and reports its error."""
    target = store or default_store(spark, data_dir)
    return training.train_recall_model(training_features(read_traces(spark, data_dir)), target)


def _serving_bundle(spark: SparkSession, data_dir: str, store: str | None, traces: DataFrame):
    """The newest complete bundle of the store; trains one first only when the store has none."""
    target = store or default_store(spark, data_dir)
    if not complete_stamps(spark, target):
        training.train_recall_model(training_features(traces), target).collect()
    return load_newest_bundle(spark, target)


def model_bundle_save(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train, save one bundle and read its dictionaries back from the store."""
    target = store or fresh_folder(spark, "model-store")
    training.train_recall_model(training_features(read_traces(spark, data_dir)), target).collect()
    return load_newest_bundle(spark, target).dictionary


MODEL_BUNDLE_SAVE_SQL = LABEL_DICTIONARY_SQL


def recommend_words(spark: SparkSession, data_dir: str, store: str | None = None, learners: list[str] | None = None, top: int = 10, on_unseen: str = "error") -> DataFrame:
    """Each learner's ten weakest words by the newest complete bundle of the
    model store (the data folder's own store unless ``store`` is given); a
    bundle is trained first only when the store holds none."""
    traces = read_traces(spark, data_dir)
    bundle = _serving_bundle(spark, data_dir, store, traces)
    return recommend_plan.recommend_words(learner_history(traces), bundle, learners=learners, top=top, on_unseen=on_unseen)


def serve_review_requests(spark: SparkSession, data_dir: str, store: str | None = None, top: int = 10) -> DataFrame:
    """Every review request answered with its learner's weakest words."""
    traces = read_traces(spark, data_dir)
    bundle = _serving_bundle(spark, data_dir, store, traces)
    return recommend_plan.serve_review_requests(learner_history(traces), read_requests(spark, data_dir), bundle, top)


def recommend_from_store(traces: DataFrame, store: str, top: int = 10, on_unseen: str = "skip") -> DataFrame:
    """Recommendations by the newest model that an earlier run stored, with its version.

    Never trains: fails when the store holds no complete bundle. Learners and
    words that the model does not know are skipped.
    """
    bundle = load_newest_bundle(traces.sparkSession, store)
    words = recommend_plan.recommend_words(learner_history(traces), bundle, top=top, on_unseen=on_unseen)
    return words.drop("lexeme_code").withColumn("model_version", F.lit(bundle.stamp))
