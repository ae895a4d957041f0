"""Activity and recall reports over the trace history.

Reports that count traces use one row per row_id, because a redelivered trace
is stored once per batch that received it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallflow.functions.stamps import stamp_epoch_seconds
from recallflow.operators.dedup import distinct_traces
from recallflow.operators.ordinal import number_globally
from recallflow.operators.sequence import previous_in_group

SECONDS_PER_DAY = 86400


def utc_day(epoch_seconds: F.Column) -> F.Column:
    """The UTC calendar day of an epoch-seconds value, for any session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def learner_summary(traces: DataFrame) -> DataFrame:
    t = distinct_traces(traces, ["row_id", "user_id", "lexeme_id", "learning_language", "timestamp", "p_recall"])
    return (
        t.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("traces"),
            F.countDistinct("lexeme_id").alias("words"),
            F.countDistinct("learning_language").alias("languages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.avg("p_recall").alias("avg_recall"),
        )
    )


def language_summary(traces: DataFrame) -> DataFrame:
    t = distinct_traces(traces, ["row_id", "learning_language", "ui_language", "user_id", "p_recall"])
    return t.groupBy("learning_language", "ui_language").agg(
        F.count(F.lit(1)).alias("traces"),
        F.countDistinct("user_id").alias("learners"),
        F.avg("p_recall").alias("avg_recall"),
    )


def daily_activity(traces: DataFrame) -> DataFrame:
    t = distinct_traces(traces, ["row_id", "timestamp", "learning_language", "user_id", "session_seen"])
    return (
        t.where(F.col("timestamp").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"), "learning_language")
        .agg(
            F.count(F.lit(1)).alias("traces"),
            F.countDistinct("user_id").alias("learners"),
            F.coalesce(F.sum("session_seen"), F.lit(0)).cast("bigint").alias("items_seen"),
        )
    )


def late_arrivals(traces: DataFrame, max_delay_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Traces stored in a batch more than ``max_delay_seconds`` after their session."""
    lateness = stamp_epoch_seconds(F.col("batch_stamp")) - F.col("timestamp")
    return (
        traces.where(F.col("timestamp").isNotNull())
        .select("row_id", "batch_stamp", "timestamp", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > F.lit(max_delay_seconds))
    )


def batch_summary(traces: DataFrame) -> DataFrame:
    # Nearly every row is distinct, so rows are dealt out before they are counted:
    # a task then keeps a small share of them in memory, not a whole file split.
    dealt = traces.select("batch_stamp", "row_id", "user_id", "timestamp").repartition("batch_stamp", F.pmod("row_id", F.lit(16)))
    return dealt.groupBy("batch_stamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_id").alias("traces"),
        F.countDistinct("user_id").alias("learners"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def recall_by_interval(traces: DataFrame) -> DataFrame:
    """Forgetting curve: mean recall per language and whole days since last practice."""
    t = distinct_traces(traces, ["row_id", "learning_language", "delta", "p_recall"])
    return (
        t.where(F.col("delta").isNotNull() & F.col("learning_language").isNotNull())
        .groupBy(
            "learning_language",
            F.floor(F.col("delta") / F.lit(SECONDS_PER_DAY)).cast("bigint").alias("days"),
        )
        .agg(F.count(F.lit(1)).alias("traces"), F.avg("p_recall").alias("avg_recall"))
    )


def learner_trace_counts(traces: DataFrame) -> DataFrame:
    """Distinct traces per learner."""
    return (
        traces.where(F.col("user_id").isNotNull())
        .select("user_id", "row_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("traces"))
    )


def most_active_learners(traces: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` learners by distinct traces (ties by user_id); a top-k report."""
    counts = learner_trace_counts(traces)
    order = [F.col("traces").desc(), F.col("user_id").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "traces"
    )


def word_recall_change(traces: DataFrame) -> DataFrame:
    """Change of recall since the learner's previous practice of the same word.

    The previous practice is found piecewise (``previous_in_group``), so a
    learner-word pair with a very long history is still spread over tasks.
    """
    t = distinct_traces(traces, ["row_id", "user_id", "lexeme_id", "p_recall"]).where(
        F.col("user_id").isNotNull() & F.col("lexeme_id").isNotNull()
    )
    with_prev = previous_in_group(t, ["user_id", "lexeme_id"], "row_id", ["p_recall"])
    return with_prev.select(
        "row_id",
        "user_id",
        "lexeme_id",
        F.col("prev_row_id"),
        (F.col("p_recall") - F.col("prev_p_recall")).alias("recall_change"),
    )


def learner_word_counts(traces: DataFrame) -> DataFrame:
    """Distinct words per learner; 0 for a learner whose traces name none. Null and empty ids are no learners."""
    return traces.where(F.col("user_id") != "").groupBy("user_id").agg(F.countDistinct("lexeme_id").alias("words"))


def request_resolution(requests: DataFrame, traces: DataFrame) -> DataFrame:
    """Whether each request names a known learner, and how many words it has.

    Matching is exact: case and blanks count, and a null or empty id is unknown.
    """
    counts = learner_word_counts(traces).withColumn("_known", F.lit(True))
    joined = requests.join(counts, "user_id", "left")
    return joined.select(
        "request_id",
        "user_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("words"), F.lit(0)).cast("bigint").alias("words"),
    )


def approx_daily_learners(traces: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct learners per UTC day (HyperLogLog++, mergeable per
    task). Days are few, so a fine sketch (48 KB per day) is cheap."""
    return (
        traces.where(F.col("timestamp").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("learners"))
    )


def approx_word_reach(traces: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct learners per word, from one small mergeable sketch per word and task."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits)))
    return traces.where(F.col("lexeme_id").isNotNull()).groupBy("lexeme_id").agg(F.coalesce(sketch, F.lit(0)).alias("learners"))


def word_forgetting_rate(traces: DataFrame) -> DataFrame:
    """Words by how fast they are forgotten: the least-squares slope of recall against days since last practice.

    The slope comes from centred sums per word, so a word of any size is one
    small row per task. Words whose traces share one interval have no slope.
    """
    t = distinct_traces(traces, ["row_id", "lexeme_id", "delta", "p_recall"]).where(F.col("lexeme_id").isNotNull())
    both = F.col("delta").isNotNull() & F.col("p_recall").isNotNull()
    days, recall = F.when(both, F.col("delta") / SECONDS_PER_DAY), F.when(both, F.col("p_recall"))
    seconds = F.when(both, F.col("delta"))
    slopes = t.groupBy("lexeme_id").agg(
        F.count(days).alias("traces"),
        F.when(F.min(seconds) < F.max(seconds), F.regr_slope(recall, days)).alias("slope"),
    ).checkpoint()
    ranked = number_globally(slopes.where("slope is not null").withColumn("_order", F.round("slope", 9)), "_order", "lexeme_id")
    ranks = ranked.select("lexeme_id", (F.col("ordinal") + 1).cast("bigint").alias("rank"))
    return slopes.join(ranks, "lexeme_id", "left").select("lexeme_id", "traces", "slope", "rank")


def new_word_suggestions(traces: DataFrame, top: int = 10) -> DataFrame:
    """Each learner's most widely practised words, per language studied, that they have not practised yet.

    A learner who knows n words finds ``top`` new ones among a language's first
    n + ``top``, so only these are looked up, never all pairs.
    """
    t = traces.where(F.col("lexeme_id").isNotNull())
    reach = t.where("learning_language is not null").groupBy("learning_language", "lexeme_id").agg(
        F.countDistinct("user_id").alias("learners")
    )
    order = Window.partitionBy("learning_language").orderBy(F.desc("learners"), "lexeme_id")
    words = reach.withColumn("place", F.row_number().over(order))
    known = t.where("user_id is not null").select("user_id", "lexeme_id").distinct()
    counts = known.groupBy("user_id").agg(F.count("*").alias("n"))
    sizes = words.groupBy("learning_language").agg(F.max("place").alias("size"))
    studied = traces.where("user_id is not null").select("user_id", "learning_language").distinct()
    reached = F.least(F.coalesce("n", F.lit(0)) + top, "size").cast("int")
    places = studied.join(counts, "user_id", "left").join(sizes, "learning_language").select(
        "user_id", "learning_language", F.explode(F.sequence(F.lit(1), reached)).alias("place")
    )
    fresh = places.join(words, ["learning_language", "place"]).join(known, ["user_id", "lexeme_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id", "learning_language").orderBy("place"))
    names = t.groupBy("lexeme_id").agg(F.min("lexeme_string").alias("lexeme_string"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "lexeme_id").select(
        "user_id", "learning_language", "rank", "lexeme_id", "lexeme_string", "learners"
    )


def approx_recall_quantiles(traces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of session recall per studied language; rank error
    is at most 1/accuracy of the group size."""
    q = F.percentile_approx("p_recall", [0.25, 0.5, 0.75], accuracy)
    return (
        traces.where(F.col("learning_language").isNotNull() & F.col("p_recall").isNotNull())
        .groupBy("learning_language")
        .agg(q.alias("_q"))
        .select(
            "learning_language",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def trace_validation(traces: DataFrame) -> DataFrame:
    """Every trace with ``valid`` and the first rule it breaks."""
    counts = ["history_seen", "history_correct", "session_seen", "session_correct"]
    negative = None
    for c in counts:
        cond = F.col(c) < F.lit(0)
        negative = cond if negative is None else (negative | cond)
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("lexeme_id").isNull(), F.lit("missing lexeme_id"))
        .when(F.col("timestamp").isNull(), F.lit("missing timestamp"))
        .when(F.coalesce(negative, F.lit(False)), F.lit("negative count"))
        .when(
            F.coalesce(F.col("history_correct") > F.col("history_seen"), F.lit(False)),
            F.lit("history_correct exceeds history_seen"),
        )
        .when(
            F.coalesce(F.col("session_correct") > F.col("session_seen"), F.lit(False)),
            F.lit("session_correct exceeds session_seen"),
        )
        .when(
            F.coalesce((F.col("p_recall") < 0) | (F.col("p_recall") > 1), F.lit(False)),
            F.lit("p_recall outside 0..1"),
        )
    )
    return traces.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def week_start(day: F.Column) -> F.Column:
    """The Monday starting the week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def learner_retention(traces: DataFrame) -> DataFrame:
    """Per language and UTC week (starting Monday): learners active that week,
    and how many of them practise the same language again the following week.

    Built from distinct (language, learner, week) rows joined to themselves one
    week later; a learner contributes one row per active week, so a very
    active learner adds no skew.
    """
    t = distinct_traces(traces, ["row_id", "learning_language", "user_id", "timestamp"])
    weeks = (
        t.where(F.col("learning_language").isNotNull() & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("learning_language", "user_id", week_start(utc_day(F.col("timestamp"))).alias("week"))
        .distinct()
    )
    following = weeks.select(
        "learning_language", "user_id", F.date_sub(F.col("week"), 7).alias("week"), F.lit(True).alias("_again")
    )
    return (
        weeks.join(following, ["learning_language", "user_id", "week"], "left")
        .groupBy("learning_language", "week")
        .agg(F.count(F.lit(1)).alias("active"), F.count("_again").alias("retained"))
    )
