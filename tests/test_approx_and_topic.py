"""Approximate reports against exact counts; the topic and the replay round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from recallflow.operators import summaries
from recallflow.sources.tables import read_traces


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def traces(request, spark):
    from tests.conftest import data_root

    return read_traces(spark, f"{data_root()}/{request.param}")


def test_approx_daily_learners_within_five_percent(traces):
    exact = {
        r.day: r.n
        for r in traces.where("timestamp is not null")
        .groupBy(summaries.utc_day(F.col("timestamp")).alias("day"))
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    approx = {r.day: r.learners for r in summaries.approx_daily_learners(traces).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_word_reach_within_five_percent(traces):
    exact = {
        r.lexeme_id: r.n
        for r in traces.where("lexeme_id is not null").groupBy("lexeme_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    approx = {r.lexeme_id: r.learners for r in summaries.approx_word_reach(traces).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_approx_quartiles_within_one_percent_of_rank(traces):
    got = {r.learning_language: (r.q25, r.q50, r.q75) for r in summaries.approx_recall_quantiles(traces).collect()}
    rows = traces.where("learning_language is not null and p_recall is not null").select("learning_language", "p_recall").collect()
    values = {}
    for r in rows:
        values.setdefault(r.learning_language, []).append(r.p_recall)
    for lang, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.25, 0.5, 0.75), got[lang]):
            lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
            assert vals[lo] <= v <= vals[hi], (lang, q, v)
