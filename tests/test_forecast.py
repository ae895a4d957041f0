"""The half-life model and word difficulty corrected for learners, against laws and exact solutions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from recallflow.catalog import forecast as jobs
from recallflow.model.half_life import load_half_life
from recallflow.operators.adjusted import adjusted_word_difficulty
from recallflow.schema import RAW_TRACE_SCHEMA
from recallflow.session import fresh_folder
from recallflow.sources.tables import read_traces

LATER = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    store = fresh_folder(spark, "half-life")
    return store, jobs.half_life_model(spark, sf0001, store).first()


def test_model_halves_the_baseline_error(trained, spark, sf0001):
    report = trained[1]
    assert report.mse <= report.baseline_mse / 2
    usable = read_traces(spark, sf0001).where("p_recall >= 0 and delta >= 0 and history_seen >= 0 and history_correct >= 0")
    assert report.train_rows + report.test_rows == usable.count()


def test_forecast_uses_the_stored_model_and_keeps_its_laws(trained, spark, sf0001):
    rows = jobs.recall_forecast(spark, sf0001, trained[0]).collect()
    later = {(r.user_id, r.lexeme_id): r for r in jobs.recall_forecast(spark, sf0001, trained[0], LATER).collect()}
    assert len(rows) == len(later) > 1000
    for row in rows:
        assert 15 / 1440 <= row.half_life_days <= 274 and 0 <= row.recall <= 1
        assert abs((row.due_at - row.last_practiced).total_seconds() / 86400 - row.half_life_days) < 1 / 86400
        assert later[row.user_id, row.lexeme_id].recall <= row.recall
        assert later[row.user_id, row.lexeme_id].half_life_days == pytest.approx(row.half_life_days, rel=1e-12)


def made_up(spark, rows):
    """Made-up latest traces: learner, word, time, and the four counts."""
    full = [(i, u, t, "en", "de", w, "w", 60, 0.5, a, b, c, d, "b") for i, (u, w, t, a, b, c, d) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_TRACE_SCHEMA)


def test_forecast_of_single_traces(trained, spark, sf0001):
    model = load_half_life(spark, f"{trained[0]}/half-life")
    word = model.words.orderBy("weight").first()
    asked = int(dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc).timestamp())
    rows = [("a", word.lexeme_id, asked - 86400, 3, 2, 1, 1), ("b", word.lexeme_id, asked + 5, 2, 2, 2, 1), ("c", "new", asked, 0, 0, 0, 0)]
    rows += [("d", "x", None, 1, 1, 1, 1), ("e", "x", 1, -1, 1, 1, 1), (None, "x", 1, 1, 1, 1, 1), ("f", "x", 1, 1, 1, None, 1)]
    found = {r.user_id: r for r in jobs.forecast(made_up(spark, rows), model).collect()}
    assert set(found) == {"a", "b", "c"}
    assert found["a"].half_life_days == found["b"].half_life_days
    always, recalled, missed, share, _ = model.shared
    exponent = word.weight + always + recalled * 2 + missed * 1 + share * 0.75
    assert found["a"].half_life_days == pytest.approx(2**exponent)
    assert found["a"].recall == pytest.approx(2 ** (-1 / 2**exponent))
    assert found["b"].recall == found["c"].recall == 1


def exact(rows, ridge):
    """The ridge solution from one dense system."""
    learners, words = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = sum(r[2] for r in rows) / len(rows)
    design = np.zeros((len(rows), len(learners) + len(words)))
    for i, (u, w, _) in enumerate(rows):
        design[i, learners.index(u)] = design[i, len(learners) + words.index(w)] = 1
    right = design.T @ (np.array([r[2] for r in rows]) - mean)
    solved = np.linalg.solve(design.T @ design + ridge * np.eye(design.shape[1]), right)
    return {w: mean + solved[len(learners) + i] for i, w in enumerate(words)}


@pytest.mark.parametrize("ridge", [1.0, 0.05])
def test_adjusted_difficulty_equals_the_dense_solution(spark, sf0001, ridge):
    traces = read_traces(spark, sf0001)
    first: dict[int, tuple] = {}
    for r in traces.select("row_id", "batch_stamp", "user_id", "lexeme_id", "p_recall").orderBy("batch_stamp").collect():
        first.setdefault(r.row_id, (r.user_id, r.lexeme_id, r.p_recall))
    want = exact([r for r in first.values() if None not in r], ridge)
    got = adjusted_word_difficulty(traces, ridge).collect()
    assert {r.lexeme_id for r in got} == set(want)
    for row in got:
        assert math.isclose(row.adjusted_recall, want[row.lexeme_id], rel_tol=1e-3)
        mine = [r[2] for r in first.values() if r[1] == row.lexeme_id and None not in r]
        assert row.traces == len(mine) and math.isclose(row.avg_recall, sum(mine) / len(mine), rel_tol=1e-9, abs_tol=1e-12)


def test_adjusted_difficulty_of_few_and_no_traces(spark):
    nothing = made_up(spark, [("a", "x", 1, 1, 1, 1, 1)]).where("false")
    assert adjusted_word_difficulty(nothing).collect() == []
    (only,) = adjusted_word_difficulty(made_up(spark, [("a", "x", 1, 1, 1, 1, 1)])).collect()
    assert (only.traces, only.avg_recall, only.adjusted_recall) == (1, 0.5, 0.5)
