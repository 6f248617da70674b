"""Scores and rates that never see a row's own label, and metrics by group."""

from __future__ import annotations

import pytest

from kestrel.operators.features import rates_without_fold
from kestrel.plans import passenger_models


def test_rates_equal_brute_force(spark):
    rows = [(i, "abcd"[i * i % 4] if i % 9 else None, i * 7 % 3 % 2, i % 5) for i in range(60)] + [(99, "alone", 1, 4)]
    df = spark.createDataFrame(rows, "id int, ticket string, y int, fold int")
    for r in rates_without_fold(df, "ticket", "y", "fold", 5).collect():
        for f in range(5):
            others = [y for i, t, y, g in rows if t == r.ticket and t is not None and g != f and i != r.id]
            assert r.rates[f] == pytest.approx(sum(others) / len(others) if others else 0.5)


def test_scores_predict_survival_and_do_not_leak(spark, data_root):
    found = passenger_models.score_passengers_out_of_fold(spark, f"{data_root}/sf0.01").collect()
    assert {r.fold for r in found} == set(range(5)) and all(r.fold == r.passenger_id % 5 for r in found)
    ones, zeros = ([r.score for r in found if r.survived == y] for y in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    assert above / (len(ones) * len(zeros)) > 0.7


def test_models_keep_their_promises(spark, data_root):
    """At a scale with thousands of passengers."""
    got = {(r.model, r.metric): r.value for r in
           passenger_models.passenger_model_metrics(spark, f"{data_root}/sf0.1").collect()}
    assert len(got) == 40
    assert got["lasso", "auc"] == 0.5 and got["lasso", "recall"] in (0.0, 1.0)
    for model in ("least_squares", "ridge", "logistic", "forest", "boosted_trees"):
        assert got[model, "auc"] >= 0.8, model
