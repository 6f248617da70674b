"""Gram-based linear fits agree with closed forms computed in NumPy."""

from __future__ import annotations

import numpy as np

from kestrel.operators import linear as L
from kestrel.operators import models as MD


def _data(spark, n=300, seed=1, collinear=False):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 4))
    if collinear:
        x[:, 3] = x[:, 0]
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(0, 0.1, n) > 0).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "passenger_id long, survived int, x0 double, x1 double, "
                                     "x2 double, x3 double").repartition(3)
    return df, x, y


def _closed_ridge(x, y, alpha):
    xc, yc = x - x.mean(0), y - y.mean()
    if alpha == 0:
        w = np.linalg.pinv(xc) @ yc
    else:
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return y.mean() - x.mean(0) @ w, w


def test_ridge_matches_closed_form(spark):
    df, x, y = _data(spark)
    gram = L.gram_by_group(df, ["x0", "x1", "x2", "x3"], "survived")[0]
    for alpha in (0.0, 1.0, 20.0):
        fit = L.ridge_from_gram(gram, alpha)
        b, w = _closed_ridge(x, y, alpha)
        assert np.allclose(fit.weights, w, atol=1e-8) and abs(fit.intercept - b) < 1e-8


def test_least_squares_takes_minimum_norm_when_collinear(spark):
    df, x, y = _data(spark, collinear=True)
    fit = L.ridge_from_gram(L.gram_by_group(df, ["x0", "x1", "x2", "x3"], "survived")[0], 0.0)
    b, w = _closed_ridge(x, y, 0.0)
    assert np.allclose(fit.weights, w, atol=1e-6)
    assert abs(fit.weights[0] - fit.weights[3]) < 1e-6


def test_grams_per_group_add_up(spark):
    df, _, _ = _data(spark)
    from pyspark.sql import functions as F
    folded = df.withColumn("fold", (F.col("passenger_id") % 3).cast("int"))
    per = L.gram_by_group(folded, ["x0", "x1"], "survived", group="fold")
    total = L.gram_by_group(df, ["x0", "x1"], "survived")[0]
    assert np.allclose(sum(per.values()), total)


def test_lasso_zeroes_small_problem(spark):
    df, x, y = _data(spark)
    fit = L.lasso_from_gram(L.gram_by_group(df, ["x0", "x1", "x2", "x3"], "survived")[0], 1.0)
    assert np.all(fit.weights == 0) and abs(fit.intercept - y.mean()) < 1e-12


def test_lasso_small_alpha_matches_coordinate_descent(spark):
    df, x, y = _data(spark)
    fit = L.lasso_from_gram(L.gram_by_group(df, ["x0", "x1", "x2", "x3"], "survived")[0], 0.001)
    n = len(y)
    w = np.zeros(4)
    xc, yc = x - x.mean(0), y - y.mean()
    for _ in range(5000):
        for j in range(4):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r
            w[j] = np.sign(rho) * max(abs(rho) - 0.001 * n, 0) / (xc[:, j] @ xc[:, j])
    assert np.allclose(fit.weights, w, atol=1e-6)


def test_logistic_matches_newton(spark):
    df, x, y = _data(spark)
    model = MD.logistic_fit(df, ["x0", "x1", "x2", "x3"], "survived", c=1.0)
    z = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(5)
    pen = np.diag([0.0, 1.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (p - y) + pen @ beta
        hess = z.T @ (z * (p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    assert abs(model.intercept - beta[0]) < 1e-8
    assert np.allclose(model.weights, beta[1:], atol=1e-8)
    spark_model = MD.spark_logistic_fit(df, ["x0", "x1", "x2", "x3"], "survived", c=1.0)
    assert np.allclose(spark_model.coefficients.toArray(), beta[1:], atol=1e-4)


def test_logistic_on_no_rows_gives_zero_weights(spark):
    from kestrel.operators.linear import logistic_newton

    empty = spark.createDataFrame([], "x0 double, x1 double, survived int")
    fit = logistic_newton(empty, ["x0", "x1"], "survived")
    assert fit.intercept == 0.0 and list(fit.weights) == [0.0, 0.0]


def test_kernel_ridge_keeps_its_features_inside_tasks(spark):
    df, x, y = _data(spark)
    ids = ["x0", "x1", "x2", "x3"]
    rff = MD.FourierFeatures(4, MD.default_gamma(L.gram_by_group(df, ids, "survived")[0]), 20)
    z = np.sqrt(2 / 20) * np.cos(x @ rff.w.T + rff.b)
    b, w = _closed_ridge(z, y, 1.0)
    scores = MD.kernel_ridge_scores(df, df.unionByName(df), ids, "survived", ["passenger_id"], dim=20)
    assert "z19" not in scores._jdf.queryExecution().optimizedPlan().toString()
    found = {}
    for r in scores.collect():
        found.setdefault(r.passenger_id, set()).add(r.score)
    assert all(len(s) == 1 for s in found.values())
    assert np.allclose([found[i].pop() for i in range(len(x))], b + z @ w, atol=1e-8)
