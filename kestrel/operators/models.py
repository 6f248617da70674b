"""Model fitting on wide feature tables (``x0 .. x<F-1>`` plus a label).

Linear least-squares family models come from Gram matrices
(``linear.py``); logistic regression, forests, boosted trees and the
iterative linear model are Spark ML estimators; the kernel model maps rows
to random Fourier features (Rahimi and Recht, 2007) inside tasks and then
fits ridge on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.linear import (LinearFit, gram_by_group, logistic_newton, ridge_from_gram,
                                      score_expr)
from kestrel.session import keep


def class_sums(wide: DataFrame, ids: Sequence[str], label: str,
               group: str | None = None) -> dict[int, dict[int, tuple[int, np.ndarray]]]:
    """Per (group, class): row count and per-feature sums, in one aggregate."""
    keys = ([group] if group else []) + [label]
    rows = (wide.filter(F.col(label).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(i).alias(i) for i in ids])
            .collect())
    out: dict[int, dict[int, tuple[int, np.ndarray]]] = {}
    for r in rows:
        g = int(r[group]) if group else 0
        out.setdefault(g, {})[int(r[label])] = (int(r["_n"]),
                                                np.array([r[i] or 0.0 for i in ids], float))
    return out


def chi2_scores(per_class: dict[int, tuple[int, np.ndarray]], n_features: int) -> np.ndarray:
    """Chi-squared of each non-negative feature against the class label:
    sum over classes of (O - E)^2 / E, O the class sum and E the total sum
    times the class share; a feature summing to 0 scores 0."""
    classes = sorted(per_class)
    n = sum(per_class[c][0] for c in classes)
    total = sum((per_class[c][1] for c in classes), np.zeros(n_features))
    chi2 = np.zeros(n_features)
    for c in classes:
        obs = per_class[c][1]
        exp = total * (per_class[c][0] / n)
        with np.errstate(divide="ignore", invalid="ignore"):
            term = np.where(exp > 0, (obs - exp) ** 2 / exp, 0.0)
        chi2 += term
    return chi2


def chi2_p_value(chi2: float, dof: int = 1) -> float:
    """Upper tail of the chi-squared distribution with one degree of freedom."""
    if dof != 1:
        raise ValueError("only one degree of freedom (two classes) is supported")
    return math.erfc(math.sqrt(max(chi2, 0.0) / 2.0))


def rank_features(chi2: np.ndarray, names: Sequence[str]) -> list[int]:
    """Feature positions by chi2 descending, ties by name ascending."""
    return sorted(range(len(names)), key=lambda i: (-chi2[i], names[i]))


def assemble(df: DataFrame, ids: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(ids), outputCol=out, handleInvalid="keep").transform(df)


def spark_logistic_fit(train: DataFrame, ids: Sequence[str], label: str, c: float = 1.0):
    """The same objective with Spark ML's L-BFGS ``LogisticRegression``.

    Spark's objective is mean(log-loss) + regParam/2 |w|^2, so regParam is
    1 / (n * C); the intercept is not penalised.
    """
    n = train.filter(F.col(label).isNotNull()).count()
    lr = LogisticRegression(featuresCol="features", labelCol="_y", regParam=1.0 / (n * c),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12)
    data = assemble(train, ids).withColumn("_y", F.col(label).cast("double"))
    return lr.fit(data)


def logistic_fit(train: DataFrame, ids: Sequence[str], label: str, c: float = 1.0) -> LinearFit:
    """L2 logistic regression minimising 0.5|w|^2 + C * sum(log-loss), by
    distributed Newton iterations (see ``linear.logistic_newton``)."""
    return logistic_newton(keep(train.select(*ids, label)), ids, label, c)


def logistic_scores(fit: LinearFit, df: DataFrame, ids: Sequence[str],
                    keep_cols: Sequence[str]) -> DataFrame:
    """Probability of class 1: the sigmoid of the linear score."""
    return df.select(*keep_cols, (F.lit(1.0) / (F.lit(1.0) + F.exp(-score_expr(fit, ids))))
                     .alias("score"))


def forest_fit(train: DataFrame, ids: Sequence[str], label: str, trees: int = 100,
               depth: int = 8, seed: int = 42):
    rf = RandomForestRegressor(featuresCol="features", labelCol="_y", numTrees=trees,
                               maxDepth=depth, seed=seed, subsamplingRate=1.0,
                               bootstrap=True)
    return rf.fit(assemble(train, ids).withColumn("_y", F.col(label).cast("double")))


def boosted_fit(train: DataFrame, ids: Sequence[str], label: str, rounds: int = 40,
                depth: int = 4, step: float = 0.1, seed: int = 42):
    gbt = GBTRegressor(featuresCol="features", labelCol="_y", maxIter=rounds, maxDepth=depth,
                       stepSize=step, seed=seed, lossType="squared")
    return gbt.fit(assemble(train, ids).withColumn("_y", F.col(label).cast("double")))


def iterative_linear_fit(train: DataFrame, ids: Sequence[str], label: str, l2: float = 1e-4):
    """Squared loss with a small L2 penalty, fitted iteratively (L-BFGS)."""
    lr = LinearRegression(featuresCol="features", labelCol="_y", solver="l-bfgs", regParam=l2,
                          elasticNetParam=0.0, standardization=False, maxIter=200)
    return lr.fit(assemble(train, ids).withColumn("_y", F.col(label).cast("double")))


def ml_scores(model, df: DataFrame, ids: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return model.transform(assemble(df, ids)).select(*keep, F.col("prediction").alias("score"))


def linear_scores(fit: LinearFit, df: DataFrame, ids: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    return df.select(*keep, score_expr(fit, ids).alias("score"))


class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel
    exp(-gamma |x - y|^2): z = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma)."""

    def __init__(self, n_in: int, gamma: float, dim: int = 300, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, n_in))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
        self.dim = dim

    def expand(self, x: np.ndarray) -> np.ndarray:
        return math.sqrt(2.0 / self.dim) * np.cos(x @ self.w.T + self.b)


def default_gamma(gram: np.ndarray) -> float:
    """1 / (F * variance of all feature values), from a [1, X, y] Gram."""
    f = gram.shape[0] - 2
    n = gram[0, 0]
    total = gram[0, 1:f + 1].sum()
    squares = np.trace(gram[1:f + 1, 1:f + 1])
    var = squares / (n * f) - (total / (n * f)) ** 2
    return 1.0 / (f * var) if var > 0 else 1.0


def kernel_ridge_scores(train: DataFrame, test: DataFrame, ids: Sequence[str], label: str,
                        keep: Sequence[str], alpha: float = 1.0, dim: int = 300,
                        seed: int = 42) -> DataFrame:
    """Ridge on random Fourier features of the inputs, scored on ``test``.

    The many Fourier features of a row exist only inside the task that needs them.
    """
    ids, keep = list(ids), list(keep)
    gamma = default_gamma(gram_by_group(train, ids, label)[0])
    rff = FourierFeatures(len(ids), gamma, dim, seed)
    fit = ridge_from_gram(gram_by_group(train, ids, label, expand=rff.expand, width=dim)[0], alpha)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # Summed row by row, so that equal rows tie wherever they stand in a batch.
            found = (rff.expand(pdf[ids].to_numpy(dtype=float)) * fit.weights).sum(axis=1) + fit.intercept
            yield pdf[keep].assign(score=found)

    kept = ", ".join(f"{c} {test.schema[c].dataType.simpleString()}" for c in keep)
    return test.select(*keep, *ids).mapInPandas(score, f"{kept}, score double")
