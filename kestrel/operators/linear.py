"""Linear models fitted from distributed Gram matrices.

Least squares, ridge and lasso only need ``Z'Z`` for ``Z = [1, X, y]``.
Each task multiplies its own rows in NumPy (inside ``mapInPandas``) and
emits one partial row per (group, matrix row); a grouped sum adds the
partials, so the shuffle carries groups x partitions x (F + 2) rows no
matter how many rows the table has.  The (F + 2)^2 result is model-sized
and is solved on the driver.  Groups let one pass produce a Gram per fold;
a fold's training Gram is the total minus its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative eigenvalue cut-off below which a direction counts as null, so
# that collinear or constant features get the minimum-norm solution.
RCOND = 1e-10


def gram_by_group(df: DataFrame, features: Sequence[str], label: str, group: str | None = None,
                  expand: Callable[[np.ndarray], np.ndarray] | None = None,
                  width: int | None = None) -> dict[int, np.ndarray]:
    """``Z'Z`` per group value (or for key 0 without a group column).

    ``expand`` turns the features of a batch of rows into ``width`` others inside
    the tasks, where they are needed.
    """
    features = list(features)
    d = (len(features) if expand is None else width) + 2
    cols = ([group] if group else []) + features + [label]
    schema = "g long, i int, " + ", ".join(f"c{j} double" for j in range(d))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            z = np.column_stack([np.ones(len(pdf)), x if expand is None else expand(x), pdf[label].to_numpy(dtype=float)])
            keys = pdf[group].to_numpy(dtype=np.int64) if group else np.zeros(len(pdf), np.int64)
            for g in np.unique(keys):
                zg = z[keys == g]
                acc[int(g)] = acc.get(int(g), 0) + zg.T @ zg
        for g, m in acc.items():
            out = {"g": np.full(d, g, np.int64), "i": np.arange(d, dtype=np.int32)}
            out.update({f"c{j}": m[:, j] for j in range(d)})
            yield pd.DataFrame(out)

    parts = df.select(*cols).mapInPandas(partial, schema)
    summed = parts.groupBy("g", "i").agg(*[F.sum(f"c{j}").alias(f"c{j}") for j in range(d)])
    grams: dict[int, np.ndarray] = {}
    for r in summed.collect():
        m = grams.setdefault(int(r["g"]), np.zeros((d, d)))
        m[int(r["i"]), :] = [r[f"c{j}"] for j in range(d)]
    return grams


@dataclass
class LinearFit:
    intercept: float
    weights: np.ndarray


def _centered(gram: np.ndarray, idx: Sequence[int] | None = None):
    f = gram.shape[0] - 2
    idx = list(range(f)) if idx is None else list(idx)
    sel = [1 + i for i in idx]
    n = gram[0, 0]
    sx = gram[0, sel]
    sy = gram[0, f + 1]
    xtx = gram[np.ix_(sel, sel)]
    xty = gram[sel, f + 1]
    mx, my = sx / n, sy / n
    c = xtx - n * np.outer(mx, mx)
    v = xty - n * mx * my
    return n, mx, my, c, v, idx, f


def _expand(f: int, idx: Sequence[int], w: np.ndarray) -> np.ndarray:
    full = np.zeros(f)
    full[list(idx)] = w
    return full


def min_norm_solve(c: np.ndarray, v: np.ndarray, rcond: float = RCOND) -> np.ndarray:
    """Minimum-norm solution of ``c w = v`` for symmetric PSD ``c``."""
    if c.size == 0:
        return np.zeros(0)
    vals, vecs = np.linalg.eigh(c)
    top = max(vals.max(), 0.0)
    keep = vals > rcond * top if top > 0 else np.zeros_like(vals, bool)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return vecs @ (inv * (vecs.T @ v))


def ridge_from_gram(gram: np.ndarray, alpha: float, idx: Sequence[int] | None = None) -> LinearFit:
    """Minimise sum (y - b - x.w)^2 + alpha |w|^2 with a free intercept.

    ``alpha = 0`` gives the minimum-norm least-squares fit.  ``idx``
    restricts the fit to a subset of features (others get weight 0).
    """
    n, mx, my, c, v, idx, f = _centered(gram, idx)
    w = min_norm_solve(c + alpha * np.eye(len(idx)), v)
    return LinearFit(float(my - mx @ w), _expand(f, idx, w))


def lasso_from_gram(gram: np.ndarray, alpha: float, tol: float = 1e-12,
                    max_iter: int = 100_000) -> LinearFit:
    """Minimise (1/2n) sum (y - b - x.w)^2 + alpha |w|_1 by coordinate descent
    on the centred Gram matrix (the covariance form of the update)."""
    n, mx, my, c, v, idx, f = _centered(gram)
    w = np.zeros(len(idx))
    diag = np.diag(c).copy()
    lam = alpha * n
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(len(idx)):
            if diag[j] <= 0:
                continue
            rho = v[j] - c[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / diag[j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return LinearFit(float(my - mx @ w), _expand(f, idx, w))


def score_expr(fit: LinearFit, features: Sequence[str]):
    """``b + x.w`` as a column expression (zero weights skipped)."""
    expr = F.lit(float(fit.intercept))
    for name, w in zip(features, fit.weights):
        if w != 0.0:
            expr = expr + F.col(name) * F.lit(float(w))
    return expr


def coefficient_table(spark, fit: LinearFit, names: Sequence[str]) -> DataFrame:
    """``feature, coefficient`` rows plus '(intercept)'."""
    rows = [("(intercept)", float(fit.intercept))]
    rows += [(n, float(w)) for n, w in zip(names, fit.weights)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _summed_rows(df: DataFrame, cols: Sequence[str], width: int,
                 partial) -> np.ndarray:
    """Sum per-task NumPy matrices (``width`` columns) emitted by ``partial``
    row by row, with one grouped sum over the matrix rows."""
    schema = "i int, " + ", ".join(f"c{j} double" for j in range(width))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            m = partial(pdf)
            acc = m if acc is None else acc + m
        if acc is not None:
            out = {"i": np.arange(acc.shape[0], dtype=np.int32)}
            out.update({f"c{j}": acc[:, j] for j in range(width)})
            yield pd.DataFrame(out)

    parts = df.select(*cols).mapInPandas(run, schema)
    rows = parts.groupBy("i").agg(*[F.sum(f"c{j}").alias(f"c{j}") for j in range(width)]).collect()
    total = np.zeros((max([r["i"] for r in rows], default=-1) + 1, width))
    for r in rows:
        total[int(r["i"]), :] = [r[f"c{j}"] for j in range(width)]
    return total


def logistic_newton(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                    max_iter: int = 50, tol: float = 1e-10) -> LinearFit:
    """Minimise 0.5 |w|^2 + C * sum(log-loss) with a free intercept by
    Newton's method.

    Each iteration is one distributed pass: every task adds up its rows'
    gradient and Hessian in NumPy for the current coefficients, and the
    (F + 1)-sized system is solved on the driver.  The objective is
    strictly convex, so the iteration converges to the unique optimum.
    """
    features = list(features)
    d = len(features) + 1
    penalty = np.eye(d)
    penalty[0, 0] = 0.0
    beta = np.zeros(d)
    for _ in range(max_iter):
        current = beta.copy()

        def partial(pdf: pd.DataFrame, b=current) -> np.ndarray:
            z = np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(dtype=float)])
            y = pdf[label].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-(z @ b)))
            hess = z.T @ (z * (p * (1.0 - p))[:, None])
            grad = z.T @ (p - y)
            return np.column_stack([hess, grad])

        sums = _summed_rows(df, features + [label], d + 1, partial)
        if sums.shape[0] == 0:
            # No rows: only the penalty is left, which zero weights minimise.
            return LinearFit(0.0, np.zeros(d - 1))
        hess = c * sums[:, :d] + penalty
        grad = c * sums[:, d] + penalty @ beta
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if np.max(np.abs(step)) < tol:
            break
    return LinearFit(float(beta[0]), beta[1:].copy())
