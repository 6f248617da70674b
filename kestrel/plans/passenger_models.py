"""Model fitting, selection and prediction jobs over ``passengers``.

Features are those of the prepared, one-hot passenger table.  Linear fits
come from one distributed Gram pass; searches over feature counts and
penalties re-use per-fold Grams, so hundreds of candidate fits cost two
passes over the data (one for the Grams, one to score every candidate).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import features as FE
from kestrel.operators import linear as L
from kestrel.operators import metrics as M
from kestrel.operators import models as MD
from kestrel.operators.common import rank_rows, rounded, run_parallel
from kestrel.operators.splits import fold_column, split_column, unit_hash
from kestrel.plans.passengers import prepared_features
from kestrel.session import cut_lineage, keep, output_path
from kestrel.sources.tables import read_csv, read_table, write_csv

LABEL = "survived"
SELECTED = 33
ALPHAS = (0.0, 1e-20, 1e-15, 1e-10, 1e-8, 1e-4, 1e-3, 1e-2, 1.0, 5.0, 10.0, 20.0)

RANGE_ROWS, CUT_ROWS = 1_000_000, 5_000
"""Scored rows for each range that is put in order on its own, and rows that the cuts between ranges come from."""

HELD_SCORES = 5_000_000
"""Scores that a task gathers before it packs them."""


def _labelled_wide(spark: SparkSession, base: str, scaled: bool):
    wide, names = prepared_features(spark, base)
    ids = FE.column_ids(names)
    lab = wide.filter(F.col(LABEL).isNotNull())
    if scaled:
        lab = FE.apply_minmax(lab, ids, FE.minmax_limits(lab, ids))
    return lab, names, ids


def _train_test(spark: SparkSession, base: str, seed: int = 42):
    """Training and test parts of the labelled rows, scaled with limits
    fitted on the training part."""
    wide, names = prepared_features(spark, base)
    ids = FE.column_ids(names)
    lab = wide.filter(F.col(LABEL).isNotNull()).withColumn(
        "split", split_column(["passenger_id"], [0.7, 0.3], ["train", "test"], seed))
    train = lab.filter(F.col("split") == "train")
    limits = FE.minmax_limits(train, ids)
    lab = keep(FE.apply_minmax(lab, ids, limits))
    return (lab.filter(F.col("split") == "train"), lab.filter(F.col("split") == "test"),
            names, ids)


# --- coefficient fits on all labelled rows ------------------------------------

def passenger_least_squares(spark: SparkSession, base: str) -> DataFrame:
    """Minimum-norm least-squares coefficients on the scaled features."""
    lab, names, ids = _labelled_wide(spark, base, scaled=True)
    fit = L.ridge_from_gram(L.gram_by_group(lab, ids, LABEL)[0], 0.0)
    return L.coefficient_table(spark, fit, names)


def passenger_ridge(spark: SparkSession, base: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients (summed loss, free intercept) on the scaled features."""
    lab, names, ids = _labelled_wide(spark, base, scaled=True)
    fit = L.ridge_from_gram(L.gram_by_group(lab, ids, LABEL)[0], alpha)
    return L.coefficient_table(spark, fit, names)


def passenger_lasso(spark: SparkSession, base: str, alpha: float = 1.0) -> DataFrame:
    """Lasso coefficients ((1/2n) squared loss + alpha L1) on the scaled features."""
    lab, names, ids = _labelled_wide(spark, base, scaled=True)
    fit = L.lasso_from_gram(L.gram_by_group(lab, ids, LABEL)[0], alpha)
    return L.coefficient_table(spark, fit, names)


def passenger_logistic(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression coefficients (C = 1) on the scaled features."""
    lab, names, ids = _labelled_wide(spark, base, scaled=True)
    return L.coefficient_table(spark, MD.logistic_fit(lab, ids, LABEL, c), names)


# --- held-out scoring -----------------------------------------------------------

def passenger_forest(spark: SparkSession, base: str) -> DataFrame:
    """Regression forest scores of the test passengers."""
    train, test, _, ids = _train_test(spark, base)
    model = MD.forest_fit(train, ids, LABEL)
    return MD.ml_scores(model, test, ids, ["passenger_id"])


def passenger_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted tree scores of the test passengers."""
    train, test, _, ids = _train_test(spark, base)
    model = MD.boosted_fit(train, ids, LABEL)
    return MD.ml_scores(model, test, ids, ["passenger_id"])


def model_test_scores(spark: SparkSession, base: str, parallelism: int = 4) -> DataFrame:
    """``model, passenger_id, survived, score`` of eight model kinds fitted on
    the training part and scored on the test part.

    The fits are independent and run ``parallelism`` at a time; scoring is
    one lazy union of the eight scored test tables.
    """
    train, test, _, ids = _train_test(spark, base)
    k = ["passenger_id", LABEL]
    gram, logistic, forest, boosted, kernel, iterative = run_parallel([
        lambda: L.gram_by_group(train, ids, LABEL)[0],
        lambda: MD.logistic_fit(train, ids, LABEL),
        lambda: MD.forest_fit(train, ids, LABEL),
        lambda: MD.boosted_fit(train, ids, LABEL),
        lambda: MD.kernel_ridge_scores(train, test, ids, LABEL, k),
        lambda: MD.iterative_linear_fit(train, ids, LABEL),
    ], parallelism)
    linear = {
        "least_squares": L.ridge_from_gram(gram, 0.0),
        "ridge": L.ridge_from_gram(gram, 1.0),
        "lasso": L.lasso_from_gram(gram, 1.0),
    }
    scored = [MD.linear_scores(fit, test, ids, k).withColumn("model", F.lit(name))
              for name, fit in linear.items()]
    scored += [
        MD.logistic_scores(logistic, test, ids, k).withColumn("model", F.lit("logistic")),
        MD.ml_scores(forest, test, ids, k).withColumn("model", F.lit("forest")),
        MD.ml_scores(boosted, test, ids, k).withColumn("model", F.lit("boosted_trees")),
        kernel.withColumn("model", F.lit("kernel_ridge")),
        MD.ml_scores(iterative, test, ids, k).withColumn("model", F.lit("iterative_linear")),
    ]
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out.select("model", "passenger_id", LABEL, "score")


def compare_passenger_models(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out AUC of eight model kinds, ranked."""
    scores = keep(model_test_scores(spark, base))
    aucs = M.auc_by_group(scores, "score", LABEL, ["model"]).select("model", "auc")
    return rank_rows(aucs, [F.desc_nulls_last("auc"), F.asc("model")]).select("model", "auc", "rank")


def passenger_model_metrics(spark: SparkSession, base: str,
                            metrics: Sequence = ("auc", "accuracy", "precision", "recall", "f1")) -> DataFrame:
    """The eight compared models judged by several metrics; callers may add their own (see ``metrics_by_group``)."""
    scores = keep(model_test_scores(spark, base))
    found = M.metrics_by_group(scores, "score", LABEL, "model", metrics)
    return rank_rows(found, [rounded("value").desc_nulls_last(), F.asc("model")], partition_by=["metric"]).select(
        "model", "metric", "value", "rank")


def score_passengers_out_of_fold(spark: SparkSession, base: str, folds: int = 5, alpha: float = 1.0,
                                 out: str | None = None) -> DataFrame:
    """Score every labelled passenger by a ridge model that never saw their label.

    Scaling limits, ticket rates and the model are fitted anew for each held-out
    fold.  The AUC over all scores is written as a table of its own.
    """
    wide, names = prepared_features(spark, base)
    ids = FE.column_ids(names)
    ticket_rate = ids[names.index("ticket_rate")]
    tickets = read_table(spark, base, "passengers").dropDuplicates(["passenger_id"]).filter(F.col(LABEL).isNotNull())
    rated = FE.rates_without_fold(
        tickets.select("passenger_id", "ticket", LABEL, F.pmod("passenger_id", F.lit(folds)).cast("int").alias("fold")),
        "ticket", LABEL, "fold", folds)
    rows = cut_lineage(wide.drop(ticket_rate).join(rated.select("passenger_id", "fold", "rates"), "passenger_id"))

    def held_out(f: int) -> DataFrame:
        known = rows.withColumn(ticket_rate, F.get("rates", F.lit(f)))
        train, test = known.filter(F.col("fold") != f), known.filter(F.col("fold") == f)
        result = ["passenger_id", "fold", LABEL, F.get("rates", F.lit(f)).alias("ticket_rate")]
        if train.isEmpty():
            return test.select(*result, F.lit(None).cast("double").alias("score"))
        limits = FE.minmax_limits(train, ids)
        fit = L.ridge_from_gram(L.gram_by_group(FE.apply_minmax(train, ids, limits), ids, LABEL)[0], alpha)
        score = sum((F.col(i) * F.lit(float(w)) for i, w in zip(ids, fit.weights)), F.lit(fit.intercept))
        return FE.apply_minmax(test, ids, limits).select(*result, score.alias("score"))

    scores = cut_lineage(reduce(DataFrame.unionByName, run_parallel([lambda f=f: held_out(f) for f in range(folds)])))
    M.auc_by_group(scores, "score", LABEL).write.parquet(out or output_path(spark, "out_of_fold_auc"))
    return scores


# --- chi-squared selection and searches -----------------------------------------

def _chi2_all(lab: DataFrame, names: Sequence[str], ids: Sequence[str]) -> np.ndarray:
    return MD.chi2_scores(MD.class_sums(lab, ids, LABEL)[0], len(ids))


def chi2_feature_scores(spark: SparkSession, base: str, k: int = SELECTED) -> DataFrame:
    """Chi-squared and p-value of every unscaled feature; the best k selected."""
    lab, names, ids = _labelled_wide(spark, base, scaled=False)
    chi = _chi2_all(lab, names, ids)
    order = MD.rank_features(chi, names)
    rank = {j: r + 1 for r, j in enumerate(order)}
    rows = [(names[j], float(chi[j]), MD.chi2_p_value(float(chi[j])), rank[j], rank[j] <= k)
            for j in range(len(names))]
    return spark.createDataFrame(
        rows, "feature string, chi2 double, p_value double, rank int, selected boolean")


def _fold_inputs(spark: SparkSession, base: str, folds: int, seed: int):
    lab, names, ids = _labelled_wide(spark, base, scaled=False)
    lab = keep(lab.withColumn("fold", fold_column(["passenger_id"], folds, seed)))
    grams = L.gram_by_group(lab, ids, LABEL, group="fold")
    total = sum(grams.values())
    return lab, names, ids, grams, total


def _candidate_aucs(lab: DataFrame, ids: Sequence[str], weights: np.ndarray, intercepts: np.ndarray,
                    cand_names: Sequence, held_out_only: bool, rows: int) -> DataFrame:
    """``cand, fold, side, auc`` of every candidate model, all scored in one pass.

    ``weights[f, c]`` and ``intercepts[f, c]`` are candidate c fitted
    without fold f.  Rows of fold r get, for each candidate, the score of
    the model that held fold r out (side 'test') and, unless
    ``held_out_only``, the scores of the other folds' models (side
    'train').  With many ``rows``, scores are put in order in ranges, whose
    cuts come from about ``CUT_ROWS`` rows; they matter for balance only.
    """
    ids = list(ids)
    n_folds, n_cand = intercepts.shape
    cand = [float(c) for c in cand_names]
    ranges = -(-rows // RANGE_ROWS)
    cuts = np.zeros((n_folds, n_cand, 0))
    if ranges > 1:
        some = lab.filter(unit_hash(["passenger_id"], salt="cuts") < CUT_ROWS / rows).select(*ids).toPandas().to_numpy(dtype=float)
        cuts = np.array([np.quantile(some @ weights[f].T + intercepts[f], np.arange(1, ranges) / ranges, axis=0).T
                         for f in range(n_folds)])

    def packed(held: dict[tuple[int, str], list]) -> Iterator[pd.DataFrame]:
        for (f, side), parts in held.items():
            scores, y = (np.concatenate(x) for x in zip(*parts))
            yield pd.DataFrame([(cand[c], f, side, *row) for c in range(n_cand)
                                for row in M.pack_scores(scores[:, c], y, cuts[f, c])],
                               columns=["cand", "fold", "side", "range", "scores", "pos", "neg"])

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0
        for pdf in batches:
            x = pdf[ids].to_numpy(dtype=float)
            y = pdf[LABEL].to_numpy(dtype=np.int32)
            fold = pdf["fold"].to_numpy(dtype=np.int32)
            for f in range(n_folds):
                scores = x @ weights[f].T + intercepts[f]
                for side, mask in (("test", fold == f), ("train", fold != f)):
                    if mask.any() and not (held_out_only and side == "train"):
                        held.setdefault((f, side), []).append((scores[mask], y[mask]))
                        size += int(mask.sum()) * n_cand
            if size >= HELD_SCORES:
                yield from packed(held)
                held, size = {}, 0
        yield from packed(held)

    scored = lab.select(LABEL, "fold", *ids).mapInPandas(fn, f"cand double, fold int, side string, {M.PACKED}")
    return M.packed_auc(scored, ["cand", "fold", "side"])


def feature_count_sweep(spark: SparkSession, base: str, folds: int = 5, seed: int = 42,
                        alpha: float = 1.0) -> DataFrame:
    """Mean cross-validated ridge AUC for every number of chi2-selected features."""
    lab, names, ids, grams, total = _fold_inputs(spark, base, folds, seed)
    sums = MD.class_sums(lab, ids, LABEL, group="fold")
    n_f = len(ids)
    weights = np.zeros((folds, n_f, n_f))
    intercepts = np.zeros((folds, n_f))
    for f in range(folds):
        train = {}
        for g, per in sums.items():
            if g == f:
                continue
            for c, (n, s) in per.items():
                n0, s0 = train.get(c, (0, np.zeros(n_f)))
                train[c] = (n0 + n, s0 + s)
        order = MD.rank_features(MD.chi2_scores(train, n_f), names)
        gram = total - grams.get(f, 0)
        for k in range(1, n_f + 1):
            fit = L.ridge_from_gram(gram, alpha, order[:k])
            weights[f, k - 1] = fit.weights
            intercepts[f, k - 1] = fit.intercept
    aucs = _candidate_aucs(lab, ids, weights, intercepts, range(1, n_f + 1), True, int(total[0, 0]))
    mean = aucs.groupBy("cand").agg(F.avg("auc").alias("mean_auc"))
    ranked = rank_rows(mean, [F.desc_nulls_last(rounded("mean_auc")), F.desc("cand")], "_r")
    return ranked.select(F.col("cand").cast("int").alias("k"), "mean_auc",
                         (F.col("_r") == 1).alias("best"))


def _selected(lab: DataFrame, names: Sequence[str], ids: Sequence[str], k: int) -> list[int]:
    chi = _chi2_all(lab, names, ids)
    return sorted(MD.rank_features(chi, names)[:min(k, len(ids))])


def ridge_alpha_search(spark: SparkSession, base: str, folds: int = 5, seed: int = 42,
                       alphas: Sequence[float] = ALPHAS, k: int = SELECTED,
                       out: str | None = None) -> DataFrame:
    """Five-fold search of the ridge penalty on the chi2-selected features;
    the best penalty is refitted on all labelled rows and its coefficients
    written next to the search result."""
    lab, names, ids, grams, total = _fold_inputs(spark, base, folds, seed)
    sel = _selected(lab, names, ids, k)
    n_f = len(ids)
    weights = np.zeros((folds, len(alphas), n_f))
    intercepts = np.zeros((folds, len(alphas)))
    for f in range(folds):
        gram = total - grams.get(f, 0)
        for a, alpha in enumerate(alphas):
            fit = L.ridge_from_gram(gram, alpha, sel)
            weights[f, a] = fit.weights
            intercepts[f, a] = fit.intercept
    aucs = _candidate_aucs(lab, ids, weights, intercepts, alphas, False, int(total[0, 0]))
    mean = (aucs.groupBy("cand")
            .agg(F.avg(F.when(F.col("side") == "train", F.col("auc"))).alias("mean_train_auc"),
                 F.avg(F.when(F.col("side") == "test", F.col("auc"))).alias("mean_test_auc")))
    ranked = rank_rows(mean, [F.desc_nulls_last(rounded("mean_test_auc")), F.asc("cand")])
    result = ranked.select(F.col("cand").alias("alpha"), "mean_train_auc", "mean_test_auc",
                           "rank").persist()
    best = result.filter(F.col("rank") == 1).first()
    if best is not None:
        fit = L.ridge_from_gram(total, float(best["alpha"]), sel)
        coefs = L.coefficient_table(spark, fit, names).withColumn("alpha", F.lit(best["alpha"]))
        coefs.coalesce(1).write.mode("overwrite").parquet(
            out or output_path(spark, "ridge_alpha_search"))
    return result


def _final_model(spark: SparkSession, base: str, k: int = SELECTED, alpha: float = 1.0):
    lab, names, ids = _labelled_wide(spark, base, scaled=False)
    chi = _chi2_all(lab, names, ids)
    sel = _selected(lab, names, ids, k)
    fit = L.ridge_from_gram(L.gram_by_group(lab, ids, LABEL)[0], alpha, sel)
    return fit, chi, sel, names, ids


def ridge_coefficient_report(spark: SparkSession, base: str) -> DataFrame:
    """Significant selected features of the final ridge model."""
    fit, chi, sel, names, _ = _final_model(spark, base)
    rows = []
    for j in sel:
        p = MD.chi2_p_value(float(chi[j]))
        if p <= 0.05:
            w = float(fit.weights[j])
            rows.append((names[j], w, "+" if w >= 0 else "-", float(chi[j]), p))
    rows.sort(key=lambda r: (-abs(r[1]), r[0]))
    rows = [r + (i + 1,) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        rows, "feature string, coefficient double, sign string, chi2 double, p_value double, rank int")


def predict_unlabelled_passengers(spark: SparkSession, base: str,
                                  out: str | None = None) -> DataFrame:
    """Score unlabelled passengers with the final model; write (id, survived) CSV."""
    fit, _, _, _, ids = _final_model(spark, base)
    wide, _ = prepared_features(spark, base)
    scored = (wide.filter(F.col(LABEL).isNull())
              .select("passenger_id", L.score_expr(fit, ids).alias("score"))
              .withColumn(LABEL, F.when(F.col("score") >= 0.5, 1).otherwise(0)))
    path = out or output_path(spark, "predict_unlabelled_passengers")
    write_csv(scored.select("passenger_id", LABEL), path)
    return read_csv(spark, path, "passenger_id long, survived int").join(scored.select("passenger_id", "score"), "passenger_id") \
        .select("passenger_id", "score", LABEL)
