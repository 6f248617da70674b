"""Term statistics and a multinomial naive Bayes sentiment model.

Term counts are kept long, ``(doc, term, count)``: one row per term a
document holds, so nothing is densified and the vocabulary can be as large
as the data makes it.  The naive Bayes model is itself a table of per-term
log weights plus two priors; fitting is two grouped sums, scoring is a join
of a document's terms with the weight table followed by a grouped sum.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.operators.common import broadcast_if_small, top_k

VOCAB_SIZE = 1 << 18
HASH_BUCKETS = 1 << 18


def term_occurrences(docs: DataFrame, key: str, toks: str = "tokens") -> DataFrame:
    """``key, term, count``: occurrences of each term in each document."""
    return (docs.select(key, F.explode(F.col(toks)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(counts: DataFrame, size: int = VOCAB_SIZE) -> DataFrame | None:
    """The ``size`` most frequent terms, ties by term, when there are more
    than ``size`` distinct terms; None when every term is kept."""
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    if totals.count() <= size:
        return None
    return top_k(totals, size, [F.desc("total"), F.asc("term")]).select("term")


def term_counts(docs: DataFrame, key: str, toks: str = "tokens",
                size: int = VOCAB_SIZE) -> DataFrame:
    """Per document and vocabulary term, its count."""
    counts = term_occurrences(docs, key, toks)
    vocab = vocabulary(counts, size)
    if vocab is not None:
        counts = counts.join(broadcast_if_small(vocab), "term", "left_semi")
    return counts.select(key, "term", "count")


def hashed_term_counts(docs: DataFrame, key: str, toks: str = "tokens",
                       buckets: int = HASH_BUCKETS) -> DataFrame:
    """Per document and hash bucket, the number of its tokens in it."""
    counted = HashingTF(numFeatures=buckets, inputCol=toks, outputCol="_tf").transform(docs)
    vector = F.unwrap_udt("_tf")
    cells = F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("count"))
    return (counted.select(key, F.explode(cells).alias("c"))
            .groupBy(key, F.col("c.bucket").alias("bucket"))
            .agg(F.sum("c.count").cast("long").alias("count")))


def tf_idf(counts: DataFrame, key: str, n_docs: int, min_doc_freq: int = 2) -> DataFrame:
    """count * ln((N + 1) / (df + 1)), the weight 0 when df < min_doc_freq."""
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.when(F.col("df") < min_doc_freq, F.lit(0.0)).otherwise(
        F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0)))
    return (counts.join(dfreq, "term")
            .select(key, "term", (F.col("count") * idf).alias("weight")))


@dataclass
class NaiveBayesModel:
    """Multinomial naive Bayes over term counts for classes 0 and 1.

    ``weights`` holds ``term, w0, w1`` with w(c, t) = ln((n_ct + alpha) /
    (n_c + V alpha)); ``priors`` are ln(docs of c / docs).
    """
    weights: DataFrame
    priors: tuple[float, float]
    alpha: float = 1.0

    @staticmethod
    def fit(counts: DataFrame, labels: DataFrame, key: str, label: str = "target",
            alpha: float = 1.0) -> NaiveBayesModel:
        """Fit from ``key, term, count`` rows and ``key, label`` rows."""
        docs = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
        n = {int(r[label]): int(r["n"]) for r in docs}
        total = sum(n.values())
        priors = tuple(float(_log(n.get(c, 0) / total)) if total else float("-inf") for c in (0, 1))
        labelled = counts.join(labels.select(key, label), key)
        per = (labelled.groupBy("term")
               .agg(F.sum(F.when(F.col(label) == 0, F.col("count")).otherwise(0)).alias("n0"),
                    F.sum(F.when(F.col(label) == 1, F.col("count")).otherwise(0)).alias("n1")))
        per = per.persist()
        tot = per.agg(F.count(F.lit(1)).alias("v"), F.sum("n0").alias("t0"),
                      F.sum("n1").alias("t1")).first()
        v = int(tot["v"])
        t0, t1 = float(tot["t0"] or 0), float(tot["t1"] or 0)
        weights = per.select(
            "term",
            F.log((F.col("n0") + alpha) / F.lit(t0 + v * alpha)).alias("w0"),
            F.log((F.col("n1") + alpha) / F.lit(t1 + v * alpha)).alias("w1"))
        return NaiveBayesModel(weights, priors, alpha)

    def save(self, path: str) -> None:
        """Write the weight table and the priors, replacing an earlier model."""
        spark = self.weights.sparkSession
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")
        meta = json.dumps({"priors": list(self.priors), "alpha": self.alpha,
                           "tokenizer": {"pattern": "[^A-Za-z0-9_]+", "lowercase": True}})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> NaiveBayesModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        weights = spark.read.parquet(f"{path}/weights")
        return NaiveBayesModel(weights, tuple(meta["priors"]), float(meta["alpha"]))

    def score_counts(self, docs: DataFrame, counts: DataFrame, key: str) -> DataFrame:
        """``key, prob_positive, prediction`` for every document of ``docs``;
        documents without vocabulary terms get the priors."""
        w = broadcast_if_small(self.weights)
        sums = (counts.join(w, "term")
                .groupBy(key)
                .agg(F.sum(F.col("count") * F.col("w0")).alias("l0"),
                     F.sum(F.col("count") * F.col("w1")).alias("l1")))
        p0, p1 = self.priors
        scored = docs.select(key).join(sums, key, "left")
        s0 = F.lit(p0) + F.coalesce(F.col("l0"), F.lit(0.0))
        s1 = F.lit(p1) + F.coalesce(F.col("l1"), F.lit(0.0))
        return scored.select(
            key,
            (F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))).alias("prob_positive"),
            F.when(s1 > s0, 1).otherwise(0).alias("prediction"))

    def transform(self, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
        """Tokenise ``text`` the way the model was fitted and score it."""
        toks = docs.select(key, tokens(text).alias("tokens"))
        return self.score_counts(docs, term_occurrences(toks, key), key)


def _log(x: float) -> float:
    return math.log(x) if x > 0 else float("-inf")


# --- Spark ML pipeline variants for model search -----------------------------

def variant_name(stop: bool, bigram: bool, hashed: bool, idf: bool) -> str:
    parts = ["tok"]
    if stop:
        parts.append("stop")
    if bigram:
        parts.append("bigram")
    parts.append("hash" if hashed else "count")
    if idf:
        parts.append("idf")
    return "+".join(parts)


def all_variants() -> list[tuple[bool, bool, bool, bool]]:
    return [(s, b, h, i) for s in (False, True) for b in (False, True)
            for h in (False, True) for i in (False, True)]


def variant_pipeline(stop: bool, bigram: bool, hashed: bool, idf: bool,
                     stop_words: Sequence[str] | None = None,
                     classifier: Callable[[str], Estimator] | None = None) -> Pipeline:
    """Tokenise, optionally drop stop words, optionally replace tokens by
    bigrams, count terms (hashed or by vocabulary), optionally weight by
    IDF, and end in a classifier: multinomial naive Bayes with smoothing 1,
    or ``classifier(features_column)`` (any Spark ML probabilistic
    classifier reading ``label``)."""
    stages = [RegexTokenizer(inputCol="text_filled", outputCol="t0", pattern="\\W",
                             gaps=True, minTokenLength=1, toLowercase=True)]
    col = "t0"
    if stop:
        remover = StopWordsRemover(inputCol=col, outputCol="t1")
        if stop_words is not None:
            remover.setStopWords(list(stop_words))
        stages.append(remover)
        col = "t1"
    if bigram:
        stages.append(NGram(n=2, inputCol=col, outputCol="t2"))
        col = "t2"
    if hashed:
        stages.append(HashingTF(inputCol=col, outputCol="tf", numFeatures=HASH_BUCKETS))
    else:
        stages.append(CountVectorizer(inputCol=col, outputCol="tf", vocabSize=VOCAB_SIZE,
                                      minDF=1.0, minTF=1.0))
    feat = "tf"
    if idf:
        stages.append(IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2))
        feat = "tfidf"
    if classifier is None:
        stages.append(NaiveBayes(featuresCol=feat, labelCol="label", smoothing=1.0,
                                 modelType="multinomial"))
    else:
        stages.append(classifier(feat))
    return Pipeline(stages=stages)


def ml_input(df: DataFrame, text: str = "text", target: str = "target") -> DataFrame:
    return (df.withColumn("text_filled", F.coalesce(F.col(text), F.lit("")))
            .withColumn("label", F.col(target).cast("double")))
