"""Samples, splits and folds are repeatable and independent of partitioning."""

from __future__ import annotations

import math

from kestrel.operators.splits import bernoulli_sample, fold_column, split_column


def test_sample_is_repeatable_and_sized(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r.k for r in bernoulli_sample(df, ["k"], 0.01).collect()}
    b = {r.k for r in bernoulli_sample(df.repartition(7), ["k"], 0.01).collect()}
    assert a == b
    assert abs(len(a) - 200) <= 4 * math.sqrt(0.0099 * 20000) + 1
    c = {r.k for r in bernoulli_sample(df, ["k"], 0.01, seed=7).collect()}
    assert c != a


def test_split_and_folds(spark):
    df = spark.range(10000).withColumnRenamed("id", "k")
    split = df.select("k", split_column(["k"], [0.7, 0.3], ["train", "test"]).alias("s"))
    n_test = split.filter("s = 'test'").count()
    assert abs(n_test - 3000) <= 4 * math.sqrt(0.21 * 10000) + 1
    folds = df.select(fold_column(["k"], 5).alias("f")).groupBy("f").count().collect()
    assert sorted(r.f for r in folds) == [0, 1, 2, 3, 4]
    for r in folds:
        assert abs(r["count"] - 2000) <= 4 * math.sqrt(0.16 * 10000) + 1
