"""Many models scored in one pass have the AUC that a row for each score gives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.plans import passenger_models as jobs


def test_compared_models_score_each_passenger_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        scored.add(1)
        return i / 7

    rows = spark.range(20).select(F.lit("ridge").alias("model"), "id", (F.col("id") % 2).cast("int").alias("survived"))
    monkeypatch.setattr(jobs, "model_test_scores", lambda *_: rows.withColumn("score", score("id")))
    assert [r.auc for r in jobs.compare_passenger_models(spark, "").collect()] == [0.55]
    assert scored.value == 20
