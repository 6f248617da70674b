"""Unknown words of live messages, which are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from kestrel.operators.text import NaiveBayesModel
from kestrel.streaming.vocabulary import vocabulary_drift


def test_a_resumed_job_equals_one_run(spark, tmp_path):
    def message(seq, day, text):
        return seq, datetime(2026, 5, day, 9, tzinfo=timezone.utc), json.dumps({"text": text})

    parts = [[message(1, 4, "Good zed zed"), message(2, 4, "bad"), message(3, 5, "!")],
             [message(4, 4, "abc zed"), message(5, 4, "abc GOOD"), (6, None, "{")], []]
    schema = "arrival_seq long, received_at timestamp, payload string"
    weights = spark.createDataFrame([("good", -9.0, -1.0), ("bad", -1.0, -9.0)], "term string, w0 double, w1 double")
    model = NaiveBayesModel(weights, (-0.7, -0.7))
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrived")
        resumed = vocabulary_drift(spark, f"{tmp_path}/arrived", f"{tmp_path}/resumed", model)
    once = vocabulary_drift(spark, f"{tmp_path}/arrived", f"{tmp_path}/once", model)
    rows = lambda df: sorted(map(tuple, df.withColumn("day_start", F.dayofmonth("day_start")).collect()))
    # Both words are in two messages of the fourth; the first in order is named.
    assert rows(resumed) == rows(once) == [(4, 4, 8, 5, 62.5, 1, "abc"), (5, 1, 0, 0, None, 1, None)]
