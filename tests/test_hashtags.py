"""Hashtags of live messages, which are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from kestrel.operators.text import NaiveBayesModel
from kestrel.streaming import hashtags


def test_hashtags_of_a_text(spark):
    texts = ["#A #a #b_1!", "x#no &#39; ##yes", "#é́clair #देवनागरी #", None, ""]
    got = [r.tags for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
           .select("i", hashtags.hashtags("text").alias("tags")).orderBy("i").collect()]
    assert got == [["a", "b_1"], ["yes"], ["é́clair", "देवनागरी"], None, []]


def test_a_resumed_job_equals_one_run(spark, tmp_path):
    def message(seq, day, text, message_id):
        made = {"created_at": f"Mon May {day:02d} 10:00:00 +0000 2026", "id": message_id, "text": text}
        return seq, datetime(2026, 5, 20, tzinfo=timezone.utc), json.dumps(made)

    # The second delivery of message 1 comes in a later run, and so does a message of a past day.
    parts = [[message(1, 4, "good #x", 1), message(2, 4, "bad #y", 2), message(3, 5, "good #x", None)],
             [message(4, 4, "bad #z", 1), message(5, 4, "good #y #x", 5), (6, None, "{"), message(7, 5, "good #x", None)]]
    schema = "arrival_seq long, received_at timestamp, payload string"
    weights = spark.createDataFrame([("good", -9.0, -1.0), ("bad", -1.0, -9.0)], "term string, w0 double, w1 double")
    model = NaiveBayesModel(weights, (-0.7, -0.7))
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrived")
        resumed = hashtags.hashtag_sentiment(spark, f"{tmp_path}/arrived", f"{tmp_path}/resumed", model)
    once = hashtags.hashtag_sentiment(spark, f"{tmp_path}/arrived", f"{tmp_path}/once", model)
    rows = lambda df: sorted(map(tuple, df.withColumn("day_start", F.dayofmonth("day_start")).collect()))
    assert rows(resumed) == rows(once) == [
        (4, 1, "x", 2, 0, 0, 2), (4, 2, "y", 2, 1, 0, 1), (5, 1, "x", 2, 0, 0, 2)]
