"""Tokens, stop words, hashing and the naive Bayes model on small posts.

The posts here are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import HashingTF, StopWordsRemover

from kestrel.functions.text import ENGLISH_STOP_WORDS, bigrams, tokens, words
from kestrel.operators import text as TX
from kestrel.plans.sentiment import post_targets

POSTS = [("1", 0, "Café, 2 CATS!"), ("2", 1, "i love it &amp; love cats"), ("3", 0, None),
         ("4", 1, ""), ("5", 0, "hate hate rain"), ("6", 1, "love the sun")]
SCHEMA = "post_id string, target int, text string"


def test_tokens(spark):
    df = spark.createDataFrame(POSTS, SCHEMA)
    got = {r.post_id: r.t for r in df.select("post_id", tokens("text").alias("t")).collect()}
    assert got["1"] == ["caf", "2", "cats"]
    assert got["2"] == ["i", "love", "it", "amp", "love", "cats"]
    assert got["3"] == [] and got["4"] == []


def test_bigrams(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["x"],), ([],)], "t array<string>")
    got = [r.b for r in df.select(bigrams("t").alias("b")).collect()]
    assert got == [["a b", "b a"], [], []]


def test_stop_words_are_sparks_english_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_hashed_counts_add_colliding_terms(spark):
    df = spark.createDataFrame([("1", ["a", "b", "a"])], "post_id string, tokens array<string>")
    got = {r.bucket: r["count"] for r in TX.hashed_term_counts(df, "post_id", buckets=1).collect()}
    assert got == {0: 3}
    got = {r.bucket: r["count"] for r in TX.hashed_term_counts(df, "post_id").collect()}
    tf = HashingTF(numFeatures=1 << 18)
    assert got == {tf.indexOf("a"): 2, tf.indexOf("b"): 1}


def test_words(spark):
    df = spark.createDataFrame([("Déjà vu, 42 x y2k über-Café",)], "t string")
    assert df.select(words("t").alias("w")).first().w == ["déjà", "vu", "y2k", "über", "café"]


def test_words_are_cut_before_lower_casing(spark):
    # The capital dotted I becomes two characters in lower case.
    df = spark.createDataFrame([("\u0130stanbul",)], "t string")
    assert df.select(words("t").alias("w")).first().w == ["i\u0307stanbul"]


def test_targets_read_polarity(spark):
    rows = [(" 4 ", "1", "t"), ("0", "2", "t"), (None, "3", "t"), ("polarity", "id", "text"),
            ("4", "1", "t")]
    df = spark.createDataFrame([(p, i, "d", "q", "a", t) for p, i, t in rows],
                               "polarity string, post_id string, posted_at string, query_tag string, "
                               "author string, text string")
    got = {r.post_id: r.target for r in post_targets(df).collect()}
    assert got == {"1": 1, "2": 0, "3": 0, "id": 0}


def test_naive_bayes_matches_brute_force(spark, tmp_path):
    df = spark.createDataFrame(POSTS, SCHEMA)
    toks = df.select("post_id", "target", tokens("text").alias("tokens"))
    model = TX.NaiveBayesModel.fit(TX.term_counts(toks, "post_id"), toks.select("post_id", "target"),
                                   "post_id")
    model.save(str(tmp_path / "m"))
    loaded = TX.NaiveBayesModel.load(spark, str(tmp_path / "m"))
    got = {r.post_id: r.prob_positive for r in loaded.transform(df, "post_id").collect()}

    docs = {p: Counter((t or "").lower().replace(",", " ").replace("!", " ").replace("&", " ")
                       .replace(";", " ").replace("é", " ").split()) for p, _, t in POSTS}
    vocab = set().union(*docs.values())
    counts = {c: Counter() for c in (0, 1)}
    for p, y, _ in POSTS:
        counts[y].update(docs[p])
    n = {c: sum(1 for _, y, _ in POSTS if y == c) for c in (0, 1)}
    for p, _, _ in POSTS:
        s = {}
        for c in (0, 1):
            tot = sum(counts[c].values())
            s[c] = math.log(n[c] / len(POSTS)) + sum(
                k * math.log((counts[c][t] + 1) / (tot + len(vocab))) for t, k in docs[p].items())
        want = 1 / (1 + math.exp(s[0] - s[1]))
        assert abs(got[p] - want) < 1e-9


def test_tf_idf_weights(spark):
    df = spark.createDataFrame([("1", ["a", "b"]), ("2", ["a"]), ("3", [])],
                               "post_id string, tokens array<string>")
    got = {(r.post_id, r.term): r.weight for r in
           TX.tf_idf(TX.term_counts(df, "post_id"), "post_id", 3).collect()}
    assert abs(got[("1", "a")] - math.log(4 / 3)) < 1e-12 and got[("1", "b")] == 0.0


def test_vocabulary_cap_keeps_most_frequent(spark):
    df = spark.createDataFrame([("1", ["a", "a", "b", "c"]), ("2", ["b", "d"])],
                               "post_id string, tokens array<string>")
    got = {r.term for r in TX.term_counts(df, "post_id", size=2).collect()}
    assert got == {"a", "b"}


def test_model_search_takes_a_caller_classifier(spark, sf):
    from pyspark.ml.classification import LogisticRegression

    from kestrel.plans.sentiment import sentiment_model_search

    variants = [(False, False, True, False), (True, False, False, True)]
    got = sentiment_model_search(
        spark, sf, variants=variants, top=1,
        classifier=lambda feat: LogisticRegression(featuresCol=feat, labelCol="label",
                                                   maxIter=20)).collect()
    assert sorted(r["name"] for r in got) == sorted(TX.variant_name(*v) for v in variants)
    assert [r["rank"] for r in sorted(got, key=lambda r: r["rank"])] == [1, 2]
    assert sum(r["top"] for r in got) == 1
    for r in got:
        assert 0.0 <= r["auc"] <= 1.0 and 0.0 <= r["accuracy"] <= 1.0


def test_threshold_report_covers_every_test_post(spark, sf):
    from kestrel.plans.sentiment import sentiment_threshold_report, split_posts
    rows = {r["class"]: r for r in sentiment_threshold_report(spark, sf).collect()}
    assert rows["negative"].support + rows["positive"].support == split_posts(spark, sf).filter("split = 'test'").count()
