"""Sentiment jobs over the headerless labelled export ``labelled_posts``.

Posts are read with the export's all-string schema; rows sharing a post id
are copies and count once.  Token, term and model jobs build on each
other; the SQL constants restate the exact ones for the tests.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import confidence_band
from kestrel.functions.text import ENGLISH_STOP_WORDS, bigrams, tokens, without_stop_words
from kestrel.operators import metrics as M
from kestrel.operators import text as TX
from kestrel.operators.chains import chain_ends
from kestrel.operators.common import rank_rows, rounded, run_parallel, top_k
from kestrel.operators.splits import bernoulli_sample, split_column
from kestrel.session import keep, output_path
from kestrel.sources.tables import read_table

KEY = "post_id"
REPOST = r"(?s)\ART @([A-Za-z0-9_]+): (.+)\z"


def _target() -> Column:
    return F.when(F.trim(F.col("polarity")).try_cast("int") == 4, 1).otherwise(0).alias("target")


def post_targets(posts: DataFrame) -> DataFrame:
    """``post_id, target, text``: target 1 when polarity reads as 4."""
    return posts.dropDuplicates([KEY]).select(KEY, _target(), "text")


def _targets(spark: SparkSession, base: str) -> DataFrame:
    return post_targets(read_table(spark, base, "labelled_posts"))


def labelled_post_targets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts with their 0/1 target and text."""
    return _targets(spark, base)


def sample_posts(spark: SparkSession, base: str, fraction: float = 0.01,
                 seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the posts."""
    return bernoulli_sample(_targets(spark, base), [KEY], fraction, seed)


def _with_split(df: DataFrame, test: float = 0.1, seed: int = 42) -> DataFrame:
    return df.withColumn("split", split_column([KEY], [1 - test, test], ["train", "test"], seed))


def split_posts(spark: SparkSession, base: str, test: float = 0.1, seed: int = 42) -> DataFrame:
    """Posts split into repeatable train and test parts."""
    return _with_split(_targets(spark, base), test, seed).select(KEY, "split", "target", "text")


def _tokens(spark: SparkSession, base: str) -> DataFrame:
    return _targets(spark, base).select(KEY, "target", tokens("text").alias("tokens"))


def post_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case word tokens of each post."""
    return _tokens(spark, base).select(KEY, "tokens")


def post_tokens_without_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Tokens without English stop words."""
    return _tokens(spark, base).select(KEY, without_stop_words("tokens").alias("tokens"))


def post_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Neighbouring token pairs of each post."""
    return _tokens(spark, base).select(KEY, bigrams("tokens").alias("bigrams"))


def post_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary term counts per post."""
    return TX.term_counts(_tokens(spark, base), KEY)


def post_hashed_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts per post in 2^18 hashed buckets."""
    return TX.hashed_term_counts(_tokens(spark, base), KEY)


def post_tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """Term counts weighted by inverse document frequency."""
    toks = keep(_tokens(spark, base))
    return TX.tf_idf(TX.term_counts(toks, KEY), KEY, toks.count())


def fit_sentiment_model(posts: DataFrame) -> TX.NaiveBayesModel:
    """Naive Bayes over vocabulary term counts of all given posts."""
    toks = keep(posts.select(KEY, "target", tokens("text").alias("tokens")))
    return TX.NaiveBayesModel.fit(TX.term_counts(toks, KEY), toks.select(KEY, "target"), KEY)


def train_and_save(spark: SparkSession, base: str, path: str | None = None) -> str:
    """Fit the sentiment model on every post and save it; returns the path."""
    path = path or output_path(spark, "sentiment_model")
    fit_sentiment_model(_targets(spark, base)).save(path)
    return path


def train_sentiment_model(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Fit, save and reload the model, then score every post with the reloaded one."""
    path = train_and_save(spark, base, path)
    model = TX.NaiveBayesModel.load(spark, path)
    return model.transform(_targets(spark, base), KEY)


def sentiment_term_weights(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` terms that speak most for a positive and for a negative post, and the posts that hold them."""
    posts = keep(_targets(spark, base).select(KEY, "target", tokens("text").alias("tokens")))
    weights = TX.NaiveBayesModel.fit(TX.term_counts(posts, KEY), posts.select(KEY, "target"), KEY).weights
    weighed = weights.select("term", (F.col("w1") - F.col("w0")).alias("weight"))
    sides = [top_k(weighed.filter(F.col("weight") * sign > 0), k, [rounded(F.col("weight") * -sign), F.asc("term")])
             .withColumn("side", F.lit(side)) for side, sign in (("positive", 1), ("negative", -1))]
    best = keep(sides[0].unionByName(sides[1]))
    held = (posts.select("target", F.explode(F.array_distinct("tokens")).alias("term"))
            .join(F.broadcast(best.select("term")), "term", "left_semi").groupBy("term")
            .agg(F.count_if(F.col("target") == 1).alias("positive_posts"), F.count_if(F.col("target") == 0).alias("negative_posts")))
    return best.join(held, "term").select("side", "rank", "term", "weight", "positive_posts", "negative_posts")


def sentiment_band_counts(spark: SparkSession, base: str, lo: float = 0.03,
                          hi: float = 0.97) -> DataFrame:
    """Posts per confidence band of the trained model, all bands present."""
    scored = train_sentiment_model(spark, base)
    band = confidence_band("prob_positive", lo, hi)
    names = ("negative", "neutral", "positive")
    wide = scored.agg(*[F.count_if(band == F.lit(b)).alias(b) for b in names])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).cast("long").alias("posts")) for b in names]))
        .alias("r")).select("r.*")


def _search_parts(spark: SparkSession, base: str, seed: int = 42):
    parts = keep(TX.ml_input(_with_split(_targets(spark, base), 0.1, seed)))
    return parts.filter(F.col("split") == "train"), parts.filter(F.col("split") == "test")


def _variant_scores(train: DataFrame, test: DataFrame, variant, classifier=None) -> DataFrame:
    model = TX.variant_pipeline(*variant, classifier=classifier).fit(train)
    return model.transform(test).select(
        KEY, "target", vector_to_array("probability")[1].alias("prob_positive"),
        F.col("prediction").cast("int").alias("prediction"))


def _variant_metrics(train: DataFrame, test: DataFrame, variant,
                     classifier=None) -> tuple[str, float | None, float | None]:
    scored = keep(_variant_scores(train, test, variant, classifier))
    a = M.auc_by_group(scored, "prob_positive", "target").first()
    acc = M.accuracy_by_group(scored, "target", "prediction").first()
    scored.unpersist()
    return (TX.variant_name(*variant), None if a is None else a["auc"],
            None if acc is None else acc["accuracy"])


def sentiment_model_search(spark: SparkSession, base: str, seed: int = 42, top: int = 5, parallelism: int = 4,
                           classifier=None, variants=None) -> DataFrame:
    """AUC and accuracy of text-model variants on held-out posts.

    By default the sixteen combinations of stop words, bigrams, hashing and
    IDF, each ending in naive Bayes; ``variants`` narrows the stages tried
    and ``classifier`` (a function of the features column returning a
    Spark ML probabilistic classifier) replaces naive Bayes.  Each variant
    is fitted and evaluated on its own, ``parallelism`` at a time; only its
    two metrics come back to the driver, so no plan ever carries more than
    one fitted model.
    """
    train, test = _search_parts(spark, base, seed)
    chosen = list(variants) if variants is not None else TX.all_variants()
    rows = run_parallel([lambda v=v: _variant_metrics(train, test, v, classifier)
                         for v in chosen], parallelism)
    table = spark.createDataFrame(rows, "name string, auc double, accuracy double")
    ranked = rank_rows(table, [rounded("auc").desc_nulls_last(), F.asc("name")])
    return ranked.select("name", "auc", "accuracy", "rank", (F.col("rank") <= top).alias("top"))


def sentiment_threshold_report(spark: SparkSession, base: str, lo: float = 0.05,
                               hi: float = 0.95, seed: int = 42) -> DataFrame:
    """Precision, recall and F1 of the confidence bands on held-out posts."""
    train, test = _search_parts(spark, base, seed)
    scored = _variant_scores(train, test, (False, False, False, False))
    labelled = scored.select(
        F.when(F.col("target") == 1, F.lit("positive")).otherwise(F.lit("negative")).alias("actual"),
        confidence_band("prob_positive", lo, hi).alias("predicted"))
    classes = ["negative", "neutral", "positive"]
    conf = M.confusion_matrix(labelled, "actual", "predicted", classes, "n")
    return M.classification_report(conf, classes, classes, "n", with_accuracy=False)


def trace_reposts(spark: SparkSession, base: str) -> DataFrame:
    """The posts that others repeated, with how many did, directly or through another repost.

    A repost reads ``RT @author: text`` and belongs to the post of that author with
    exactly that text, the one with the lowest id where there are several.
    """
    posts = (read_table(spark, base, "labelled_posts").filter(F.col("text").isNotNull()).dropDuplicates([KEY])
             .select(KEY, "author", _target(), "text"))
    reposts = posts.filter(F.regexp_like("text", F.lit(REPOST))).select(
        F.col(KEY).alias("id"), F.regexp_extract("text", REPOST, 1).alias("author"), F.regexp_extract("text", REPOST, 2).alias("text"))
    sources = posts.groupBy("author", "text").agg(F.min(KEY).alias("next"))
    ends = chain_ends(reposts.join(sources, ["author", "text"]).select("id", "next"))
    who = posts.select(F.col(KEY).alias("id"), F.col("author").alias("reposter"), F.col("target").alias("own_target"))
    origins = posts.select(F.col(KEY).alias("end"), "author", "target")
    return (ends.join(who, "id").join(origins, "end").groupBy(F.col("end").alias(KEY), "author")
            .agg(F.count(F.lit(1)).alias("reposts"), F.count_distinct("reposter").alias("reposters"),
                 F.max("steps").alias("longest_chain"), F.count_if(F.col("own_target") == F.col("target")).alias("same_target")))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the table ``labelled_posts``.

LABELLED_POST_TARGETS_SQL = """
SELECT post_id, CASE WHEN TRY_CAST(trim(polarity) AS INTEGER) = 4 THEN 1 ELSE 0 END AS target, text
FROM (SELECT DISTINCT ON (post_id) * FROM labelled_posts)"""

_TOKENS_SQL = f"""
SELECT post_id, target,
       list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^A-Za-z0-9_]+'),
                   lambda x: x <> '') AS tokens
FROM ({LABELLED_POST_TARGETS_SQL})"""

POST_TOKENS_SQL = f"SELECT post_id, tokens FROM ({_TOKENS_SQL})"

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

POST_TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
SELECT post_id, list_filter(tokens, lambda x: NOT list_contains({_STOP_LIST}, lower(x))) AS tokens
FROM ({_TOKENS_SQL})"""

POST_BIGRAMS_SQL = f"""
SELECT post_id, CASE WHEN len(tokens) < 2 THEN []::VARCHAR[]
                     ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])
                END AS bigrams
FROM ({_TOKENS_SQL})"""

_OCCURRENCES_SQL = f"""
SELECT post_id, term, count(*) AS count
FROM (SELECT post_id, unnest(tokens) AS term FROM ({_TOKENS_SQL})) GROUP BY post_id, term"""

POST_TERM_COUNTS_SQL = f"""
WITH o AS ({_OCCURRENCES_SQL}),
v AS (SELECT term FROM (SELECT term, sum(count) AS total FROM o GROUP BY term)
      QUALIFY row_number() OVER (ORDER BY total DESC, term) <= {TX.VOCAB_SIZE})
SELECT post_id, term, count FROM o WHERE term IN (SELECT term FROM v)"""

POST_TF_IDF_SQL = f"""
WITH c AS ({POST_TERM_COUNTS_SQL}),
n AS (SELECT count(*) AS n FROM ({LABELLED_POST_TARGETS_SQL})),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term)
SELECT post_id, term, count * CASE WHEN df < 2 THEN 0.0 ELSE ln((n + 1.0) / (df + 1.0)) END AS weight
FROM c JOIN d USING (term), n"""

_NB_SCORES_SQL = f"""
WITH t AS ({LABELLED_POST_TARGETS_SQL}),
c AS ({POST_TERM_COUNTS_SQL}),
pr AS (SELECT ln(count(*) FILTER (WHERE target = 0) / count(*)) AS p0,
              ln(count(*) FILTER (WHERE target = 1) / count(*)) AS p1 FROM t),
per AS (SELECT term, sum(CASE WHEN target = 0 THEN count ELSE 0 END) AS n0,
               sum(CASE WHEN target = 1 THEN count ELSE 0 END) AS n1
        FROM c JOIN t USING (post_id) GROUP BY term),
tot AS (SELECT count(*) AS v, sum(n0) AS t0, sum(n1) AS t1 FROM per),
w AS (SELECT term, ln((n0 + 1.0) / (t0 + v)) AS w0, ln((n1 + 1.0) / (t1 + v)) AS w1 FROM per, tot),
s AS (SELECT post_id, sum(count * w0) AS l0, sum(count * w1) AS l1 FROM c JOIN w USING (term)
      GROUP BY post_id),
sc AS (SELECT t.post_id, p0 + coalesce(l0, 0) AS s0, p1 + coalesce(l1, 0) AS s1
       FROM t LEFT JOIN s USING (post_id), pr)
SELECT post_id, 1.0 / (1.0 + exp(s0 - s1)) AS prob_positive,
       CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction
FROM sc"""

TRAIN_SENTIMENT_MODEL_SQL = _NB_SCORES_SQL

SENTIMENT_BAND_COUNTS_SQL = f"""
WITH s AS ({_NB_SCORES_SQL}),
b AS (SELECT CASE WHEN prob_positive >= 0.97 THEN 'positive' WHEN prob_positive <= 0.03 THEN 'negative'
                  ELSE 'neutral' END AS band FROM s)
SELECT g.band, count(b.band) AS posts
FROM (VALUES ('negative'), ('neutral'), ('positive')) g(band) LEFT JOIN b USING (band)
GROUP BY g.band"""

TRACE_REPOSTS_SQL = r"""
WITH RECURSIVE p AS (
  SELECT post_id, author, text, CASE WHEN TRY_CAST(trim(polarity) AS INTEGER) = 4 THEN 1 ELSE 0 END AS target
  FROM (SELECT DISTINCT ON (post_id) * FROM labelled_posts) WHERE text IS NOT NULL),
q AS (SELECT post_id, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS handle,
             regexp_replace(text, '^RT @[A-Za-z0-9_]+: ', '') AS quote
      FROM p WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ')),
l AS (SELECT q.post_id, min(p.post_id) AS source FROM q JOIN p ON p.author = handle AND p.text = quote
      WHERE quote <> '' GROUP BY q.post_id),
c AS (SELECT post_id, source, 1 AS steps FROM l
      UNION ALL SELECT c.post_id, l.source, steps + 1 FROM c JOIN l ON l.post_id = c.source)
SELECT o.post_id, o.author, count(*) AS reposts, count(DISTINCT p.author) AS reposters,
       CAST(max(steps) AS INTEGER) AS longest_chain, count(*) FILTER (WHERE p.target = o.target) AS same_target
FROM c JOIN p USING (post_id) JOIN p o ON o.post_id = c.source
WHERE c.source NOT IN (SELECT post_id FROM l) GROUP BY o.post_id, o.author"""
