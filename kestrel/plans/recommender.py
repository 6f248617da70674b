"""Recommender jobs over the ``movies`` and ``ratings`` tables.

Each job takes a session and the folder that holds the tables and returns
a lazy DataFrame.  The SQL constants state the same results in plain SQL
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import genres as G
from kestrel.operators import recommend as R
from kestrel.operators.common import rank_rows
from kestrel.session import keep, output_path
from kestrel.sources.tables import read_table


TASK_RATINGS = 500_000
"""Ratings that one task counts by month, about."""

LAST_SECOND = 253_402_300_799
"""The end of the year 9999, in epoch seconds."""


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "movies"), read_table(spark, base, "ratings")


def recommend_movies(spark: SparkSession, base: str,
                     patterns: Sequence[tuple[str, float]] = R.DEFAULT_PATTERNS,
                     n_neighbours: int = 10, n_results: int = 10) -> DataFrame:
    """Ten unseen movies from the ten users closest (by MSE) to the liked titles."""
    movies, ratings = _tables(spark, base)
    return R.recommend(movies, ratings, patterns, n_neighbours, n_results, R.MSE).orderBy("rank")


def recommend_movies_cosine(spark: SparkSession, base: str,
                            patterns: Sequence[tuple[str, float]] = R.DEFAULT_PATTERNS,
                            n_neighbours: int = 10, n_results: int = 10) -> DataFrame:
    """As ``recommend_movies`` with neighbours chosen by cosine similarity,
    most similar first."""
    movies, ratings = _tables(spark, base)
    return R.recommend(movies, ratings, patterns, n_neighbours, n_results,
                       R.COSINE).orderBy("rank")


def recommend_movies_at_scale_benchmark(spark: SparkSession, base: str, usual_rate: float = 20_000_000 / 420) -> DataFrame:
    """One row that tells how long ``recommend_movies`` took over all ratings, from reading the tables
    to the last recommendation, and how many times ``usual_rate`` ratings a second that is."""
    start = time.perf_counter()
    found = [r["movie_id"] for r in recommend_movies(spark, base).select("rank", "movie_id").orderBy("rank").collect()]
    seconds = time.perf_counter() - start
    rate = F.col("ratings") / F.lit(seconds)
    return (read_table(spark, base, "ratings").agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"))
            .select("ratings", "users", F.lit(found).cast("array<long>").alias("movie_ids"), F.lit(seconds).alias("seconds"),
                    rate.alias("ratings_per_second"), (rate / usual_rate).alias("speedup")))


def match_liked_titles(spark: SparkSession, base: str,
                       patterns: Sequence[tuple[str, float]] = R.DEFAULT_PATTERNS) -> DataFrame:
    """Liked title patterns resolved to catalogue movies."""
    return R.match_titles(read_table(spark, base, "movies"), patterns)


def nearest_users(spark: SparkSession, base: str,
                  patterns: Sequence[tuple[str, float]] = R.DEFAULT_PATTERNS,
                  k: int = 10) -> DataFrame:
    """The k users whose ratings of the liked movies are closest (MSE)."""
    movies, ratings = _tables(spark, base)
    return R.nearest_users(ratings, R.match_titles(movies, patterns), k, R.MSE)


def candidate_scores(spark: SparkSession, base: str,
                     patterns: Sequence[tuple[str, float]] = R.DEFAULT_PATTERNS,
                     k: int = 10) -> DataFrame:
    """All unseen movies rated by the nearest users, with mean, count and f_score."""
    movies, ratings = _tables(spark, base)
    profile = R.match_titles(movies, patterns)
    neighbours = R.nearest_users(ratings, profile, k, R.MSE)
    return R.candidate_scores(ratings, neighbours, profile)


def latest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """One current rating per user and movie."""
    return G.latest_ratings(read_table(spark, base, "ratings"))


def movie_genres(spark: SparkSession, base: str) -> DataFrame:
    """One lower-cased genre per movie and row."""
    return G.movie_genres(read_table(spark, base, "movies"))


def genre_movie_counts(spark: SparkSession, base: str) -> DataFrame:
    """Movies per genre."""
    return G.genre_movie_counts(G.movie_genres(read_table(spark, base, "movies")))


def genre_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sum, count and mean of ratings per genre."""
    movies, ratings = _tables(spark, base)
    return G.genre_rating_stats(G.movie_genres(movies), ratings)


def top_genres(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top k genres by movies, by number of ratings and by mean rating."""
    movies, ratings = _tables(spark, base)
    return G.top_genres(G.genre_table(G.movie_genres(movies), ratings), k)


def genre_year_stats(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows and rating count, sum and mean per genre and release year."""
    movies, ratings = _tables(spark, base)
    return G.genre_year_stats(movies, ratings)


def raters_by_month(ratings: DataFrame) -> DataFrame:
    """(month_start, movie_id, raters, mean_rating) of distinct ratings, those of a movie and month counted in one task."""
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // TASK_RATINGS))
    month = F.trunc(F.timestamp_seconds("rated_at"), "month")
    dated = ratings.filter(F.col("rated_at").between(0, LAST_SECOND)).withColumn("month_start", month)
    return (dated.repartition(parts, "month_start", "movie_id").distinct().groupBy("month_start", "movie_id")
            .agg(F.count_distinct("user_id").alias("raters"), F.avg("rating").alias("mean_rating")))


def monthly_movie_charts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` movies that the most people rated in each month, and their place in the month before.

    Only charted movies need a place in the month before.  It is the number of
    that month's movies that come no later, so no month is put in order as a whole.
    """
    movies, ratings = _tables(spark, base)
    titles = movies.select("movie_id", "title")
    rated = keep(raters_by_month(ratings).join(titles.select("movie_id"), "movie_id", "left_semi"))
    best = keep(rank_rows(rated, [F.desc("raters"), F.asc("movie_id")], partition_by=["month_start"]).filter(F.col("rank") <= k))
    asked = best.select(F.add_months("month_start", -1).alias("month_start"), "movie_id")
    asked = (rated.join(F.broadcast(asked), ["month_start", "movie_id"])
             .select(F.col("month_start").alias("_month"), F.col("movie_id").alias("_movie"), F.col("raters").alias("_raters")))
    no_later = (F.col("raters") > F.col("_raters")) | ((F.col("raters") == F.col("_raters")) & (F.col("movie_id") <= F.col("_movie")))
    before = (rated.join(F.broadcast(asked), (F.col("month_start") == F.col("_month")) & no_later)
              .groupBy(F.add_months("_month", 1).alias("month_start"), F.col("_movie").alias("movie_id"))
              .agg(F.count(F.lit(1)).cast("int").alias("previous_rank")))
    return (best.join(before, ["month_start", "movie_id"], "left").join(titles, "movie_id")
            .select("month_start", "rank", "movie_id", "title", "raters", "mean_rating", "previous_rank"))


def genre_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per genre counts, rating statistics and rankings, written as Parquet.

    The written table is read back, so the returned DataFrame is the stored
    report rather than a second evaluation of the plan.
    """
    movies, ratings = _tables(spark, base)
    table = G.genre_table(G.movie_genres(movies), ratings)
    out = out or output_path(spark, "genre_report")
    table.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# The same results stated in SQL.  Patterns are the defaults:
# ('marrowvale', 5.0), ('sunhollow', 4.0).

def match_titles_sql(patterns: Sequence[tuple[str, float]] = R.DEFAULT_PATTERNS) -> str:
    """SQL of the title match for a given pattern list."""
    whens = " ".join(f"WHEN contains(lower(title), '{p}') THEN {i + 1}"
                     for i, (p, _) in enumerate(patterns))
    wanted = ", ".join(f"{float(v)}" for _, v in patterns)
    return f"""
SELECT movie_id, CAST(position AS INTEGER) AS position,
       CAST(([{wanted}])[position] AS DOUBLE) AS wanted, title
FROM (SELECT movie_id, title, CASE {whens} END AS position FROM movies)
WHERE position IS NOT NULL AND ([{wanted}])[position] <> 0"""


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL)
WHERE rn = 1"""

MATCH_LIKED_TITLES_SQL = match_titles_sql()

MONTHLY_MOVIE_CHARTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings WHERE rated_at BETWEEN 0 AND {LAST_SECOND}
             AND movie_id IN (SELECT movie_id FROM movies)),
m AS (SELECT CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month_start, movie_id,
             count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating FROM r GROUP BY 1, 2),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY raters DESC, movie_id) AS INTEGER) AS rank FROM m)
SELECT p.month_start, p.rank, p.movie_id, title, p.raters, p.mean_rating, b.rank AS previous_rank
FROM p JOIN movies USING (movie_id)
LEFT JOIN p b ON b.movie_id = p.movie_id AND b.month_start + INTERVAL 1 MONTH = p.month_start
WHERE p.rank <= 10"""

_PER_USER = f"""
profile AS ({MATCH_LIKED_TITLES_SQL}),
cur AS ({LATEST_RATINGS_SQL}),
consts AS (SELECT count(*) AS n, sum(wanted * wanted) AS vv FROM profile),
per_user AS (
  SELECT c.user_id, sum(c.rating * c.rating) AS rr, sum(c.rating * p.wanted) AS rv,
         count(*) AS m
  FROM cur c JOIN profile p USING (movie_id) GROUP BY c.user_id)"""

NEAREST_USERS_SQL = f"""
WITH {_PER_USER},
scored AS (SELECT user_id, (vv + (rr - 2.0 * rv)) / n AS distance, m FROM per_user, consts)
SELECT CAST(row_number() OVER (ORDER BY round(distance, 9), user_id) AS INTEGER) AS rank,
       user_id, distance, CAST(m AS BIGINT) AS rated
FROM scored
QUALIFY rank <= 10"""

_COSINE_NEIGHBOURS = f"""
WITH {_PER_USER},
cosines AS (SELECT user_id, coalesce(rv / nullif(sqrt(rr) * sqrt(vv), 0), 0.0) AS cos, m
            FROM per_user, consts),
scored AS (SELECT user_id, CASE WHEN cos = 0 THEN 0.0
                                ELSE 2.0 / (1.0 / cos + 1.0 / m) END AS distance, m FROM cosines)
SELECT CAST(row_number() OVER (ORDER BY round(distance, 9) DESC, user_id) AS INTEGER) AS rank,
       user_id, distance, CAST(m AS BIGINT) AS rated
FROM scored
QUALIFY rank <= 10"""


def _candidates_sql(neighbours_sql: str) -> str:
    return f"""
WITH nb AS ({neighbours_sql}),
profile AS ({MATCH_LIKED_TITLES_SQL}),
cur AS ({LATEST_RATINGS_SQL}),
cand AS (
  SELECT movie_id, avg(rating) AS rating, count(*) AS users_seen FROM cur
  WHERE user_id IN (SELECT user_id FROM nb)
    AND movie_id NOT IN (SELECT movie_id FROM profile)
  GROUP BY movie_id)
SELECT movie_id, rating, CAST(users_seen AS BIGINT) AS users_seen,
       CASE WHEN rating = 0 THEN 0.0 ELSE 2.0 / (1.0 / rating + 1.0 / users_seen) END AS f_score
FROM cand"""


def _recommend_sql(neighbours_sql: str) -> str:
    return f"""
WITH c AS ({_candidates_sql(neighbours_sql)}),
best AS (
  SELECT CAST(row_number() OVER (ORDER BY round(f_score, 9) DESC, movie_id) AS INTEGER) AS rank, *
  FROM c QUALIFY rank <= 10)
SELECT b.rank, b.movie_id, b.rating, b.users_seen, b.f_score, m.title, m.genres
FROM best b LEFT JOIN movies m USING (movie_id)
ORDER BY b.rank"""


CANDIDATE_SCORES_SQL = _candidates_sql(NEAREST_USERS_SQL)
RECOMMEND_MOVIES_SQL = _recommend_sql(NEAREST_USERS_SQL)
RECOMMEND_MOVIES_COSINE_SQL = _recommend_sql(_COSINE_NEIGHBOURS)

MOVIE_GENRES_SQL = """
SELECT movie_id, unnest(string_split(lower(genres), '|')) AS genre FROM movies"""

GENRE_MOVIE_COUNTS_SQL = f"""
SELECT genre, count(*) AS movies FROM ({MOVIE_GENRES_SQL}) GROUP BY genre"""

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, sum(r.rating) AS rating_sum, count(*) AS rating_num,
       sum(r.rating) / count(*) AS rating_mean
FROM ({MOVIE_GENRES_SQL}) g JOIN ratings r USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY g.genre"""

GENRE_YEAR_STATS_SQL = """
WITH pm AS (SELECT movie_id, sum(rating) AS s, count(*) AS c FROM ratings
            WHERE rating IS NOT NULL GROUP BY movie_id),
listed AS (SELECT movie_id,
                  CAST(nullif(regexp_extract(title, '\\((\\d{4})\\)\\s*$', 1), '') AS INTEGER) AS year,
                  unnest(string_split(lower(genres), '|')) AS genre
           FROM movies)
SELECT genre, year, count(*) AS movies, CAST(coalesce(sum(c), 0) AS BIGINT) AS rating_num,
       sum(s) AS rating_sum, sum(s) / nullif(coalesce(sum(c), 0), 0) AS rating_mean
FROM listed LEFT JOIN pm USING (movie_id)
GROUP BY genre, year"""

GENRE_REPORT_SQL = f"""
WITH c AS ({GENRE_MOVIE_COUNTS_SQL}), s AS ({GENRE_RATING_STATS_SQL}),
t AS (SELECT c.genre, c.movies, coalesce(s.rating_num, 0) AS rating_num, s.rating_sum,
             s.rating_mean FROM c LEFT JOIN s USING (genre))
SELECT genre, movies, CAST(rating_num AS BIGINT) AS rating_num, rating_sum, rating_mean,
       CAST(row_number() OVER (ORDER BY movies DESC, genre) AS INTEGER) AS rank_movies,
       CAST(row_number() OVER (ORDER BY rating_num DESC, genre) AS INTEGER) AS rank_ratings,
       CAST(CASE WHEN rating_mean IS NULL THEN NULL
                 ELSE row_number() OVER (ORDER BY rating_mean DESC NULLS LAST, genre) END
            AS INTEGER) AS rank_mean
FROM t"""

TOP_GENRES_SQL = f"""
WITH t AS ({GENRE_REPORT_SQL})
SELECT 'movies' AS metric, rank_movies AS rank, genre, CAST(movies AS DOUBLE) AS value
FROM t WHERE rank_movies <= 10
UNION ALL
SELECT 'ratings', rank_ratings, genre, CAST(rating_num AS DOUBLE) FROM t WHERE rank_ratings <= 10
UNION ALL
SELECT 'mean_rating', rank_mean, genre, rating_mean FROM t WHERE rank_mean <= 10"""
