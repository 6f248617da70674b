"""The recommender on small hand-built tables, including a
five-movie catalogue and the edge cases of profile matching and scores."""

from __future__ import annotations

import math
import re

import pytest
from kestrel.operators import recommend as R
from kestrel.plans import recommender
from kestrel.sources.tables import read_table

MOVIES = [
    (1, "Paper Harbour (2003)", "Adventure|Animation|Children|Comedy|Fantasy"),
    (2, "Lanterns (2001)", "Adventure|Children|Fantasy"),
    (3, "Two Left Boots (1998)", "Comedy|Romance"),
    (4, "The Slow Ferry (2007)", "Comedy|Drama|Romance"),
    (5, "My Cousin the Mayor: Part II (2010)", "Comedy"),
]
MOVIE_SCHEMA = "movie_id long, title string, genres string"
RATING_SCHEMA = "user_id long, movie_id long, rating double, rated_at long"


@pytest.fixture()
def movies(spark):
    return spark.createDataFrame(MOVIES, MOVIE_SCHEMA).repartition(2)


def ratings(spark, rows):
    return spark.createDataFrame([(u, m, float(r), t) for u, m, r, t in rows], RATING_SCHEMA)


def profile(spark, items):
    return spark.createDataFrame([(m, i + 1, float(v), f"t{m}") for i, (m, v) in enumerate(items)],
                                 "movie_id long, position int, wanted double, title string")


def test_match_titles(movies):
    got = R.match_titles(movies, [("paper harbour", 5.0), ("lanterns", 5.0)]).collect()
    assert sorted((r.movie_id, r.wanted) for r in got) == [(1, 5.0), (2, 5.0)]


def test_match_titles_edge_cases(movies):
    assert R.match_titles(movies, [("nothing here", 5.0)]).count() == 0
    assert R.match_titles(movies, [("Paper", 5.0)]).count() == 0
    assert R.match_titles(movies, [("paper", 0.0), ("harbour", 5.0)]).count() == 0
    first = R.match_titles(movies, [("paper", 3.0), ("harbour", 5.0)]).collect()
    assert [(r.movie_id, r.position, r.wanted) for r in first] == [(1, 1, 3.0)]


def _five(spark):
    return profile(spark, [(m, 5.0) for m in range(0, 5)])


def test_similarity_no_difference(spark):
    r = ratings(spark, [(1, m, 5, 0) for m in range(5)])
    got = R.nearest_users(r, _five(spark), 10).collect()
    assert [(x.user_id, x.distance) for x in got] == [(1, 0.0)]


def test_similarity_small_difference(spark):
    r = ratings(spark, [(1, m, 5, 0) for m in range(3)] + [(2, m, 5, 0) for m in (3, 4)])
    got = R.nearest_users(r, _five(spark), 10).orderBy("rank").collect()
    assert [(x.user_id, x.distance) for x in got] == [(1, 10.0), (2, 15.0)]


def test_similarity_max_difference(spark):
    r = ratings(spark, [(1, m, 0, 0) for m in range(5)] + [(1, 7, 5, 0)])
    got = R.nearest_users(r, _five(spark), 10).collect()
    assert [(x.user_id, x.distance) for x in got] == [(1, 25.0)]


def test_candidate_scores(spark):
    r = ratings(spark, [(1, m, 5, 0) for m in (0, 1, 2)] + [(2, m, 5, 0) for m in (0, 1, 3)])
    nb = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    seen = profile(spark, [(0, 5.0), (2, 5.0)])
    got = {x.movie_id: (x.rating, x.users_seen, x.f_score)
           for x in R.candidate_scores(r, nb, seen).collect()}
    assert got == {1: (5.0, 2, 2.857142857142857), 3: (5.0, 1, 1.6666666666666667)}


def test_recommend_end_to_end(spark):
    films = spark.createDataFrame([(m, f"Film {m}", g) for m, _, g in MOVIES], MOVIE_SCHEMA)
    r = ratings(spark, [(1, 1, 3.5, 0), (1, 2, 3.5, 0), (2, 1, 3.5, 0), (2, 2, 3.5, 0),
                        (1, 3, 5, 0), (2, 4, 4, 0)])
    got = R.recommend(films, r, [("film 1", 5.0), ("film 2", 5.0)]).orderBy("rank").collect()
    assert [(x.title, x.rating, x.users_seen, x.f_score) for x in got] == [
        ("Film 3", 5.0, 1, 1.6666666666666667), ("Film 4", 4.0, 1, 1.6)]


def test_recommend_without_profile_is_empty(spark, movies):
    r = ratings(spark, [(1, 1, 5, 0)])
    assert R.recommend(movies, r, [("nothing", 5.0)]).count() == 0


def test_cosine_similarity_ranks_most_similar_first(spark):
    prof = profile(spark, [(1, 5.0), (2, 5.0)])
    r = ratings(spark, [(10, 1, 5, 0), (10, 2, 5, 0), (20, 1, 5, 0)])
    got = R.nearest_users(r, prof, 10, R.COSINE).orderBy("rank").collect()
    assert [x.user_id for x in got] == [10, 20]
    assert math.isclose(got[0].distance, 1.333333, rel_tol=1e-5)
    assert math.isclose(got[1].distance, 0.828427, rel_tol=1e-5)


def test_harmonic_of_zero_is_zero(spark):
    df = spark.createDataFrame([(0.0, 3.0)], "a double, b double")
    from kestrel.functions.columns import harmonic
    assert df.select(harmonic("a", "b").alias("h")).first().h == 0.0


def test_results_do_not_depend_on_partitioning(spark, movies):
    rows = [(u, m, float((u * m) % 5 + 1), u) for u in range(1, 40) for m in range(1, 6)]
    r = spark.createDataFrame(rows, RATING_SCHEMA)
    a = R.recommend(movies, r, [("paper", 5.0)], 5, 3).orderBy("rank").collect()
    b = R.recommend(movies.coalesce(1), r.repartition(7), [("paper", 5.0)], 5, 3) \
        .orderBy("rank").collect()
    assert a == b


def test_timed_recommendations(spark, sf_small):
    row = recommender.recommend_movies_at_scale_benchmark(spark, sf_small, usual_rate=2.0).first()
    assert row.movie_ids == [r.movie_id for r in recommender.recommend_movies(spark, sf_small).orderBy("rank").collect()]
    assert row.ratings == read_table(spark, sf_small, "ratings").count()
    assert row.seconds > 0 and row.speedup == pytest.approx(row.ratings / row.seconds / 2)
