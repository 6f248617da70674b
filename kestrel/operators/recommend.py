"""User-based collaborative filtering from a list of liked titles.

The flow is: resolve the liked title patterns to a profile of movies, find
the users whose ratings of those movies are closest to the wanted ratings,
and score the movies those neighbours rated that are not in the profile.

Everything stays one lazy plan.  The profile (movies matched by a person's
patterns) and the k neighbours are small, size-checked sides that are
broadcast; the ratings table is scanned twice, each time filtered by a
broadcast semi-join *before* duplicates are resolved, so the full table is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import harmonic
from kestrel.operators.common import broadcast_if_small, rounded, top_k
from kestrel.operators.genres import latest_ratings

DEFAULT_PATTERNS = (("marrowvale", 5.0), ("sunhollow", 4.0))


def match_titles(movies: DataFrame, patterns: Sequence[tuple[str, float]],
                 item: str = "movie_id", title: str = "title") -> DataFrame:
    """Movies whose lower-cased title contains a pattern.

    The first pattern in list order supplies ``wanted`` and ``position``
    (1-based).  Patterns are used as given, so one with capitals matches
    nothing.  Movies whose wanted rating is 0 are left out.  The patterns
    are a person's short list, so the match is a single projection with one
    ``contains`` test per pattern rather than a join.
    """
    if not patterns:
        return movies.limit(0).select(
            F.col(item), F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("double").alias("wanted"), F.col(title))
    low = F.lower(F.col(title))
    position = F.coalesce(*[F.when(low.contains(F.lit(p)), F.lit(i + 1))
                            for i, (p, _) in enumerate(patterns)])
    wanted = F.element_at(F.array(*[F.lit(float(v)) for _, v in patterns]), position)
    return (movies.select(item, title, position.alias("position"))
            .filter(F.col("position").isNotNull())
            .select(item, "position", wanted.alias("wanted"), title)
            .filter(F.col("wanted") != 0))


@dataclass(frozen=True)
class Similarity:
    """A neighbour score over a user's ratings of profile movies.

    ``score`` maps the per-user aggregate columns ``sum_rr`` (Σ r²),
    ``sum_rv`` (Σ r·v), ``rated`` (m) and the profile constants
    ``profile_vv`` (Σ v² over the whole profile) and ``profile_n`` (n) to a
    score; ``ascending`` tells whether low scores are close.
    """
    name: str
    score: Callable[[Column, Column, Column, Column, Column], Column]
    ascending: bool


def _mse(sum_rr, sum_rv, rated, vv, n):
    return (vv + (sum_rr - F.lit(2.0) * sum_rv)) / n


def _cosine(sum_rr, sum_rv, rated, vv, n):
    cos = F.coalesce(F.try_divide(sum_rv, F.sqrt(sum_rr) * F.sqrt(vv)), F.lit(0.0))
    return harmonic(cos, rated.cast("double"))


MSE = Similarity("mse", _mse, ascending=True)
COSINE = Similarity("cosine", _cosine, ascending=False)


def _profile_side(profile: DataFrame, item: str) -> tuple[DataFrame, float, int]:
    """The profile as a checked broadcast side plus its two constants."""
    stats = profile.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("wanted") * F.col("wanted")).alias("vv")).first()
    n = int(stats["n"])
    vv = float(stats["vv"] or 0.0)
    side = broadcast_if_small(profile.select(item, "wanted"), rows=n)
    return side, vv, n


def nearest_users(ratings: DataFrame, profile: DataFrame, k: int = 10,
                  similarity: Similarity = MSE, user: str = "user_id",
                  item: str = "movie_id", rating: str = "rating",
                  time: str = "rated_at") -> DataFrame:
    """The k users closest to the profile: ``rank, user_id, distance, rated``.

    Only users who rated at least one profile movie are ranked.  Ratings
    are first reduced to the profile movies, then to one current rating per
    (user, movie), then summed per user in one partial-plus-final aggregate.
    Scores are compared at 9 decimals, ties by user id.
    """
    side, vv, n = _profile_side(profile, item)
    if n == 0:
        return _empty_neighbours(ratings, user)
    mine = ratings.join(side.select(item), item, "left_semi")
    current = latest_ratings(mine, user, item, rating, time).join(side, item)
    per_user = (current.groupBy(user)
                .agg(F.sum(F.col(rating) * F.col(rating)).alias("sum_rr"),
                     F.sum(F.col(rating) * F.col("wanted")).alias("sum_rv"),
                     F.count(F.lit(1)).alias("rated")))
    score = similarity.score(F.col("sum_rr"), F.col("sum_rv"), F.col("rated"),
                             F.lit(vv), F.lit(float(n)))
    scored = per_user.select(user, score.alias("distance"), "rated")
    key = rounded("distance")
    order = [key.asc() if similarity.ascending else key.desc(), F.col(user).asc()]
    return top_k(scored, k, order).select("rank", user, "distance", "rated")


def _empty_neighbours(ratings: DataFrame, user: str) -> DataFrame:
    return ratings.limit(0).select(F.lit(None).cast("int").alias("rank"), user,
                                   F.lit(None).cast("double").alias("distance"),
                                   F.lit(None).cast("long").alias("rated"))


def candidate_scores(ratings: DataFrame, neighbours: DataFrame, profile: DataFrame,
                     user: str = "user_id", item: str = "movie_id",
                     rating: str = "rating", time: str = "rated_at") -> DataFrame:
    """Every movie outside the profile rated by a neighbour, scored.

    ``rating`` is the neighbours' unweighted mean, ``users_seen`` their
    number and ``f_score`` the harmonic mean of both.  The neighbour list is
    bounded by k; the profile by the catalogue; both are broadcast.
    """
    nb = F.broadcast(neighbours.select(user))
    seen = broadcast_if_small(profile.select(item))
    theirs = ratings.join(nb, user, "left_semi").join(seen, item, "left_anti")
    current = latest_ratings(theirs, user, item, rating, time)
    return (current.groupBy(item)
            .agg(F.avg(rating).alias("rating"), F.count(F.lit(1)).alias("users_seen"))
            .withColumn("f_score", harmonic("rating", F.col("users_seen").cast("double"))))


def top_candidates(candidates: DataFrame, movies: DataFrame, k: int = 10,
                   item: str = "movie_id") -> DataFrame:
    """The k best candidates by f_score (9 decimals), ties by id, with titles.

    Titles are attached after the top-k, so the catalogue join touches k
    rows only.
    """
    best = top_k(candidates, k, [rounded("f_score").desc(), F.col(item).asc()])
    titles = movies.select(item, "title", "genres").join(F.broadcast(best.select(item)), item)
    out = best.join(titles, item, "left")
    return out.select("rank", item, "rating", "users_seen", "f_score", "title", "genres")


def recommend(movies: DataFrame, ratings: DataFrame,
              patterns: Sequence[tuple[str, float]] = DEFAULT_PATTERNS,
              n_neighbours: int = 10, n_results: int = 10,
              similarity: Similarity = MSE) -> DataFrame:
    """Liked title patterns to ranked recommendations; no profile gives no rows."""
    profile = match_titles(movies, patterns)
    neighbours = nearest_users(ratings, profile, n_neighbours, similarity)
    candidates = candidate_scores(ratings, neighbours, profile)
    return top_candidates(candidates, movies, n_results)
