"""Monthly charts, over ratings made up for the tests."""

from __future__ import annotations

from kestrel.plans import recommender

JANUARY, FEBRUARY = 1_704_067_200, 1_706_745_600


def test_places_beyond_the_chart_are_known(spark, tmp_path):
    spark.createDataFrame([(m, f"Film {m}", "") for m in range(1, 13)], "movie_id long, title string, genres string") \
        .write.parquet(f"{tmp_path}/movies.parquet")
    # In January movie m has 13 - m raters; in February only the last two movies are rated.
    rows = [(u, m, 3.0, JANUARY + u) for m in range(1, 13) for u in range(13 - m)]
    rows += [(1, 12, 4.0, FEBRUARY), (2, 12, 2.0, FEBRUARY), (1, 11, 5.0, FEBRUARY)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{tmp_path}/ratings.parquet")
    found = recommender.monthly_movie_charts(spark, str(tmp_path)).orderBy("month_start", "rank").collect()
    assert [(r.rank, r.movie_id, r.raters, r.previous_rank) for r in found if r.month_start.month == 1] == [
        (m, m, 13 - m, None) for m in range(1, 11)]
    assert [(r.movie_id, r.raters, r.mean_rating, r.previous_rank) for r in found if r.month_start.month == 2] == [
        (12, 2, 3.0, 12), (11, 1, 5.0, 11)]


def test_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(recommender, "TASK_RATINGS", 10)
    ratings = spark.range(400).selectExpr("id AS user_id", "id % 7 AS movie_id", "3.0D AS rating", f"{JANUARY} + id AS rated_at")
    counted = recommender.raters_by_month(ratings)
    assert counted.rdd.getNumPartitions() == 40
    assert sum(r.raters for r in counted.collect()) == 400
