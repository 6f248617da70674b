"""Chains of reposts, and repositories found by a phrase.  All tables here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from kestrel.operators.chains import chain_ends
from kestrel.plans import mining, sentiment
from kestrel.sources.tables import SCHEMAS


def test_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(37)] + [(100, 5)], "id long, next long")
    got = {r.id: (r.end, r.steps) for r in chain_ends(links).collect()}
    assert got == {i: (37, 37 - i) for i in range(37)} | {100: (37, 33)}
    assert chain_ends(links.limit(0)).count() == 0


def test_reposts(spark, tmp_path):
    posts = [("1", "4", "ann", "sun\n"), ("0", "0", "ann", "sun\n"), ("2", "4", "bob", "RT @ann: sun\n"),
             ("3", "0", "eve", "RT @bob: RT @ann: sun\n"), ("4", "0", "eve", "RT @ann: sun"), ("5", "0", "eve", "RT @ann: "),
             ("6", "0", "bob", "RT @ann: sun\n"), ("7", "0", "bob", None), ("8", "0", "bob", "rt @ann: sun\n")]
    rows = [(p, i, "when", "NO_QUERY", who, text) for i, p, who, text in posts]
    spark.createDataFrame(rows + rows[:3], SCHEMAS["labelled_posts"]).write.parquet(f"{tmp_path}/labelled_posts.parquet")
    assert [tuple(r) for r in sentiment.trace_reposts(spark, str(tmp_path)).collect()] == [("0", "ann", 3, 2, 2, 2)]


def test_search(spark, tmp_path):
    made = datetime(2020, 5, 1)
    repos = [(n, "url", about, made, "Python", 1) for n, about in
             [("a/data", "Science of DATA"), ("b/x", "database"), ("c/science", None), ("d/y", "none")]]
    files = [("d/y/README.md", "data data"), ("D/y/README.md", "science"), ("b/x/data.py", "data")]
    spark.createDataFrame(repos * 2, SCHEMAS["repositories"]).write.parquet(f"{tmp_path}/repositories.parquet")
    spark.createDataFrame([(p, 1, text, None, made) for p, text in files], SCHEMAS["repo_files"]).write.parquet(
        f"{tmp_path}/repo_files.parquet")
    found = lambda phrase: [(r["rank"], r.full_name, r.matched) for r in
                            mining.search_repositories(spark, str(tmp_path), phrase).orderBy("rank").collect()]
    assert found("data science ***") == found("Science DATA data") == [(1, "a/data", 2), (2, "c/science", 1), (3, "d/y", 1)]
    assert found("***") == found("unheard") == []
