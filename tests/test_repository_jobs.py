"""Reports that join repositories with their files, and the terms of the sentiment model.

All tables here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from kestrel.plans import mining, sentiment
from kestrel.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("crawl"))
    notebook = lambda *lines: json.dumps({"cells": [{"cell_type": "code", "source": [f"{x}\n" for x in lines]}]})
    created = {"a/one": 2020, "a/two": 2020, "b/one": 2021}
    repos = [(name, "url", None, datetime(year, 5, 1), "Python", len(name)) for name, year in created.items()]
    files = {"a/one/x.ipynb": notebook("import numpy", "import pandas.io"), "a/one/d/y.ipynb": notebook("import numpy"),
             "a/one/README.md": "# t\ntext", "a/one/d/README.md": "1\n2\n3", "a/one/gone.py": None,
             "b/one/z.ipynb": "broken", "b/one/w.ipynb": notebook("from os import path"), "A/one/q.ipynb": notebook("import re"),
             "a/one/data.csv": None}
    rows = [(path, 1, text, None if text else "404", datetime(2022, 1, 1)) for path, text in files.items()]
    spark.createDataFrame(repos * 2, SCHEMAS["repositories"]).write.parquet(f"{base}/repositories.parquet")
    spark.createDataFrame(rows + rows[:2], SCHEMAS["repo_files"]).write.parquet(f"{base}/repo_files.parquet")
    return base


def test_repository_report(spark, crawl):
    got = {r[0]: tuple(r)[3:] for r in mining.repository_report(spark, crawl).collect()}
    assert got == {"a/one": (4, 2, 2, 2, 1), "a/two": (0, 0, None, 0, 0), "b/one": (2, 2, None, 1, 0)}


def test_library_trends(spark, crawl):
    got = {(r.library, r.year): (r.notebooks, r.year_notebooks, r.percent) for r in mining.library_trends(spark, crawl).collect()}
    assert got == {("numpy", 2020): (2, 2, 100.0), ("numpy", 2021): (0, 2, 0.0), ("pandas", 2020): (1, 2, 50.0),
                   ("pandas", 2021): (0, 2, 0.0), ("os", 2020): (0, 2, 0.0), ("os", 2021): (1, 2, 50.0),
                   ("re", 2020): (0, 2, 0.0), ("re", 2021): (0, 2, 0.0)}


def test_term_weights(spark, tmp_path):
    texts = [("4", "sun sun sky"), ("4", "Sun day"), ("0", "rain day"), ("0", None), ("4", "")]
    rows = [(p, str(i), "when", "NO_QUERY", "who", t) for i, (p, t) in enumerate(texts)]
    spark.createDataFrame(rows + rows[:1], SCHEMAS["labelled_posts"]).write.parquet(f"{tmp_path}/labelled_posts.parquet")
    got = {(r.side, r.rank): (r.term, r.positive_posts, r.negative_posts) for r in
           sentiment.sentiment_term_weights(spark, str(tmp_path)).collect()}
    # Positive posts hold 5 terms, negative ones 2, and there are 4 different terms.
    assert got == {("positive", 1): ("sun", 2, 0), ("positive", 2): ("sky", 1, 0), ("negative", 1): ("rain", 0, 1),
                   ("negative", 2): ("day", 1, 1)}
