"""Plan helpers shared by the operators."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from kestrel.operators.common import broadcast_if_small, run_parallel, top_k


def test_run_parallel_keeps_task_order(spark):
    df = spark.range(0, 1000)

    def total(lo: int, pause: float):
        time.sleep(pause)
        return df.filter(F.col("id") >= lo).agg(F.sum("id")).first()[0]

    tasks = [lambda lo=lo, p=p: total(lo, p) for lo, p in ((0, 0.3), (500, 0.0), (900, 0.1))]
    assert run_parallel(tasks, 3) == [sum(range(0, 1000)), sum(range(500, 1000)),
                                      sum(range(900, 1000))]
    assert run_parallel(tasks, 1) == run_parallel(tasks, 3)


def test_run_parallel_raises_task_error():
    def bad():
        raise ValueError("broken fit")

    with pytest.raises(ValueError, match="broken fit"):
        run_parallel([lambda: 1, bad], 2)


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(5)
    assert "broadcast" in broadcast_if_small(small, max_rows=10)._jdf.queryExecution() \
        .logical().toString().lower()
    assert broadcast_if_small(small, max_rows=4) is small


def test_top_k_ranks_with_ties_broken(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(20)], "score int, id int")
    got = [(r["rank"], r["id"]) for r in
           top_k(df, 3, [F.desc("score"), F.asc("id")]).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 7), (3, 11)]


def test_build_session_keeps_a_running_sessions_settings(spark):
    from kestrel.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        again = build_session()
        assert again.sparkContext is spark.sparkContext
        assert again.conf.get("spark.sql.shuffle.partitions") == "37"
        assert again.conf.get("spark.sql.session.timeZone") == "UTC"
        assert again.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
