"""Order statistics split into ranges give the same answers as a
brute-force computation, whether or not the table is cut into ranges."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from kestrel.operators import ordered as O


def _rows(n=3000, seed=3):
    rng = random.Random(seed)
    return [(rng.choice(["a", "b", "c"]),
             rng.choice([None, float(rng.randint(0, 40)) / 2, rng.random()]),
             rng.randint(0, 1)) for _ in range(n)]


def _interp(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_exact_quantiles_with_a_null_group(spark):
    rows = [(None if g == "c" else g, v, y) for g, v, y in _rows()]
    df = spark.createDataFrame(rows, "g string, v double, y int")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(5)]
           for r in O.exact_quantiles(df, "v", probs, ["g"], ranges=8).collect()}
    for g in ("a", "b", None):
        vals = [v for gg, v, _ in rows if gg == g and v is not None]
        want = [_interp(vals, p) for p in probs]
        assert np.allclose(got[g], want)


def test_running_totals_with_ranges(spark):
    rows = [(float(i % 97), 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "k double, c long").groupBy("k").agg(F.sum("c").alias("c"))
    plan = O.plan_ranges(df.withColumn("_ok", -F.col("k")), "_ok", [], 8)
    assert plan.cuts
    got = {r.k: r.c_before for r in O.running_totals(df, "k", ["c"], descending=True,
                                                      plan=plan).collect()}
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    for k in counts:
        assert got[k] == sum(c for kk, c in counts.items() if kk > k)


def test_global_row_number_over_partitions(spark):
    rows = [(i % 3, f"p{i:05d}") for i in range(500)]
    df = spark.createDataFrame(rows, "key int, path string")
    order = [F.desc("key"), F.asc("path")]
    got = O.global_row_number(df, order, "r", partitions=5).collect()
    ranked = sorted(got, key=lambda r: r.r)
    assert [r.r for r in ranked] == list(range(1, 501))
    assert [(r.key, r.path) for r in ranked] == sorted(rows, key=lambda x: (-x[0], x[1]))
