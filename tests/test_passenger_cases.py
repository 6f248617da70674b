"""Edge cases of the passenger profiling and feature steps."""

from __future__ import annotations

import math


from kestrel.functions.columns import confidence_band, extract_title
from kestrel.operators import features as FE
from kestrel.operators import models as MD
from kestrel.operators import profile as PR


def test_age_bins_are_right_closed(spark):
    df = spark.createDataFrame([("m", a, 1) for a in (0.0, 10.0, 10.5, 120.0, 121.0)]
                               + [("m", None, 1)], "sex string, age double, survived int")
    got = {r.bin: r.passengers for r in
           PR.binned_rates(df, "sex", "age", (0, 10, 20, 30, 40, 50, 60, 120)).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 1}


def test_empty_bin_rate_is_null(spark):
    df = spark.createDataFrame([("f", 5.0, 1)], "sex string, age double, survived int")
    rows = PR.binned_rates(df, "sex", "age", (0, 10, 20)).orderBy("bin").collect()
    assert rows[0].rate == 1.0 and rows[1].rate is None and rows[1].passengers == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 5, 6, 99, 100, 101)], "v double")
    got = [r.n for r in PR.histogram(df, "v", (1, 6, 11, 21, 100), "n").orderBy("bin").collect()]
    assert got == [2, 1, 0, 2]


def test_group_median_then_overall(spark):
    rows = [(1, "g1", 1.0), (2, "g1", 2.0), (3, "g1", None), (4, "g2", 9.0), (5, "g3", None)]
    df = spark.createDataFrame(rows, "passenger_id long, g string, age double")
    got = {r.passenger_id: (r.age_filled, r.filled_by) for r in
           FE.fill_group_median(df, "age", ["g"]).collect()}
    assert got[3] == (1.5, "group")
    assert got[5] == (1.75, "all")
    assert got[1] == (1.0, "given")


def test_null_group_keys_form_a_group(spark):
    rows = [(1, None, 4.0), (2, None, None), (3, "x", 8.0)]
    df = spark.createDataFrame(rows, "passenger_id long, g string, age double")
    got = {r.passenger_id: r.age_filled for r in FE.fill_group_median(df, "age", ["g"]).collect()}
    assert got[2] == 4.0


def test_ticket_rate(spark):
    rows = [(1, "A", 1), (2, "A", 1), (3, "A", 0), (4, "B", 1), (5, "C", None), (6, "A", None)]
    df = spark.createDataFrame(rows, "passenger_id long, ticket string, survived int")
    got = {r.passenger_id: r.ticket_rate for r in FE.target_rate_encode(df).collect()}
    assert math.isclose(got[1], 2 / 3) and math.isclose(got[6], 2 / 3)
    assert got[4] == 0.5 and got[5] == 0.5


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (2, 3.0, 5.0)], "passenger_id long, x0 double, x1 double")
    limits = FE.minmax_limits(df, ["x0", "x1"])
    got = FE.apply_minmax(df, ["x0", "x1"], limits).orderBy("passenger_id").collect()
    assert [(r.x0, r.x1) for r in got] == [(0.0, 0.0), (0.0, 1.0)]


def test_chi2_example():
    per = {1: (2, [4.0]), 0: (2, [0.0])}
    import numpy as np
    chi = MD.chi2_scores({c: (n, np.array(s)) for c, (n, s) in per.items()}, 1)
    assert math.isclose(chi[0], 4.0)
    assert MD.chi2_p_value(3.841459) <= 0.05 < MD.chi2_p_value(3.84145)


def test_confidence_bands(spark):
    df = spark.createDataFrame([(0.05,), (0.5,), (0.95,)], "p double")
    got = [r.b for r in df.select(confidence_band("p", 0.05, 0.95).alias("b")).collect()]
    assert got == ["negative", "neutral", "positive"]


def test_titles(spark):
    df = spark.createDataFrame([("Doe, Dr. Sam",), ("Sam Doe",), ("Roe, Mrs. Ann (Lee)",)], "name string")
    got = [r.t for r in df.select(extract_title("name").alias("t")).collect()]
    assert got == ["Dr", "Other", "Mrs"]


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, 2.0, "a"), (2, 2.0, "a"), (3, None, None)],
                               "id long, x double, s string")
    got = {r.column: r for r in PR.profile_table(df).collect()}
    assert got["x"].missing == 2 and got["x"].distinct == 1
    assert got["s"].top == "a" and got["s"].top_rows == 3
    assert got["id"].duplicate_rows == 1
    assert got["id"].median == 2.0 and got["id"].type == "long"
