"""The report on imported columns."""

from __future__ import annotations

from kestrel.operators.profile import text_and_number_stats


def test_values_are_summed_before_columns_are_joined(spark, capsys):
    df = spark.createDataFrame([(1, "a"), (1, ""), (None, None), (4, "bcd")], "n int, text string")
    report = text_and_number_stats(df)
    assert sorted(map(tuple, report.collect())) == [("n", 4, 1, 0, 2, None, 6.0), ("text", 4, 1, 1, 3, 4, None)]
    capsys.readouterr()
    report.explain(True)
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1]
    assert plan.index("Join") < plan.index("Aggregate [")


def test_columns_without_rows_are_reported(spark):
    report = text_and_number_stats(spark.createDataFrame([], "n int, text string"))
    assert sorted(map(tuple, report.collect())) == [("n", 0, 0, 0, 0, None, 0.0), ("text", 0, 0, 0, 0, 0, None)]
