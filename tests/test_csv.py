"""CSV files give back the rows that were written."""

from __future__ import annotations

import pytest

from kestrel.sources.tables import read_csv, write_csv

TEXTS = [None, "", "NULL", "\\N", '"', '""', 'a"b', "a,b", "a\\", "\\", '\\"x,', "line\nbreak", "cr\rx", "crlf\r\ny", "\n",
         " lead", "trail ", " ", "\t", "#c", "é😀", "'", 'a"\nb,c', ","]


@pytest.mark.parametrize("header", [True, False])
def test_hard_texts_survive(spark, tmp_path, header):
    rows = [(i, a, b, i / 2 if i % 5 else None) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    schema = "i long, a string, b string, c double"
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/t", header=header)
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/t", schema, header).collect())) == rows


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, "x\ny", 0.5), (2, "", None)], "n int, text string, v double"), f"{tmp_path}/t")
    found = read_csv(spark, f"{tmp_path}/t")
    assert found.dtypes == [("n", "int"), ("text", "string"), ("v", "double")]
    assert sorted(map(tuple, found.collect())) == [(1, "x\ny", 0.5), (2, "", None)]


def test_no_rows(spark, tmp_path):
    write_csv(spark.createDataFrame([], "a long, b string"), f"{tmp_path}/t")
    assert read_csv(spark, f"{tmp_path}/t", "a long, b string").count() == 0
