"""Import of the CSV exports that the other jobs' tables come from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.profile import text_and_number_stats
from kestrel.session import output_path
from kestrel.sources.tables import SCHEMAS, read_csv, read_table

EXPORTS = {"movies": True, "ratings": True, "labelled_posts": False}
"""The exports, and whether their files begin with a header row."""


def import_exports(spark: SparkSession, exports: str, out: str | None = None) -> dict[str, DataFrame]:
    """Read the exports, one folder each, with their declared schemas and write them as tables."""
    out = out or output_path(spark, "imports")
    for name, header in EXPORTS.items():
        read_csv(spark, f"{exports}/{name}", SCHEMAS[name], header).write.parquet(f"{out}/{name}.parquet")
    return {name: read_table(spark, out, name) for name in EXPORTS}


def import_report(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """Import the exports below ``exports``, and report for each column what arrived."""
    tables = import_exports(spark, exports, out)
    reports = [text_and_number_stats(df).select(F.lit(name).alias("source"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, reports)
