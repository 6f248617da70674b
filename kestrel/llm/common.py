"""Table access and written intermediate results for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import output_path
from kestrel.sources.tables import table_path


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base`` with the schema of its files."""
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    Later steps then start from files that every executor sees: nothing
    upstream runs again, and a lost executor costs only its own tasks.
    """
    path = output_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents that no label is learned from."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % 5 == 0, F.lit(False))
