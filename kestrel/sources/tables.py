"""Declared schemas and readers for the raw input tables.

Each table is one Parquet data set named ``<name>.parquet`` below a base
folder.  Reading with a declared schema keeps the plan independent of schema
inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

# The labelled export has no header: six string columns in file order.
LABELLED_POSTS = T.StructType([
    T.StructField("polarity", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("query_tag", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
])

POST_STREAM = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PASSENGERS = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
])

REPOSITORIES = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("clone_url", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
])

REPO_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

AUDIO_CLIPS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "labelled_posts": LABELLED_POSTS,
    "post_stream": POST_STREAM,
    "passengers": PASSENGERS,
    "repositories": REPOSITORIES,
    "repo_files": REPO_FILES,
    "audio_clips": AUDIO_CLIPS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


# Timestamps in CSV keep their microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _csv_form(header: bool, line_end: str) -> dict[str, str]:
    """Quotes are doubled, NULL is nothing at all, and empty text is a pair of quotes."""
    return {"header": str(header).lower(), "escape": '"', "lineSep": line_end, "nullValue": "",
            "timestampFormat": CSV_TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> None:
    """Write a table of two or more columns as CSV; ``read_csv`` gives the same rows back.

    Commas, quotes, backslashes, line breaks and outer spaces survive, and NULL
    and empty text stay apart.  (NULL alone in a row would be a blank line,
    which readers of CSV skip.)
    """
    df.write.mode(mode).options(**_csv_form(header, "\n"), emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True,
             encoding: str = "UTF-8", line_end: str = "\n") -> DataFrame:
    """Read CSV files with a declared schema; without one, types are inferred in an extra pass.

    Texts may hold line breaks, so each file is read by one task: large exports
    should come as many files, as ``write_csv`` makes them.
    """
    empty = uuid.uuid4().hex  # stands for quoted empty text while the files are parsed
    reader = spark.read.options(**_csv_form(header, line_end), multiLine="true", emptyValue=empty, encoding=encoding)
    found = (reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")).csv(path)
    return found.select(*[F.when(F.col(f"`{f.name}`") == empty, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                          if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in found.schema.fields])
