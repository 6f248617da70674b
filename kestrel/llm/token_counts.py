"""Token counts through a stored cache of content digests.

Texts are keyed by the digest of their normal form, and tokenizers by the
digest of their file.  A count that the cache already holds is joined in; each
distinct text that it lacks is encoded once and its count is appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read
from kestrel.llm.encoding import ID_TYPE, encoder, tokenizer_file
from kestrel.session import work_root

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"

CONTEXT_TOKENS = 2048


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file, so that a changed file never meets old counts."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def content_digest(text: Column) -> Column:
    """Digest of a text in normal form: runs of blanks and newlines count as
    one space, since the encoders used here drop white space (null: empty)."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \n]+", " ")), 256)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, one row per tokenizer and content; no rows before the first append."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.groupBy("tokenizer", "content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache_path: str, tokenizer: str, id_column: str = "doc_id",
                 limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every text, with ``over_limit`` for more than ``limit`` tokens.

    A null text counts as empty: no bytes, no tokens.  Repeated rows and
    repeated or null ids give one output row each.  Other columns are ignored.
    The cache at ``cache_path`` may be shared by runs and by tokenizers; two
    runs that append the same text at once leave equal rows, which count once.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    texts = docs.select(F.col(id_column), F.col("text"), content_digest(F.col("text")).alias("content"))
    known = read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
    missing = (texts.join(known, "content", "left_anti")
               .groupBy("content").agg(F.first("text").alias("text")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(tokenizer)
        for b in batches:
            yield pd.DataFrame({
                "tokenizer": version, "content": b["content"],
                "n_tokens": [len(tokens.encode(t)) // ID_TYPE.itemsize for t in b["text"]]})

    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    counts = read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
    return (texts.select(id_column, "content",
                         F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
            .join(counts, "content")
            .select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, base: str, cache_path: str | None = None,
                          tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; by default, all runs that share a work folder share a cache."""
    return count_tokens(read(spark, base, "documents"),
                        cache_path or f"{work_root(spark)}/kestrel/llm/token_count_cache",
                        tokenizer or tokenizer_file())
