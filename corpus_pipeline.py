"""From raw documents to packed training sequences, one written table after another.

Every stage takes the session, the documents that the stage before it kept and
the folder of the input tables.  All stages but the last return the columns of
their input, so that any of them can be left out or run alone.  Documents are
dropped by id: those without one can only be rejected by a quality rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, language, near_duplicates, packing, quality
from kestrel.llm.common import held_out, read, stored
from kestrel.llm.encoding import tokenizer_file
from kestrel.operators.common import broadcast_if_small


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(stored(doc_ids.distinct(), "dropped")), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    # The measures have names that a column of the documents may have too.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    return quality.judge(whole).filter("kept").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in none of the labelled languages; without labels all stay."""
    model = language.learn(docs.filter(~held_out()))
    if not model.languages:
        return docs
    unknown = language.identify(docs, model).filter("NOT recognised")
    return _without(docs, unknown.select("doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of equal rows."""
    found = near_duplicates.near_duplicates(docs)
    kept = _without(docs, found.filter("doc_id != component_id").select("doc_id"))
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return kept
    again = broadcast_if_small(repeated)
    return kept.join(again, "doc_id", "left_anti").unionByName(
        kept.join(again, "doc_id", "left_semi").dropDuplicates()).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    return _without(docs, decontamination.find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in sequences of 2048."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
