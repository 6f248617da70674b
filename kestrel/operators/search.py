"""Ranking named texts for a search phrase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import word_runs
from kestrel.operators.common import rounded
from kestrel.operators.ordered import global_row_number
from kestrel.session import cut_lineage


def search(names: DataFrame, parts: DataFrame, phrase: str, key: str) -> DataFrame:
    """(rank, key, score, matched) of all ``names`` whose parts hold a word of the phrase.

    ``parts`` has (key, text), any number of rows for a name.  Each part is reduced to
    its length and its count of each phrase word before anything is shuffled.
    Words that few names hold weigh more, and names holding more of them come first.
    """
    wanted = names.sparkSession.range(1).select(F.array_distinct(word_runs(F.lit(phrase)))).first()[0]
    held = [f"_held{i}" for i in range(len(wanted))]
    cut = parts.select(key, word_runs("text").alias("_words"))
    times = lambda word: F.size(F.filter("_words", lambda w: w == word)).cast("long")
    counts = cut.select(key, F.size("_words").cast("long").alias("_all"),
                        *(times(w).alias(c) for w, c in zip(wanted, held, strict=True)))
    sums = counts.groupBy(key).agg(*(F.sum(c).alias(c) for c in ["_all", *held]))
    found = cut_lineage(names.select(key).join(sums, key, "left").fillna(0))
    total, *holders = found.agg(F.count(F.lit(1)), *(F.count_if(F.col(c) > 0) for c in held)).first()
    weighted = (F.log(F.lit((total + 1) / (n + 1))) * F.col(c) for c, n in zip(held, holders, strict=True))
    score = F.try_divide(reduce(lambda a, b: a + b, weighted, F.lit(0.0)), F.col("_all"))
    matched = reduce(lambda a, b: a + b, ((F.col(c) > 0).cast("int") for c in held), F.lit(0))
    hits = found.select(key, score.alias("score"), matched.alias("matched")).filter("matched > 0")
    return global_row_number(hits, [F.desc("matched"), rounded("score").desc(), F.asc(key)]).select(
        F.col("rank").cast("int").alias("rank"), key, "score", "matched")
