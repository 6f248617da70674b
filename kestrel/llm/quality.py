"""Quality rules over texts, run as a cascade that stops at the first failed rule.

Everything is a column expression, so the rules run inside Spark's own
execution.  What a rule costs and how many texts it rejects is measured on a
sample; the rule that rejects most per second of work comes first.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read, stored

BLANKS = r"[\x20\x09-\x0D]"
"""The characters that separate words."""

SYMBOLS = "[#*$%&|<>]"

WINDOW = 5
"""Words in a window that counts as repeated when the text holds it again."""

SAMPLE_ROWS = 1000
"""About so many rows are drawn to measure the rules."""


class Rule(NamedTuple):
    """``fails`` is true for a text to reject; a null counts as passed."""

    name: str
    fails: Column


def _count(text: Column, characters: str) -> Column:
    """Characters of ``text`` that a class of a regular expression holds."""
    return F.regexp_count(text, F.lit(characters))


def words(text: Column) -> Column:
    """Runs of characters other than space and the controls from tab to return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS + "+"), "")


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window found twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(_covered(_let(hashes, windows)))


def _covered(windows: Column) -> Column:
    """Words covered by the windows that occur more than once.

    Sorting (window, place) brings equal windows together.  Each place then
    covers the words up to the next repeated place, five at most.
    """
    def count(w: Column) -> Column:
        by_window = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        n = F.size(w)

        def places(s: Column) -> Column:
            same = F.filter(s, lambda x, j: (
                (F.get(s, j - 1)["h"] == x["h"]) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        def covered(p: Column) -> Column:
            return F.aggregate(
                p, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"),
                                        i.alias("last")),
                lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(w)) == n, F.lit(0)).otherwise(
            _let(_let(by_window, places), covered))

    return _let(windows, count)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the base rules read; an existing column of such a name is replaced.

    n_words, word_chars (their code points), n_symbols, n_dup_lines (lines with
    a word that equal an earlier line) and n_repeat_words (words in five-word
    windows found twice or more).  A null or empty text counts 0 everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    tokens = words(text)
    return docs.withColumns({
        "n_words": F.size(tokens).cast("long"),
        "word_chars": (F.char_length(text) - _count(text, BLANKS)).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _let(tokens, _repeated_words).cast("long"),
    })


BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def default_rules() -> list[Rule]:
    """Rules for prose that has passed the base rules."""
    text = F.col("text")
    tokens = words(text)
    stuttered = _let(tokens, lambda w: F.size(F.filter(w, lambda x, i: F.get(w, i - 1) == x)))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("stuttered_words", stuttered * 3 > F.col("n_words")),
        Rule("no_letters", ~text.rlike(r"\p{L}")),
        # Scripts without case equal their upper and their lower form.
        Rule("all_capitals", (F.upper(text) == text) & (F.lower(text) != text)),
        Rule("exclamations", _count(text, "!") * 5 > F.col("n_words")),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by texts rejected per second, both measured on a random sample.

    The order changes only how much work is done, never which texts pass.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(measures(stored(docs.sample(share, seed=7), "rule_texts")), "rule_sample")
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.fails)).first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that a text fails, or null; later rules are not evaluated."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule.fails, F.lit(rule.name)).otherwise(first)
    return first


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add the measures, base_failed, rejected_by and kept to every row.

    Texts of under ten words, null texts among them, and texts with over a
    fifth of their words in repeated windows fail the base rules.  The others
    are kept unless one of ``rules`` rejects them.
    """
    rules = list(rules or default_rules())
    ordered = order_rules(docs.select("text"), rules)
    return (measures(docs).withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(cascade(ordered)))
            .withColumn("kept", F.col("rejected_by").isNull()))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
