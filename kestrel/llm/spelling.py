"""Spelling variants: words one edit apart, found by walking a trie with joins.

The words form a trie kept as an edge table, and the search is a frontier of
(word, position, node) states that is joined with the edges level by level.  A
state that has used its one edit and stands on the end of a word has found a
neighbour.

Two choices keep the frontier small.  Edits in the second half of a word are
looked up in a trie of the words, those in the first half in a trie of the
reversed words, so that a state only branches deep in a trie, where nodes have
few children.  And nodes are kept apart by word length, so that the letters
left to read are known; an edge reads the largest power of two of them, and a
word of n letters needs log n levels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored

MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
"""A word's form is at least this many times as frequent as the word."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame, shortest: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): every run of at least ``shortest`` Latin letters of the whole texts.

    Only A to Z are lower-cased.  A null text has no words; repeated rows count
    again; other columns are ignored.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    return found.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def _join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join by shuffling both sides.

    Spark judges a stored table by its compressed files and overlooks the rows
    that an explode adds.  It would send sides of many times the allowed size
    through the driver to every executor.
    """
    return left.join(right.hint("merge"), on, how)


def _node(depth: Column) -> Column:
    """Node of the trie that the first ``depth`` letters of a word lead to."""
    return F.xxhash64("side", "length", F.substring("letters", F.lit(1), depth))


def _sides(vocabulary: DataFrame) -> DataFrame:
    """Every word as written and reversed, with the first position that an edit may have there."""
    length = F.char_length("word")
    ways = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("letters"), F.floor(length / 2).alias("start")),
                   F.struct(F.lit(1).alias("side"), F.reverse("word").alias("letters"), F.ceil(length / 2).alias("start")))
    return (vocabulary.select("word", "n", length.alias("length"), F.explode(ways).alias("way"))
            .select("word", "n", "length", "way.*").withColumn("start", F.col("start").cast("int")))


def _edges(sides: DataFrame) -> DataFrame:
    """(node, span, read, child): reading ``read``, ``span`` letters long, leads from a node to its child.

    Each node has edges over one letter, for edits, and over the largest power
    of two of the letters left, for the walk.  Only the second halves of the
    words are needed.
    """
    depth, left = F.col("depth"), F.col("length") - F.col("depth")
    depths = F.sequence(F.floor(F.col("length") / 2).cast("int"), F.col("length") - 1)
    spans = F.array_distinct(F.array(F.lit(1), _span(left)))
    return (sides.select("side", "length", "letters", F.explode(depths).alias("depth"))
            .select("*", F.explode(spans).alias("span"))
            .select(_node(depth).alias("node"), "span", F.substring("letters", depth + 1, F.col("span")).alias("read"),
                    _node(depth + F.col("span")).alias("child")).distinct())


def _span(left: Column) -> Column:
    """The largest power of two up to ``left``."""
    return F.pow(F.lit(2), F.length(F.bin(left)) - 1).cast("int")


def _edited(sides: DataFrame, edges: DataFrame) -> DataFrame:
    """States just after their edit: one letter replaced by that of another child, or left out."""
    at = (sides.select("*", F.explode(F.sequence("start", F.col("length") - 1)).alias("position"))
          .withColumn("letter", F.substring("letters", F.col("position") + 1, F.lit(1))))
    state = ["word", "n", "letters", (F.col("position") + 1).alias("position")]
    # A node has at most as many children as there are letters.
    branches = (edges.filter("span = 1").groupBy("node").agg(F.collect_set(F.struct("read", "child")).alias("ways"))
                .filter(F.size("ways") > 1))
    replaced = (_join(at.withColumn("node", _node(F.col("position"))), branches, "node")
                .select("*", F.explode("ways").alias("way")).filter("way.read != letter")
                .select(*state, F.lit(False).alias("shorter"), F.col("way.child").alias("node")))
    # Leaving out any letter of a run of equal ones gives the same word: only the first of the run is tried.
    first = (F.substring("letters", F.col("position"), F.lit(1)) != F.col("letter")) | (F.col("position") == 0) | (
        (F.col("side") == 0) & (F.col("position") == F.col("start")))
    left_out = (at.filter(first).withColumn("length", F.col("length") - 1)
                .select(*state, F.lit(True).alias("shorter"), _node(F.col("position")).alias("node")))
    return replaced.unionByName(left_out)


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words that one edit turns into each other, both ways round.

    ``vocabulary`` holds each word once, with its count ``n``.
    """
    sides = _sides(vocabulary)
    edges = stored(_edges(sides), "trie_edges")
    frontier = stored(_edited(sides, edges), "trie_frontier")
    left = F.char_length("letters") - F.col("position")
    furthest = frontier.agg(F.max(left)).first()[0] or 0
    for level in reversed(range(furthest.bit_length())):
        span = 1 << level
        reads = left.bitwiseAND(F.lit(span)) != 0
        edge = edges.filter(F.col("span") == span).select("node", "read", "child")
        reading = frontier.filter(reads).withColumn("read", F.substring("letters", F.col("position") + 1, F.lit(span)))
        moved = (_join(reading, edge, ["node", "read"])
                 .select("word", "n", "letters", (F.col("position") + span).alias("position"), "shorter",
                         F.col("child").alias("node")))
        frontier = stored(frontier.filter(~reads).unionByName(moved), "trie_frontier")
    ends = sides.select(_node(F.col("length")).alias("node"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Nodes are 64-bit digests, so the found pairs are compared letter by letter.
    found = (_join(frontier, ends, "node").filter(F.levenshtein("word", "near", 1) == 1)
             .select("word", "n", "near", "near_n", "shorter"))
    back = found.filter("shorter").select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.drop("shorter").unionByName(back)


def _roots(forms: DataFrame, links: int) -> DataFrame:
    """(word, root): the last word that following ``form`` leads to, within ``links`` steps."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    for _ in range(links.bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(_join(roots, onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "spelling_roots")
    return roots


def group_variants(found: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word among the rows of ``found``.

    ``found`` has one row for each occurrence of a ``word``.  Words of fewer
    than six code points or five occurrences are left out, null ones too.  The
    form is the most frequent neighbour (ties: the first in code-point order)
    if it is five times as frequent as the word, else null; the root is where
    following the forms ends.  No words give an empty table.
    """
    counted = found.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.filter((F.char_length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)), "vocabulary")
    near = (neighbours(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    forms = stored(_join(vocabulary, near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling_forms")
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = _roots(forms.filter("form IS NOT NULL"), int(math.log(most, RATIO)) + 1)
    return (_join(forms, roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
