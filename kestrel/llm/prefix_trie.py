"""The trie of shared conversation prefixes, from fingerprints that compose.

A conversation may branch off another one: it opens with the first turns of a
base and goes on with turns of its own.  Such conversations are never written
out.  The fingerprint of a sequence of turns is the sum of t(i) * BASE**i modulo
a prime, and that of two joined sequences follows from those of the parts.  So
one pass over the stored turns gives the fingerprint of each prefix of every
conversation, and a branch's prefixes follow by arithmetic from its base's head
and its own suffix.

Conversations with equal fingerprints at the same depth form a node.  That their
last turns and their parents agree is checked on the digests of the turns that
they refer to.

Turns are dealt out by ranges of (conversation, position), so that a very long
conversation is spread over many tasks; what the tasks before it have summed
comes from the ends of their ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored

PRIME = (1 << 61) - 1
BASES = (1_000_000_007, 998_244_353_000_003)
"""Two fingerprints with different bases are kept, 122 bits together."""

_EMPTY = (0, 1, 1, 0, 0, 0)
_FIELDS = ("n", "power1", "power2", "sum1", "sum2", "chars")
"""Turns, BASE**n for both bases, both fingerprints and the code points of a sequence."""

_NODE = ["depth", "sum1", "sum2"]


def _joined(a: tuple, b: tuple) -> tuple:
    """The values of two sequences, one after the other, from those of each."""
    return (a[0] + b[0], a[1] * b[1] % PRIME, a[2] * b[2] % PRIME,
            (a[3] + a[1] * b[3]) % PRIME, (a[4] + a[2] * b[4]) % PRIME, a[5] + b[5])


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values up to each turn, from the first turn that this range has of its conversation."""
    conv, total = None, _EMPTY
    for b in batches:
        rows = []
        for c, digest, chars in zip(*(b[k].to_pylist() for k in ("conv_id", "digest", "turn_chars"))):
            before = total if c == conv else _EMPTY
            turn = (1, *BASES, int(digest[:15], 16), int(digest[-15:], 16), chars)
            conv, total = c, _joined(before, turn)
            rows.append((*total, before[3], before[4]))
        values = list(zip(*rows)) if rows else [()] * (len(_FIELDS) + 2)
        yield pa.RecordBatch.from_pydict(
            {k: b[k] for k in ("part", "conv_id", "digest", "turn_chars")}
            | {k: pa.array(v, pa.int64()) for k, v in zip((*_FIELDS, "before1", "before2"), values)})


def _times(a: Column, b: Column) -> Column:
    wide = "decimal(19,0)"
    return (a.cast(wide) * b.cast(wide)) % F.lit(PRIME).cast(wide)


def _plus(a: Column, b: Column) -> Column:
    return ((a + b) % F.lit(PRIME)).cast("long")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each stored turn, with the values of the conversation up to it."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    digest = F.md5(F.concat(F.char_length(text("role")).cast("string"), F.lit(" "), text("role"), text("text")).cast("binary"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    dealt = (turns.filter("conv_id IS NOT NULL")
             .select("conv_id", "turn", digest.alias("digest"), F.char_length(text("text")).cast("long").alias("turn_chars"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .select(F.spark_partition_id().alias("part"), "conv_id", "digest", "turn_chars"))
    fields = ", ".join(f"{f} long" for f in (*_FIELDS, "before1", "before2"))
    found = stored(dealt.mapInArrow(_running, f"part int, conv_id long, digest string, turn_chars long, {fields}"), "turns")

    # Only the first conversation of a range can have begun in an earlier one.
    ranges = sorted(found.groupBy("part").agg(F.min("conv_id"), F.max("conv_id")).collect())
    split = sorted({b[1] for a, b in zip(ranges, ranges[1:]) if a[2] == b[1]})
    if not split:
        return found
    spark = found.sparkSession
    pieces = (found.join(F.broadcast(spark.createDataFrame([(c,) for c in split], "conv_id long")), "conv_id")
              .groupBy("conv_id", "part").agg(F.max(F.struct(*_FIELDS)).alias("all")))
    earlier, conv = [], None
    for row in sorted(pieces.collect(), key=lambda r: (r["conv_id"], r["part"])):
        total = total if row["conv_id"] == conv else _EMPTY
        earlier.append((row["conv_id"], row["part"], total))
        conv, total = row["conv_id"], _joined(total, tuple(row["all"]))
    earlier = spark.createDataFrame(earlier, f"conv_id long, part int, e struct<{', '.join(f'{f}: long' for f in _FIELDS)}>")
    after = lambda k, c: F.coalesce(_plus(F.col(f"e.sum{k}"), _times(F.col(f"e.power{k}"), F.col(c))), F.col(c)).alias(c)
    plus = lambda c: (F.col(c) + F.coalesce(f"e.{c}", F.lit(0))).alias(c)
    return found.join(F.broadcast(earlier), ["conv_id", "part"], "left").select(
        "conv_id", "digest", "turn_chars", plus("n"), plus("chars"), after(1, "sum1"), after(2, "sum2"),
        after(1, "before1"), after(2, "before2"))


def _powers(n: pd.Series) -> pd.DataFrame:
    """BASE**n for both bases; ``n`` may be negative."""
    return pd.DataFrame({f"power{k}": [pow(base, int(x), PRIME) for x in n] for k, base in enumerate(BASES, 1)})


def _branched(prefixes: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each prefix of every conversation, the empty one included."""
    values = ["sum1", "sum2", "chars"]
    prefix = ["digest", "turn_chars", *values, "before1", "before2"]
    heads = stored(branches.filter("head > 0").select("conv_id", F.col("base_id").alias("_base"), "head")
                   .join(prefixes.withColumnRenamed("conv_id", "_base"), "_base").filter("n <= head")
                   .select("conv_id", F.col("n").alias("depth"), *prefix), "heads")
    ends = heads.groupBy("conv_id").agg(F.max(F.struct("depth", *values)).alias("h"))
    own = (prefixes.join(branches.select("conv_id", "head"), "conv_id", "left")
           .groupBy("conv_id", F.coalesce("head", F.lit(0)).alias("head"))
           .agg(F.max("n").alias("length"), F.max("chars").alias("own_chars"),
                F.max(F.when(F.col("n") == F.col("head"), F.struct(*values))).alias("s")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    goes_on = F.col("length") > F.col("head")
    convs = (own.join(ends, "conv_id", "left")
             .select("conv_id", "head", "s", "h", zero("h.depth").alias("opening"),
                     (zero("h.depth") + F.greatest("length", "head") - F.col("head")).alias("turns"),
                     (zero("h.chars") + F.when(goes_on, F.col("own_chars") - zero("s.chars")).otherwise(0)).alias("total"))
             .withColumn("shift", F.pandas_udf(_powers, "power1 long, power2 long")(F.col("opening") - F.col("head"))))
    # A head followed by the own turns after the first ones has the head's value plus the shifted difference.
    start = [_plus(zero(f"h.sum{k}"), PRIME - _times(F.col(f"shift.power{k}"), zero(f"s.sum{k}"))).alias(f"start{k}")
             for k in (1, 2)]
    convs = stored(convs.select("conv_id", "head", "opening", "turns", "total", "shift", *start,
                                (zero("h.chars") - zero("s.chars")).alias("more")), "branches")
    at = lambda k, c: _plus(F.col(f"start{k}"), _times(F.col(f"shift.power{k}"), F.col(c))).alias(c)
    suffixes = prefixes.join(convs, "conv_id").filter("n > head").select(
        "conv_id", "turns", "total", (F.col("n") - F.col("head") + F.col("opening")).alias("depth"), "digest", "turn_chars",
        at(1, "sum1"), at(2, "sum2"), (F.col("chars") + F.col("more")).alias("chars"), at(1, "before1"), at(2, "before2"))
    of_all = convs.select("conv_id", "turns", "total")
    none = F.lit(0).cast("long")
    roots = of_all.select("*", none.alias("depth"), F.lit("").alias("digest"), *[none.alias(c) for c in prefix[1:]])
    return suffixes.unionByName(heads.join(of_all, "conv_id")).unionByName(roots)


def _ids_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, as far as they lie together in a batch."""
    for b in batches:
        rows = []
        for *node, conv in zip(*(b[k].to_pylist() for k in (*_NODE, "conv_id"))):
            if rows and rows[-1][0] == node:
                rows[-1][2].append(str(conv))
            else:
                rows.append((node, conv, [str(conv)]))
        columns = [*zip(*(r[0] for r in rows))] if rows else [()] * len(_NODE)
        yield pa.RecordBatch.from_pydict({k: pa.array(c, pa.int64()) for k, c in zip(_NODE, columns)} | {
            "first": pa.array([r[1] for r in rows], pa.int64()), "ids": pa.array([",".join(r[2]) for r in rows], pa.string())})


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each node, which follow each other."""
    def out(node: tuple, digest: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: pa.array([v], pa.int64()) for k, v in zip(_NODE, node)} | {"ends_sha256": [digest]})

    last, sha = None, None
    for b in batches:
        for *node, ids in zip(*(b[k].to_pylist() for k in (*_NODE, "ids"))):
            if node != last:
                if sha:
                    yield out(last, sha.hexdigest())
                last, sha = node, hashlib.sha256(ids.encode())
            else:
                sha.update(f",{ids}".encode())
    if sha:
        yield out(last, sha.hexdigest())


def _ends(prefixes: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ascending ids of the conversations that end at a node."""
    node = ", ".join(f"{c} long" for c in _NODE)
    order, pieces = [*_NODE, "conv_id"], [*_NODE, "first"]
    ids = (prefixes.filter("depth = turns").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
           .mapInArrow(_ids_of_ends, f"{node}, first long, ids string"))
    return (ids.repartition(*_NODE).sortWithinPartitions(*pieces).mapInArrow(_digests_of_ends, f"{node}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each different prefix of the conversations: a node of their trie.

    ``turns`` holds conv_id, turn, role and text; turns are ordered by ``turn``
    (null first), those that tie by a digest of role and text.  A null role or
    text is empty; repeated rows are turns like others; turns without conv_id
    are left out.  A row (conv_id, base_id, head) of ``branches`` replaces the
    first ``head`` turns of a conversation by those of its base, as far as it
    has any.  Without a row, a conversation stays as it is.

    Returned are conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves, saved_tokens (code points that sharing
    saves in the subtree) and ends_sha256.  No turns give no rows.
    """
    rows = stored(_branched(_prefixes(turns), branches), "prefixes")
    refers = F.struct("before1", "before2", "digest")
    agree = F.when(F.min(refers) != F.max(refers), F.raise_error(F.lit("two prefixes share a fingerprint")).cast("long"))
    nodes = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("before1").alias("before1"),
        F.min("before2").alias("before2"), F.min(F.col("chars") - F.col("turn_chars")).alias("chars_before"), agree.alias("_agree"))
    nodes = stored(nodes, "nodes")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("before1").alias("sum1"), F.col("before2").alias("sum2")]
    children = nodes.filter("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "nodes")

    # The nodes whose smallest member is one conversation lie on its last stretch.  Every other member of a
    # node shares the code points from that node down to where its own stretch begins.
    stretch = nodes.groupBy("conv_id").agg(F.min("chars_before").alias("shared"),
                                           F.count(F.when(F.col("n_children") == 0, 1)).alias("leaf"))
    sums = (rows.select("conv_id", "total", *_NODE).join(stretch, "conv_id", "left")
            .withColumn("shared", F.coalesce("shared", "total")).groupBy(*_NODE)
            .agg(F.sum("shared").alias("shared"), F.min(F.struct("conv_id", "shared")).alias("first"),
                 F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("sum1").alias("before1"),
                           F.col("sum2").alias("before2"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("chars_before")
    return (nodes.join(sums, _NODE).join(_ends(rows), _NODE, "left").join(parents, ["depth", "before1", "before2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
