"""Nearest neighbours by inner product: multi-index hashing over learned binary codes.

A rotation learned on a bounded sample turns each vector into a code of signs.
The codes are cut into substrings and every substring has its own index.  Two
codes within a Hamming radius must agree closely in at least one substring, so
probing the near entries of each index finds every code within the radius; the
vectors of those codes are then compared exactly.

Queries and index are dealt out in blocks.  Equal vectors share one entry, so
a vector that many rows repeat costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read, stored

SAMPLE = 4096
"""Vectors that the rotation is learned from."""

TRIAL_QUERIES = 256
"""Vectors whose exact neighbours among all rows set the radius."""

RECALL = 0.97
"""Share of those neighbours that the radius must hold."""

BLOCK = 8192
"""Vectors of the index, and queries, that meet in one task."""

SUBSTRING = 16
"""Bits of a substring."""

_AT_ONCE = 64
"""Queries whose candidates a task holds at the same time."""


@dataclass(frozen=True)
class Index:
    """What codes are made with, and how far apart the codes of neighbours are."""
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each vector."""
        signs = (vectors - self.centre) @ self.rotation > 0
        pad = -signs.shape[1] % SUBSTRING
        return np.packbits(np.pad(signs, ((0, 0), (0, pad))), axis=1).view(np.uint16)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), dtype=np.float64)


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """(vector, ids): each usable vector once, with the ``k`` + 1 smallest ids that have it.

    Vectors that are null, zero, or hold null or non-finite components are left
    out, and so are those whose length is not the most frequent one.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
              .filter("vec_id IS NOT NULL AND vector IS NOT NULL").filter(~F.exists("vector", bad))
              .filter(F.exists("vector", lambda x: x != 0)))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("vector") == (length["n"] if length else 0))
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (usable.withColumn("_place", first).filter(F.col("_place") <= k + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
            .withColumn("entry", F.col("ids")[0]))


def _top(scores: np.ndarray, first: np.ndarray, owner: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best candidates of each owner: high scores first, then small ids."""
    order = np.lexsort((first, -scores, owner))
    starts = np.flatnonzero(np.r_[True, np.diff(owner[order]) != 0])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


def learn(vectors: DataFrame, k: int) -> Index | None:
    """Learn the rotation on a sample, and the radius from the exact neighbours of trial queries."""
    by_chance = F.xxhash64("entry", F.lit(1))
    sample = vectors.orderBy(by_chance, "entry").limit(SAMPLE).select("vector").toPandas()
    if not len(sample):
        return None
    data = _matrix(sample["vector"])
    centre = data.mean(0)
    spread = np.linalg.eigh(np.cov((data - centre).T, ddof=0).reshape(len(centre), -1))[1]
    rotation = spread @ np.linalg.qr(np.random.default_rng(0).normal(size=spread.shape))[0]
    for _ in range(30):  # turn the axes towards the corners that the signs stand for
        u, _, v = np.linalg.svd(np.sign((data - centre) @ rotation).T @ (data - centre))
        rotation = (u @ v).T
    index = Index(centre, rotation, 0)
    queries = data[:TRIAL_QUERIES]
    own = index.codes(queries)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, apart = np.zeros((len(queries), 0)), np.zeros((len(queries), 0), dtype=np.int64)
        for b in batches:
            near = _matrix(b["vector"])
            bits = np.bitwise_count(own[:, None] ^ index.codes(near)).sum(2, dtype=np.int64)
            scores, apart = np.hstack([scores, queries @ near.T]), np.hstack([apart, bits])
            top = np.argsort(-scores, axis=1)[:, :k + 1]
            scores, apart = np.take_along_axis(scores, top, 1), np.take_along_axis(apart, top, 1)
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(queries)), scores.shape[1]),
                                          "apart": apart.ravel(), "score": scores.ravel()})

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    nearest = (vectors.select("vector").mapInArrow(best, "query long, apart long, score double")
               .withColumn("place", place).filter(F.col("place") <= k + 1))
    radius = nearest.agg(F.percentile("apart", F.lit(RECALL))).first()[0]
    return Index(centre, rotation, int(np.ceil(radius)))


def _within(own: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, entry): all pairs of codes at most ``radius`` bits apart, found through the substrings."""
    parts = codes.shape[1]
    met = np.zeros((len(own), len(codes)), dtype=bool)
    for part in range(parts):
        # Of ``parts`` substrings, one of the first ones differs in this many bits at most, or a later one in fewer.
        most = radius // parts - (part > radius % parts)
        if most < 0:
            continue
        entries = np.argsort(codes[:, part], kind="stable")
        values, starts, sizes = np.unique(codes[entries, part], return_index=True, return_counts=True)
        query, value = np.nonzero(np.bitwise_count(own[:, part, None] ^ values) <= most)
        n = sizes[value]
        offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        met[np.repeat(query, n), entries[np.repeat(starts[value], n) + offsets]] = True
    query, entry = np.nonzero(met)
    near = np.bitwise_count(own[query] ^ codes[entry]).sum(1, dtype=np.int64) <= radius
    return query[near], entry[near]


def _search(queries: DataFrame, vectors: DataFrame, index: Index, radius: int, k: int) -> DataFrame:
    """(query, entry, score, ids): the best entries within the radius that each block has for a query."""
    n_blocks = lambda df: -(-df.count() // BLOCK)
    shards, blocks = n_blocks(vectors), n_blocks(queries)
    place = lambda n: F.pmod(F.xxhash64("entry"), F.lit(max(1, n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) if n else F.explode(F.array().cast("array<int>"))
    left = queries.select("entry", "vector", every(shards).alias("shard"), place(blocks).alias("block"))
    right = vectors.select("entry", "vector", "ids", place(shards).alias("shard"), every(blocks).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = {"query": [], "score": [], "entry": []}
        if asked.num_rows and held.num_rows:
            q, v = (_matrix(t["vector"].combine_chunks()) for t in (asked, held))
            asked_ids, held_ids = (t["entry"].to_numpy() for t in (asked, held))
            own, codes = index.codes(q), index.codes(v)
            for at in range(0, len(q), _AT_ONCE):
                query, entry = _within(own[at:at + _AT_ONCE], codes, radius)
                scores = np.einsum("ij,ij->i", q[at + query], v[entry])
                best = _top(scores, held_ids[entry], query, k + 1) if len(query) else []
                found["query"].append(asked_ids[at + query[best]])
                found["score"].append(scores[best])
                found["entry"].append(entry[best])
        joined = {c: np.concatenate(parts) if parts else np.zeros(0, int) for c, parts in found.items()}
        return pa.table({"query": pa.array(joined["query"], pa.int64()), "score": pa.array(joined["score"], pa.float64()),
                         "ids": held["ids"].combine_chunks().take(pa.array(joined["entry"].astype(np.int64)))})

    return (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInArrow(search, "query long, score double, ids array<long>"))


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """(query, nearest): the ``k`` + 1 best (score, id) of each query, the best first."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    each = found.select("query", "score", F.explode("ids").alias("vec_id"))
    return (each.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("query")
            .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("nearest")))


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``rows`` found for each row of ``queries``.

    Both tables hold ``vec_id`` and ``embedding``; queries are taken from the
    rows.  A row is never its own neighbour.  Ties go to the smaller id, and
    repeated rows count once.  Vectors that cannot be compared take no part
    (see ``distinct_vectors``).  A query with too few codes within the radius
    is compared with all rows, so that it never gets fewer than ``k`` while
    there are as many.
    """
    vectors = stored(distinct_vectors(rows, k), "vectors")
    index = learn(vectors, k)
    asked = queries.select(F.col("vec_id").alias("query_id"),
                           F.col("embedding").cast("array<double>").alias("vector")).distinct()
    asked = stored(asked.join(vectors.select("entry", "vector"), "vector"), "vector_queries")
    if index is None:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("entry").alias("vec_id"), F.lit(0.0).alias("score"))
    distinct = asked.select("entry", "vector").dropDuplicates(["entry"])
    near = stored(_nearest(_search(distinct, vectors, index, index.radius, k), k), "nearest")
    enough = near.filter(F.size("nearest") > k).select(F.col("query").alias("entry"))
    rest = stored(distinct.join(enough, "entry", "left_anti"), "vector_queries")
    everything = index.codes(index.centre[None]).size * SUBSTRING
    near = (near.filter(F.size("nearest") > k)
            .unionByName(_nearest(_search(rest, vectors, index, everything, k), k)))
    others = F.slice(F.filter("nearest", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select("query_id", F.col("entry").alias("query")).join(near, "query")
            .select("query_id", F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    rows = read(spark, base, "embeddings")
    return nearest_vectors(rows, rows.filter("vec_id % 20 = 0"))
