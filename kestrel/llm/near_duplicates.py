"""Groups of near copies: a Jaccard join over word shingles, exact at its threshold.

Shingles are ordered from rare to frequent.  Two sets that are similar enough must
share a known number of their first shingles, so only sets that meet this way
are compared, and passages that many documents hold lead nowhere by themselves.  Sets that meet form a bucket, and each bucket is joined with
itself by signature trees: a node holds the OR of its sets' token bitmaps and
their smallest and largest size, and a pair of nodes whose greatest possible
overlap is too small is left out with all that lies below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read, stored
from kestrel.operators.common import broadcast_if_small

SHINGLE = 5
BLOCK = 512
"""Sets of a bucket that one task loads from each side."""

LEAF = 16
"""Sets below a lowest node; higher nodes join ``FANOUT`` nodes."""

FANOUT = 8

COUNTED = 10_000
"""Documents, about, whose shingles are counted to find the frequent ones."""

MOST_FREQUENT = 200_000
"""Shingles whose counts are sent to all tasks; the others are ordered by their hash.

Any order gives the same groups.  This one only keeps chance meetings rare.
"""

_BLANKS = str.maketrans("\t\n\x0b\x0c\r", "     ")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return out


@lru_cache(maxsize=1)
def _hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    words = _split(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    own = np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    found = np.full(len(own) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        found = (found ^ own[k:k + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return np.unique(found)


def _split(text: str | None) -> list[str]:
    if not text:
        return []
    text = text.lower() if text.isascii() else text.translate(_LOWER)
    return [w for w in text.translate(_BLANKS).split(" ") if w]


def _least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares with any similar set."""
    return -(-4 * n // 5)


def _meetings(n: int) -> int:
    """First shingles that two similar sets of at least ``n`` are made to share."""
    return max(1, n // 20)


def _frequent(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles, in ascending order of hash, and the place of each by frequency."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text in b["text"].to_pylist():
                yield pa.RecordBatch.from_pydict({"shingle": shingles(text).view(np.int64)})

    part = max(1, docs.count() // COUNTED)
    found = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0).select("text").mapInArrow(count, "shingle long")
             .groupBy("shingle").count().filter("count > 2").orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT))
    rare_first = found.toPandas()["shingle"].to_numpy(dtype=np.int64).view(np.uint64)[::-1]
    order = np.argsort(rare_first)
    return np.stack([rare_first[order], order.astype(np.uint64)])


def _rare_first(s: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(s) or not frequent.shape[1]:
        return s
    at = np.minimum(np.searchsorted(frequent[0], s), frequent.shape[1] - 1)
    known = frequent[0][at] == s
    return np.concatenate([s[~known], s[known][np.argsort(frequent[1][at[known]])]])


def _summaries(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingles(t) for t in b["text"].to_pylist()]
            first = [_rare_first(s, frequent)[:len(s) - _least_overlap(len(s)) + _meetings(len(s))].view(np.int64)
                     for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"],
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "first": pa.array(first, pa.list_(pa.int64()))})

    return summaries


def _set_id(s: np.ndarray) -> int | None:
    """64-bit digest of a set: equal sets share it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, set_id, doc_id): different sets that may be similar meet in a bucket.

    The bucket of a shingle is the smallest set that has it among its first
    ones, so the shingles of a group of copies lead to few buckets.  A set stays
    only if enough of its first shingles occur in other sets.  It then leaves
    the buckets that few of its shingles lead to, as long as these are together
    less than half of what it must share with any similar set: two such sets
    cannot both leave every bucket in which they meet.
    """
    met = sets.select("set_id", "doc_id", "n_shingles", F.explode("first").alias("shingle"))
    shared = (met.groupBy("shingle").agg(F.min("set_id").alias("bucket"), F.max("set_id").alias("other"))
              .filter("bucket < other").drop("other"))
    # Copies of one set count once.
    led = (met.join(shared, "shingle").groupBy("set_id", "n_shingles", "bucket", "shingle").agg(F.min("doc_id").alias("doc_id"))
           .groupBy("set_id", "n_shingles", "bucket").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    fewest = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n_shingles") * 0.8) / 20))
    all_of_set = Window.partitionBy("set_id")
    return stored(led.select(
        "bucket", "set_id", F.min("doc_id").over(all_of_set).alias("doc_id"), fewest.alias("fewest"),
        F.sum("n").over(all_of_set).alias("all"), F.sum("n").over(all_of_set.orderBy("n", "bucket")).alias("so_far"))
        .filter("all >= fewest AND 2 * so_far >= fewest").select("bucket", "set_id", "doc_id"), "meetings")


class _Groups:
    """Which sets are known to belong together."""

    def __init__(self, n: int) -> None:
        self.of = np.arange(n)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.of[a], self.of[b]))
        if low != high:
            self.of[self.of == high] = low


def _tree(bits: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of (OR of bitmaps, smallest size, largest size), the lowest nodes first."""
    levels, low, high, step = [], sizes, sizes, LEAF
    while not levels or len(bits) > 1:
        at = np.arange(0, len(bits), step)
        bits, low, high = (
            np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))
        levels.append((bits, low, high))
        step = FANOUT
    return levels


def _may_link(a: tuple, i: int, b: tuple, j: int) -> bool:
    """Whether sets below two nodes can overlap enough: 0.8 of the union is 4/9 of both sizes."""
    if 5 * a[2][i] < 4 * b[1][j] or 5 * b[2][j] < 4 * a[1][i]:
        return False
    most = min(int(np.bitwise_count(a[0][i] & b[0][j]).sum()), int(a[2][i]), int(b[2][j]))
    return 9 * most >= 4 * int(a[1][i] + b[1][j])


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the place of the first set that links lead to, by a dual traversal."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    tokens, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Tokens of one set only cannot overlap, so the bitmaps leave them out.
    place = np.cumsum(counts > 1) - 1
    width = -(-(int(place[-1]) + 1) // 64) * 64 or 64
    rows = np.zeros((len(sets), width // 8), dtype=np.uint8)
    ends = np.cumsum(sizes)
    for row, s in enumerate(order):
        own = inverse[ends[s] - sizes[s]:ends[s]]
        flags = np.zeros(width, dtype=bool)
        flags[place[own[counts[own] > 1]]] = True
        rows[row] = np.packbits(flags)
    bits, sizes = rows.view(np.uint64), sizes[order]
    levels, groups = _tree(bits, sizes), _Groups(len(sets))
    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        level, i, j = pairs.pop()
        if not _may_link(levels[level], i, levels[level], j):
            continue
        if level:
            n = len(levels[level - 1][0])
            pairs += [(level - 1, x, y) for x in range(i * FANOUT, min(n, (i + 1) * FANOUT))
                      for y in range(max(x, j * FANOUT), min(n, (j + 1) * FANOUT))]
            continue
        a, b = slice(i * LEAF, (i + 1) * LEAF), slice(j * LEAF, (j + 1) * LEAF)
        if (groups.of[a] == groups.of[i * LEAF]).all() and (groups.of[b] == groups.of[i * LEAF]).all():
            continue
        both = np.bitwise_count(bits[a, None] & bits[None, b]).sum(2, dtype=np.int64)
        union = sizes[a, None] + sizes[None, b] - both
        for x, y in np.argwhere(100 * both >= 80 * union):
            groups.join(i * LEAF + x, j * LEAF + y)
    first = np.empty(len(sets), dtype=np.int64)
    first[order] = order[groups.of]
    return first


def _bucket_links(group: pd.DataFrame) -> pd.DataFrame:
    group = group.drop_duplicates("set_id")
    first = link_sets([np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]])
    ids = group["set_id"].to_numpy()
    linked = first != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})


def _links(docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """(a, b): links that join the similar sets of every bucket."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingles(t) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    wanted = stored(buckets.select("doc_id").distinct(), "compared")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id", "left_semi")
    sets = texts.mapInArrow(load, "set_id long, shingles binary")
    sizes = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                          F.count("*").alias("n")).filter("n > 1").drop("n")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (buckets.select("bucket", "set_id").join(sizes, "bucket")
              .select("bucket", "set_id", own.alias("x"), other.alias("y"))
              .select("bucket", "set_id", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))
    return (placed.join(sets, "set_id").groupBy("bucket", "x", "y")
            .applyInPandas(_bucket_links, "a long, b long"))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger ones, or the smaller ones."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else down
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = seen.join(least, "a")
    tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else (
        tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select("a", F.col("m").alias("b"))))
    return tied.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b): each linked node ``a`` and the smallest node ``b`` that links lead to.

    Alternates large and small stars until nothing changes; the edges of each
    step are written, so that no plan grows with the number of steps.
    """
    edges, before = stored(edges.filter("a != b").distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
        edges = stored(_star(_star(edges, large=True), large=False), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; the component is the smallest id that links
    lead to.  A null text or one without words has no shingles and stands
    alone.  Rows that share an id are compared like others.  Sets are told
    apart by 64-bit digests.  Other columns are ignored.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _summaries(_frequent(docs)), "doc_id long, set_id long, n_shingles long, first array<long>"), "shingles")
    links = components(_links(docs, stored(_buckets(found.filter("n_shingles > 0")), "buckets")))
    sets = found.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).filter("set_id IS NOT NULL")
    classes = (sets.join(links.select(F.col("a").alias("set_id"), F.col("b").alias("class")), "set_id", "left")
               .select("set_id", "doc_id", F.coalesce("class", "set_id").alias("class")))
    least = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    ids = classes.select("set_id", "class").join(least, "class").drop("class")
    return (found.select("doc_id", "set_id", "n_shingles").join(ids, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_duplicates(read(spark, base, "documents"))
