"""Cross-entropy difference: how much more a text resembles curated texts than the corpus.

Two bigram models with one vocabulary and one smoothing are counted, one over
texts labelled as good and one over all texts.  The mean difference of their
losses per word ranks the texts; below zero a text is nearer to the curated ones.

Every word and bigram of the corpus keeps its own count, however many there are.
The texts are written as chunks of word numbers.  Each chunk asks for the counts of
its distinct bigrams, in one request for each range of hashed keys; a range adds up
what all chunks asked for and replies to each.  So a bigram crosses the network once
for each chunk, not once for each text, and a very frequent one is no heavier than others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import held_out, read, stored
from kestrel.operators.common import broadcast_if_small

BIGRAM_WEIGHT = 0.5

UNSEEN = 0.001
"""Count added to every word; small, since the rare words of a whole corpus are many."""

CHUNK_WORDS = 500_000
CHUNK_TEXTS = 50_000
"""A chunk ends with the text that reaches either size."""

RANGE_WORDS = 500_000
"""Words of the corpus for each range of keys, which bounds what one range holds."""

_BATCH = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(1)
"""The last bit of a key: set for words, not set for bigrams and the start of a text."""

_CHUNKS = ("chunk long, doc_ids array<long>, curated array<boolean>, sizes array<long>, "
           "n long, n_curated long, words binary, places binary")
_REQUESTS = "range long, chunk long, keys binary, counts binary"
_REPLIES = "range long, chunk long, counts binary, new_words long"
_SCORES = "doc_id long, n_words long, curated_loss double, corpus_loss double, difference double"


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers compressed with their bytes of equal weight together, since most lead with zeros."""
    return zstandard.compress(x.view(np.uint8).reshape(x.size, x.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return planes.reshape(size, len(planes) // size).T.copy().view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in a list of hashed words, many texts a row; place 0 is the start of a text."""
    def row() -> pa.RecordBatch:
        words = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in places),
                            np.uint64, len(places))
        return pa.RecordBatch.from_pylist([{
            "chunk": uuid.uuid4().int >> 65, "doc_ids": ids, "curated": curated, "sizes": sizes, "n": sum(sizes),
            "n_curated": sum(n for n, c in zip(sizes, curated, strict=True) if c), "words": _packed(words),
            "places": _packed(np.concatenate(found))}], schema=schema)

    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("curated", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("n_curated", pa.int64()),
                        ("words", pa.binary()), ("places", pa.binary())])
    ids, curated, sizes, found, places, n = [], [], [], [], {}, 0
    for whole in batches:
        for start in range(0, whole.num_rows, _BATCH):
            b = whole.slice(start, _BATCH)
            for doc_id, text, good in zip(*(b[c].to_pylist() for c in ("doc_id", "text", "curated")), strict=True):
                words = (text or "").lower().split()
                found.append(np.array([places.setdefault(w, len(places) + 1) for w in words], np.uint32))
                ids.append(doc_id)
                curated.append(bool(good))
                sizes.append(len(words))
                n += len(words)
                if n >= CHUNK_WORDS or len(ids) >= CHUNK_TEXTS:
                    yield row()
                    ids, curated, sizes, found, places, n = [], [], [], [], {}, 0
    if ids:
        yield row()


def _keys(chunk: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    """All keys of a chunk in ascending order, and where in them the bigram of each
    occurrence is, its word, and the word before it."""
    hashes = np.concatenate([np.zeros(1, np.uint64), _unpacked(chunk["words"], np.uint64)])
    word = _unpacked(chunk["places"], np.uint32)
    sizes = np.array(chunk["sizes"], np.int64)
    before = np.roll(word, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    pairs, pair = np.unique((hashes[before] * _MIX + hashes[word]) & ~_WORD, return_inverse=True)
    keys = np.concatenate([pairs, hashes[:1], hashes[1:] | _WORD])
    order = np.argsort(keys, kind="stable")
    at = np.empty(len(keys), np.int64)
    at[order] = np.arange(len(keys))
    at_pair, at_word = np.split(at, [len(pairs)])
    return keys[order], [at_pair[pair], at_word[word], at_word[before]]


def _counts(found: list[np.ndarray], size: int) -> np.ndarray:
    """For each key its occurrences, and how many of them no word follows."""
    pair, word, before = (np.bincount(at, minlength=size) for at in found)
    return np.stack([pair + word, word - before])


def _requests(width: int) -> Callable:
    """Keys of each chunk with its own counts, over all its texts and the curated ones, cut into ranges of ``width``."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                chunk = b.slice(i, 1).to_pylist()[0]
                keys, found = _keys(chunk)
                good = np.repeat(np.array(chunk["curated"], bool), chunk["sizes"])
                counts = np.concatenate([_counts(found, len(keys)), _counts([at[good] for at in found], len(keys))])
                ranges = (keys // np.uint64(width)).astype(np.int64)
                starts = np.flatnonzero(np.diff(ranges, prepend=-1))
                parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(keys)], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "range": ranges[starts], "chunk": [chunk["chunk"]] * len(parts),
                    "keys": pa.array([_packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    "counts": pa.array([_packed(counts[:, p].ravel()) for p in parts], pa.binary())})
    return ask


def _read_counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpacked(x.as_py(), np.int64).reshape(4, -1) for x in column] or [np.zeros((4, 0))], axis=1)


def _reply(requests: pa.Table) -> pa.Table:
    """Counts over all chunks for the keys of one range, in the order of each request."""
    asked = [np.cumsum(_unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in requests["keys"]]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.stack([np.bincount(at, own, len(keys)).astype(np.int64) for own in _read_counts(requests["counts"])])
    new = int(((keys & _WORD == _WORD) & (totals[0] > 0)).sum())
    return pa.table({
        "range": requests["range"], "chunk": requests["chunk"],
        "counts": pa.array([_packed(totals[:, part].ravel())
                            for part in np.split(at, np.cumsum([len(a) for a in asked])[:-1])], pa.binary()),
        "new_words": pa.array([new] + [0] * (len(asked) - 1), pa.int64())})


def _times(x: np.ndarray) -> np.ndarray:
    """How often each value occurs."""
    _, at, n = np.unique(x, return_inverse=True, return_counts=True)
    return n[at]


def _scores(size: int, total: int, vocabulary: int) -> Callable:
    """Losses of the texts of one chunk, from the chunk and the replies to it.

    A text's own counts are left out of both models, which keeps it from
    looking familiar because it was counted.
    """
    # Both models are brought to the size of the curated one before smoothing.
    scale = size / total if size and total else 1.0

    def score(chunks: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = chunks.to_pylist()[0]
        keys, found = _keys(chunk)
        sizes = np.array(chunk["sizes"], np.int64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        own = [_times(text * len(keys) + at) for at in found]
        n, n_last, curated, curated_last = _read_counts(replies.sort_by("range")["counts"])

        def loss(counts: np.ndarray, last: np.ndarray, counted: np.ndarray | int, scale: float) -> np.ndarray:
            pair, word, before = (np.maximum(c[at] - counted * mine, 0) * scale
                                  for c, at, mine in zip((counts, counts, counts - last), found, own, strict=True))
            single = (word + UNSEEN) / max(size + UNSEEN * vocabulary, UNSEEN)
            follows = np.minimum((pair + single) / (before + 1), 1)
            losses = -np.log(BIGRAM_WEIGHT * follows + (1 - BIGRAM_WEIGHT) * single)
            return np.bincount(text, losses, len(sizes)) / np.maximum(sizes, 1)

        corpus_loss = loss(n, n_last, 1, scale)
        curated_loss = loss(curated, curated_last, np.array(chunk["curated"], bool)[text], 1.0)
        return pa.table({"doc_id": pa.array(chunk["doc_ids"], pa.int64()), "n_words": sizes,
                         "curated_loss": curated_loss, "corpus_loss": corpus_loss,
                         "difference": curated_loss - corpus_loss})
    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, curated_loss, corpus_loss, difference) for (doc_id, text, curated).

    Both models are counted over the given texts.  A text without words, or
    null, has losses and difference 0.  Null in ``curated`` means false.  Each of
    several equal rows is a text of its own.  Other columns are ignored.
    """
    chunks = stored(docs.select("doc_id", "text", "curated").mapInArrow(_chunks, _CHUNKS), "text_chunks")
    total, size = (n or 0 for n in chunks.agg(F.sum("n"), F.sum("n_curated")).first())
    width = 2 ** 64 // (total // RANGE_WORDS + 1) + 1
    replies = stored(chunks.mapInArrow(_requests(min(width, 2 ** 64 - 1)), _REQUESTS)
                     .groupBy("range").applyInArrow(_reply, _REPLIES), "bigram_counts")
    vocabulary = replies.agg(F.sum("new_words")).first()[0] or 0
    return (chunks.groupBy("chunk").cogroup(replies.groupBy("chunk"))
            .applyInArrow(_scores(size, total, vocabulary), _SCORES))


def document_domain_scores(spark: SparkSession, base: str) -> DataFrame:
    """Difference scores of all documents; the curated ones are those labelled with quality 1,
    except for a fifth of the labels that is held out."""
    good = (read(spark, base, "labels").filter((F.col("quality") == 1) & ~held_out())
            .select("doc_id").distinct().withColumn("good", F.lit(True)))
    docs = (read(spark, base, "documents").select("doc_id", "text")
            .join(broadcast_if_small(good), "doc_id", "left").withColumn("curated", F.col("good").isNotNull()))
    return score_texts(docs)
