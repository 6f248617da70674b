"""Toxicity by compression distance, with one zstandard dictionary for each class.

A word that shares a long piece with the toxic dictionary gets shorter there
than with the ordinary one.  A word whose saving reaches a calibrated number
of bytes counts as toxic, and a calibrated share of such words marks a text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import held_out, read

SAMPLE_DOCS = 1000
"""Labelled texts of each class that the dictionaries are trained on."""

MIN_SUPPORT = 0.02
"""Share of the toxic texts that a piece of the toxic dictionary is found in; for
few texts the square root of their number, which chance finds don't reach."""

MIN_RATIO = 10
"""How much more frequent than in ordinary texts such a piece is."""

DICTIONARY_LETTERS = 1000
PIECE_LETTERS = range(4, 13)
MEMO_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")
_TAIL = "0123456789:;<=>?"
"""Ends both dictionaries and every window: very short inputs are not compressed at all."""


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    saving: int
    """Bytes that a toxic word saves."""
    share: float
    """Share of toxic words at which a text's score is one half."""


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _bytes(text: str) -> bytes:
    """Two bytes for each letter, so that a match of a few letters is worth its cost."""
    return text.encode("utf-16-le", "replace")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_checksum=0, write_content_size=0, write_dict_id=0,
        strategy=zstandard.STRATEGY_BTULTRA, min_match=6, window_log=13, hash_log=11, chain_log=11,
        search_log=5, target_length=64)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings)


class Savings(dict):
    """Bytes that each word saves with the toxic dictionary over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        super().__init__()
        self._toxic, self._ordinary = _compressor(toxic), _compressor(ordinary)

    def __missing__(self, word: str) -> int:
        window = _bytes(f" {word} {_TAIL}")
        saved = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = saved
        return saved


@lru_cache(maxsize=1)
def _savings(toxic: bytes, ordinary: bytes) -> Savings:
    return Savings(toxic, ordinary)


def _distinct(texts: Iterable[str]) -> list[list[str]]:
    """Words of each text, with one vote for a group of near copies: those with
    the same smallest hash of three words in a row."""
    found = {}
    for t in texts:
        w = _words(t)
        key = min((zlib.crc32(" ".join(w[i:i + 3]).encode()) for i in range(max(len(w) - 2, 1))), default=0)
        found.setdefault(key, w)
    return list(found.values())


def _pieces(word: str) -> set[str]:
    w = f" {word} "
    return {w[i:i + n] for n in PIECE_LETTERS for i in range(len(w) - n + 1)}


def _toxic_pieces(toxic: list[list[str]], ordinary: list[list[str]]) -> list[str]:
    """Pieces that mark toxic words, best first; each word counts for one piece only."""
    words = Counter(w for t in toxic for w in set(t))
    own = {w: _pieces(w) for w in words}
    found: Counter[str] = Counter()
    for w, n in words.items():
        for p in own[w]:
            found[p] += n
    least = max(MIN_SUPPORT * len(toxic), len(toxic) ** 0.5)
    usual = Counter(dict.fromkeys((p for p, n in found.items() if n >= least), 0))
    for w, n in Counter(w for t in ordinary for w in set(t)).items():
        for p in _pieces(w) & usual.keys():
            usual[p] += n
    holders = defaultdict(list)
    for w in words:
        for p in own[w] & usual.keys():
            holders[p].append(w)

    def worth(p: str) -> float:
        ratio = found[p] / len(toxic) / ((usual[p] + 1) / max(len(ordinary), 1))
        return found[p] * (len(p) - 3) if found[p] >= least and ratio >= MIN_RATIO else 0

    queue, chosen = [(-worth(p), p) for p in usual], []
    heapify(queue)
    while queue and sum(map(len, chosen)) < DICTIONARY_LETTERS // 2:
        was, p = heappop(queue)
        now = -worth(p)
        if now < 0 and now > was:
            heappush(queue, (now, p))
        elif now < 0:
            chosen.append(p)
            for w in holders[p]:
                for other in own.pop(w, ()):
                    found[other] -= words[w]
    return chosen


def _ordinary_content(words: list[str]) -> bytes:
    size = np.cumsum([len(w) + 1 for w in words])
    return _bytes(" ".join(words[:int(np.searchsorted(size, DICTIONARY_LETTERS))]) + _TAIL)


def train(labelled: Iterable[tuple[str | None, int]]) -> ToxicityModel | None:
    """Fit to (text, toxic) pairs; None if they don't hold both classes.

    Two thirds of the texts give the dictionaries, the others the thresholds.
    """
    classes = [[t for t, y in labelled if bool(y) == toxic] for toxic in (True, False)]
    toxic, ordinary = (_distinct(texts) for texts in classes)
    fit = [x[:-(len(x) // 3) or None] for x in (toxic, ordinary)]
    tests = [x[-(len(x) // 3):] for x in (toxic, ordinary)]
    if not all(fit):
        return None
    marks = _toxic_pieces(*fit)
    usual = [w for w, _ in Counter(w for t in fit[1] for w in set(t)).most_common()
             if not any(p in f" {w} " for p in marks)]
    toxic_content = _bytes("".join(marks[::-1]) + _TAIL)
    ordinary_content = _ordinary_content([w for w in usual if len(w) > 3])
    # Ordinary words that resemble toxic ones go into the ordinary dictionary too.
    first = Savings(toxic_content, ordinary_content)
    ordinary_content = _ordinary_content([w for w in usual if first[w] >= 4]) + ordinary_content
    savings = Savings(toxic_content, ordinary_content)
    saved = [[np.array([savings[w] for w in t] or [0]) for t in x] for x in tests]
    best = (-1.0, 1, 1.0)
    for least in range(1, 16):
        hit, miss = (np.sort([(s >= least).mean() for s in x]) for x in saved)
        for low, high in zip(*(lambda v: (v, v[1:]))(np.unique(np.concatenate([[0], hit, miss]))), strict=False):
            cut = (low + high) / 2
            right = (hit > cut).mean() + (miss < cut).mean()
            best = max(best, (right, least, cut))
    return ToxicityModel(toxic_content, ordinary_content, best[1], best[2])


def score_texts(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score): s / (s + t) for a share s of toxic words and the calibrated share t.

    A text without words, or null, scores 0, as does every text without a model.
    Other columns are ignored, and repeated rows are scored alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = _savings(model.toxic, model.ordinary) if model else None
        for b in batches:
            scores = []
            for text in b["text"].to_pylist():
                words = _words(text) if model else []
                share = sum(savings[w] >= model.saving for w in words) / len(words) if words else 0.0
                scores.append(share / (share + model.share) if share else 0.0)
            yield pa.RecordBatch.from_pydict({"doc_id": b["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def sample_labelled(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> list[tuple[str | None, int]]:
    """At most ``size`` labelled texts of each class, chosen by the hash of their ids."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = None
    for toxic in (0, 1):
        part = labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
            .select("doc_id", "text", "toxic").limit(4 * size).collect())
    return [(r.text, r.toxic) for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))]


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read(spark, base, "documents")
    model = train(sample_labelled(docs, read(spark, base, "labels").filter(~held_out())))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
