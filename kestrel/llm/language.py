"""Language identification with one Bloom filter that answers for all languages at once.

Slot i of the filter holds a bit mask: bit L is set if language L's own Bloom
filter would have bit i set.  Combining the slots of an n-gram with AND gives
the mask of all languages that have the n-gram.  A text's votes are counted
for each language, and the share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import held_out, read

NGRAM = 4
SLOT_BITS = 20
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)

SAMPLE_DOCS = 2000
"""About so many labelled texts of each language are learned from."""

MIN_SHARE = 0.01
"""An n-gram belongs to a language if this share of its sampled texts has it."""

UNKNOWN = "und"

_CHUNK = 1 << 20
_SPACE = 32


class LanguageFilter(NamedTuple):
    languages: tuple[str, ...]
    slots: np.ndarray
    """Masks, one row of slots for each eight languages."""
    false_rate: np.ndarray
    """Chance that a foreign n-gram seems to belong to each language."""
    least: float = 0.0
    """Share of a text's n-grams that its language must have."""


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, and a space for everything else."""
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in lists of about a million characters, to bound the arrays made from them."""
    held, size = [], 0
    for t in texts:
        held.append(t or "")
        size += len(held[-1])
        if size >= _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of words and single spaces, the text that each is from, and
    whether each text has a letter."""
    codes = np.frombuffer("".join(f" {t}   " for t in texts).encode("utf-32-le", "replace"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(t) + 4 for t in texts])
    codes = _letters()[codes]
    last = np.roll(codes, 1) == _SPACE
    new_text = np.diff(owner, prepend=np.uint32(1 << 31)) != 0
    keep = (codes != _SPACE) | ~last | new_text
    has_letter = np.bincount(owner[codes != _SPACE], minlength=len(texts)) > 0
    codes, owner = codes[keep].astype(np.uint64), owner[keep]
    n = max(len(codes) - NGRAM + 1, 0)
    grams = np.zeros(n, dtype=np.uint64)
    for k in range(NGRAM):
        grams = grams * np.uint64(1 << 16 | 1) + codes[k:k + n]
    whole = owner[:n] == owner[NGRAM - 1:]
    return grams[whole], owner[:n][whole], has_letter


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * h >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in HASHES]


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilter:
    """Fit the filter to (text, lang) rows; rows with a null in either are left out.

    Each language gives about ``sample_docs`` texts, drawn at random, and the
    n-grams that reach the driver are at most those that fill 1% of them.  The
    same texts tell how large a share a text has in common with its own
    language and with others.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = F.lit(0.0)
    for lang, n in sizes.items():
        shares = F.when(F.col("lang") == lang, F.lit(min(1.0, sample_docs / n))).otherwise(shares)
    sample = labelled.filter(F.rand(11) < shares)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = np.array(b["lang"].to_pylist())
            texts = np.array(b["text"].to_pylist(), dtype=object)
            for lang in np.unique(langs):
                for chunk in _chunks(texts[langs == lang]):
                    grams, owner, _ = _ngrams(chunk)
                    order = np.lexsort((owner, grams))
                    grams, owner = grams[order], owner[order]
                    first = np.ones(len(grams), dtype=bool)
                    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
                    found, n = np.unique(grams[first], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([str(lang)] * len(found), pa.string()),
                        "gram": found.view(np.int64), "n": n.astype(np.int64),
                        "docs": np.where(np.arange(len(found)) == 0, len(chunk), 0)})

    counts = sample.mapInArrow(count, "lang string, gram long, n long, docs long")
    n_docs = F.least(F.lit(sample_docs), F.create_map(
        *(F.lit(x) for kv in sizes.items() for x in kv))[F.col("lang")]) if sizes else F.lit(1)
    kept = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= F.greatest(F.lit(1), F.lit(MIN_SHARE) * n_docs))
            .select("lang", "gram").toPandas())
    languages = tuple(sorted(sizes))
    slots = np.zeros((-(-max(len(languages), 1) // 8), 1 << SLOT_BITS), dtype=np.uint8)
    for i, lang in enumerate(languages):
        for s in _slots(kept["gram"][kept["lang"] == lang].to_numpy(np.int64).view(np.uint64)):
            slots[i // 8, s] |= np.uint8(1 << i % 8)
    filled = np.array([(slots[i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
    model = LanguageFilter(languages, slots, filled ** len(HASHES))
    return model._replace(least=_least_share(sample, model)) if languages else model


def _least_share(labelled: DataFrame, model: LanguageFilter) -> float:
    """Halfway between the shares of texts in foreign languages and in their own,
    but no more than nearly all texts reach in their own."""
    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs, done = b["lang"].to_pylist(), 0
            for chunk in _chunks(b["text"].to_pylist()):
                found, has_letter = votes(chunk, model)
                at = np.array([model.languages.index(x) for x in langs[done:done + len(chunk)]])
                done += len(chunk)
                rows = np.arange(len(chunk))
                own = found[rows, at]
                found[rows, at] = 0
                yield pa.RecordBatch.from_pydict({"own": own[has_letter], "foreign": found.max(1)[has_letter]})

    low, high = labelled.mapInArrow(shares, "own double, foreign double").agg(
        F.percentile_approx("own", 0.001, 10_000), F.percentile_approx("foreign", 0.99, 10_000)).first()
    return 0.0 if low is None else min(low, (low + high) / 2)


def votes(texts: list[str], model: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """For each text and language the share of n-grams that the language has,
    corrected for false positives; and whether each text has a letter."""
    grams, owner, has_letter = _ngrams(texts)
    places = _slots(grams)
    hits = np.zeros((len(texts), 8 * len(model.slots)))
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    for row, plane in enumerate(model.slots):
        masks = plane[places[0]]
        for p in places[1:]:
            masks &= plane[p]
        by_mask = np.bincount(owner * np.int64(256) + masks, minlength=256 * len(texts)).reshape(-1, 256)
        hits[:, 8 * row:8 * row + 8] = by_mask @ bits
    total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
    share = hits[:, :len(model.languages)] / total
    return np.clip((share - model.false_rate) / (1 - model.false_rate), 0, 1), has_letter


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``recognised`` to (doc_id, text); other columns are ignored.

    The score is the chosen language's part of all corrected votes.  Only a text
    without letters, or null, is ``und``, with score 0, and so is every text if
    no language was learned.  A text in another language gets the nearest
    learned one; ``recognised`` tells whether it has as many of that language's
    n-grams as texts in it do.  Ties go to the first language by name.  Repeated
    rows are judged one by one.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            languages, scores, recognised = [], [], []
            for chunk in _chunks(b["text"].to_pylist()):
                found, has_letter = votes(chunk, model)
                if not model.languages:
                    found = np.zeros((len(chunk), 1))
                best = found.argmax(1)
                sums = found.sum(1)
                most = found[np.arange(len(chunk)), best]
                top = most / np.where(sums > 0, sums, 1)
                known = has_letter & bool(model.languages)
                languages += [model.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                scores.append(np.where(known, top, 0.0))
                recognised += (known & (most > 0) & (most >= model.least)).tolist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"], "lang_pred": pa.array(languages, pa.string()),
                "score": np.concatenate(scores) if scores else np.zeros(0),
                "recognised": pa.array(recognised, pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, recognised boolean")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = read(spark, base, "documents")
    model = learn(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
