"""Benchmark passages in documents, found also when numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become placeholders
of their kind.  Windows of templates are joined by hash.  A match counts only
if the changed values are consistent: one benchmark value must stand for one
value of the document throughout a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read, stored

WINDOW = 8
MIN_WORDS = 5
"""Shorter benchmark texts say too little once values are changed; their exact words are searched."""

MIN_SHARE = 0.5
"""Share of a benchmark text's windows that make a document contaminated."""

BLOCK_WINDOWS = 500_000
"""Benchmark windows compared in one pass over the documents (about 50 MB)."""

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb oz ml l s min h hour hours minute minutes second seconds day days "
    "week weeks month months year years mile miles meter meters metre metres gram grams liter liters litre "
    "litres dollar dollars euro euros cent cents percent".split())

_NUMBER = re.compile(r"[$€£]?\d[\d.,:/]*(st|nd|rd|th|%)?")
_EDGE = re.compile(r"^\W+|\W+$")
_START, _CAPITAL, _KIND = 1, 2, 4
_NAME_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\0name")) & ~np.uint64(7)


class _Templates(dict):
    """Hash of each word's template with three flags in its lowest bits: the next
    word starts a sentence, this one has a capital, or it is a number or unit."""

    def __missing__(self, raw: str) -> int:
        word = _EDGE.sub("", raw) if not _NUMBER.fullmatch(raw) else raw
        lower = word.lower()
        kind = "\0number" if _NUMBER.fullmatch(word) else "\0unit" if lower in UNITS else ""
        out = xxhash.xxh3_64_intdigest((kind or lower).encode("utf-8", "replace")) & ~7
        out |= _START * (raw[-1:] in ".!?:" or raw == "\n") | _CAPITAL * word[:1].isupper() | _KIND * bool(kind)
        out = out if word else out & 1
        if len(self) >= 500_000:
            self.clear()
        self[raw] = out
        return out


_templates = _Templates()


class _Words(dict):
    """Hash of each word as it is, but for case and the signs around it."""

    def __missing__(self, raw: str) -> int:
        out = xxhash.xxh3_64_intdigest(_EDGE.sub("", raw).lower().encode("utf-8", "replace"))
        if len(self) >= 500_000:
            self.clear()
        self[raw] = out
        return out


_words = _Words()


class Template(NamedTuple):
    """The words of a text in their template form."""

    hashes: np.ndarray
    slots: np.ndarray
    """Which words became placeholders."""
    names: np.ndarray
    """Places of the names among them."""
    plain: np.ndarray
    """Hashes of these names as ordinary words."""
    raw: list[str]
    """The text's pieces, of which those at ``places`` are the words."""
    places: np.ndarray

    def exact(self) -> Template:
        """The same words without placeholders."""
        hashes = np.fromiter((_words[self.raw[i]] for i in self.places), np.uint64, len(self.places))
        return self._replace(hashes=hashes, slots=np.zeros_like(self.slots), names=self.names[:0], plain=self.plain[:0])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and place of each run of ``size`` words.

        Whether a run's first word is a name depends on what precedes it, so a
        run that starts with a name comes a second time with an ordinary word.
        """
        rest = np.full(max(len(self.hashes) - size + 1, 0), size, dtype=np.uint64)
        for k in range(1, size):
            rest = _mixed(rest, self.hashes[k:k + len(rest)])
        own = self.names < len(rest)
        names = self.names[own]
        return (np.concatenate([_mixed(rest, self.hashes[:len(rest)]), _mixed(rest[names], self.plain[own])]),
                np.concatenate([np.arange(len(rest)), names]))

    def values(self, at: int, size: int, plain: bool) -> list[str]:
        """What the placeholders among ``size`` words from ``at`` stand for; a ``plain`` first word is none."""
        own = slice(at + plain, at + size)
        return [_EDGE.sub("", self.raw[i]).lower() for i in self.places[own][self.slots[own]]]


def template(text: str | None) -> Template:
    """A word with a capital inside a sentence is a name; numbers and units are told by their form."""
    raw = (text or "").replace("\n", " \n ").replace("\t", " ").split(" ")
    found = np.fromiter(map(_templates.__getitem__, raw), np.uint64, len(raw))
    places = np.flatnonzero(found > 7)
    words = found[places]
    starts = np.ones(len(places), dtype=bool)
    if len(places) > 1:
        # What carries no word passes a sentence's start on to the next word.
        starts[1:] = np.bitwise_or.reduceat(found, places)[:-1] & np.uint64(_START)
    kind = (words & np.uint64(_KIND)) > 0
    name = ((words & np.uint64(_CAPITAL)) > 0) & ~starts & ~kind
    return Template(np.where(name, _NAME_HASH, words & ~np.uint64(7)), name | kind,
                    np.flatnonzero(name), words[name] & ~np.uint64(7), raw, places)


def _mixed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    out = (hashes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ out >> np.uint64(29)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, window, place, n_windows, item_values): all windows of each benchmark text.

    A text of under eight words is one window, and one of under five words is
    taken without placeholders.  Null texts and those without words give none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for item, text in zip(b["item_id"].to_pylist(), b["text"].to_pylist(), strict=True):
                own = template(text)
                size = min(WINDOW, len(own.hashes))
                if not size:
                    continue
                own = own.exact() if size < MIN_WORDS else own
                found, at = own.windows(size)
                n = len(own.hashes) - size + 1
                rows += [{"item_id": item, "size": size, "window": int(w.view(np.int64)), "place": int(i),
                          "n_windows": n, "item_values": own.values(i, size, k >= n)}
                         for k, (w, i) in enumerate(zip(found, at, strict=True))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("item_id", pa.int64()), ("size", pa.int32()), ("window", pa.int64()),
                ("place", pa.int64()), ("n_windows", pa.int64()), ("item_values", pa.list_(pa.string()))]))

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        cut, "item_id long, size int, window long, place long, n_windows long, item_values array<string>")


def _matches(docs: DataFrame, wanted: dict[int, np.ndarray]) -> DataFrame:
    """(doc_id, digest, window, doc_place, doc_values): the documents' windows among the wanted ones.

    The digest of the text tells documents with one id apart.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist(), strict=True):
                whole, digest = template(text), None
                exact = whole.exact() if min(wanted) < MIN_WORDS else whole
                for size, sought in wanted.items():
                    own = exact if size < MIN_WORDS else whole
                    found, places = own.windows(size)
                    n = len(own.hashes) - size + 1
                    place = np.minimum(np.searchsorted(sought, found), len(sought) - 1)
                    at = np.flatnonzero(sought[place] == found)
                    if len(at) and digest is None:
                        digest = xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1
                    rows += [{"doc_id": doc_id, "digest": digest, "window": int(found[i].view(np.int64)),
                              "doc_place": int(places[i]), "doc_values": own.values(places[i], size, i >= n)} for i in at]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("digest", pa.int64()), ("window", pa.int64()),
                ("doc_place", pa.int64()), ("doc_values", pa.list_(pa.string()))]))

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, digest long, window long, doc_place long, doc_values array<string>")


def _consistent(places: DataFrame, keys: list[str], min_share: float) -> DataFrame:
    """(doc_id, item_id, share, changed) for the groups of matched places that make a leak."""
    values = F.array_distinct(F.flatten(F.collect_list("pairs")))
    return (places.groupBy(*keys)
            .agg((F.size(F.collect_set("place")) / F.first("n_windows")).alias("share"), values.alias("v"))
            .filter(F.col("share") >= min_share)
            .filter(F.size("v") == F.size(F.array_distinct(F.transform("v", lambda x: x["item_values"]))))
            .select("doc_id", "item_id", "share",
                    F.exists("v", lambda x: x["item_values"] != x["doc_values"]).alias("changed")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, share, changed): documents that hold a benchmark text.

    ``share`` is the part of the text's windows found in the document, and
    ``changed`` tells whether any number, name or unit differs; if a document
    holds a text several times, both describe the passage that matches best.
    The benchmark is compared in blocks of bounded size, each with all
    documents.  Null texts match nothing; rows that share an id are taken as
    one document.
    """
    known = stored(benchmark_windows(benchmark), "benchmark_windows")
    blocks = -(-known.count() // BLOCK_WINDOWS)
    found = None
    for block in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        sought = part.select("size", "window").distinct().toPandas()
        wanted = {int(size): np.sort(g.to_numpy(np.int64).view(np.uint64))
                  for size, g in sought.groupby("size")["window"]}
        hits = _matches(docs, wanted).join(F.broadcast(part), "window")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, changed boolean")
    places = stored(found.select(
        "doc_id", "digest", "item_id", "place", "n_windows", (F.col("doc_place") - F.col("place")).alias("shift"),
        F.arrays_zip("item_values", "doc_values").alias("pairs")), "benchmark_matches")
    # Places at one distance are one passage, whatever else the document holds.
    passages = _consistent(places, ["doc_id", "digest", "item_id", "shift"], min_share)
    # Words put in or left out change the distance within a passage, so each place
    # is also matched wherever it fits best.
    differs = F.exists("pairs", lambda x: x["item_values"] != x["doc_values"])
    nearest = places.groupBy("doc_id", "item_id", "place").agg(
        F.first("n_windows").alias("n_windows"), F.min(F.struct(differs, "pairs"))["pairs"].alias("pairs"))
    edited = _consistent(nearest, ["doc_id", "item_id"], min_share)
    best = F.max(F.struct("share", (~F.col("changed")).alias("same")))
    return (passages.unionByName(edited).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.share", (~F.col("best.same")).alias("changed")))


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark texts found in the documents."""
    return find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))
