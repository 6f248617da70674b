"""Token ids, counts, the token store and packing, on small texts made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm import packing, token_counts, token_store
from kestrel.llm.encoding import encoder, tokenizer_file
from kestrel.llm.wavelet import WaveletMatrix
from kestrel.session import output_path, work_root

TEXTS = [None, "", " \n ", "A plain text, with words.", "A plain text, with words.", "é É İ ΑΣ ß x\x1cy <|endoftext|>",
         "word " * 5000, "it's 12,5% — naïve\tcafé\r\n"]
SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, SCHEMA)


@cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def library(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aB 's.,!\nÉ<|"))))
def test_ids_equal_those_of_the_library(text):
    assert np.frombuffer(encoder(tokenizer_file()).encode(text), "<u4").tolist() == library(text)


def test_counts_and_cache(spark, docs):
    cache = output_path(spark, "test_cache")
    for _ in range(2):
        got = token_counts.count_tokens(docs, cache, tokenizer_file(), limit=100).collect()
        assert len(got) == docs.count()
        for r in got:
            text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library(text)))
            assert r.over_limit == (r.n_tokens > 100)
    # The second run found every count in the cache.
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()


@given(st.lists(st.integers(0, 70_000), max_size=1500), st.integers(0, 1500))
@settings(max_examples=60, deadline=None)
def test_wavelet_matrix(ids, end):
    m = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(ids, dtype=np.uint32)).to_bytes())
    assert m.tokens().tolist() == ids
    for token in set(ids[:5]) | {1, 1 << 20}:
        assert m.count(token, end) == ids[:end].count(token)
        places = [i for i, x in enumerate(ids) if x == token]
        assert [m.locate(token, k) for k in range(len(places))] == places
    assert [m.access(i) for i in range(min(len(ids), 20))] == ids[:20]


def test_token_store_round_trip(spark, docs, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 10)
    path = output_path(spark, "test_tokens")
    token_store.write_tokens(docs, path, tokenizer_file())
    got = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for r in got:
        ids = library("no id" if r.doc_id is None else TEXTS[r.doc_id]) + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    order = [r.doc_id for r in got if r.doc_id is not None]
    assert order == sorted(order) and len(got) == docs.count()


def test_pack_places_every_piece(spark, docs):
    got = packing.pack(docs, tokenizer_file(), capacity=64, with_ids=True).collect()
    by_sequence = {}
    for r in got:
        ids = library("no id" if r.doc_id is None else TEXTS[r.doc_id]) + [0]
        assert r.ids_crc32 == crc(ids[r.start:r.start + 64]) == zlib.crc32(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(docs.limit(0), tokenizer_file()).count() == 0


@given(st.dictionaries(st.integers(1, 12), st.integers(1, 4), max_size=5))
@settings(max_examples=100, deadline=None)
def test_plan_uses_few_sequences(counts):
    """Against the best packing found by trying all of them."""
    def best(items, room):
        if not items:
            return 0
        a, rest = items[0], items[1:]
        out = 1 + best(rest, [*room, 12 - a])
        for i, r in enumerate(room):
            if r >= a and r not in room[:i]:
                out = min(out, best(rest, [*room[:i], r - a, *room[i + 1:]]))
        return out

    items = sorted(Counter(counts).elements(), reverse=True)[:7]
    counts = Counter(items)
    plan = packing.plan(counts, 12)
    bins = {}
    for length, n in counts.items():
        rows = plan[plan["length"] == length]
        for k in range(n):
            r = rows[rows["first"] <= k].iloc[-1]
            nth = k - r["first"]
            bins.setdefault(r.sequence_id + nth // r.copies, []).append(length)
    assert all(sum(b) <= 12 for b in bins.values())
    assert len(bins) <= best(items, []) + 1
    rest = Counter(counts)
    fixed = packing.fix_dominant(rest, 12)
    # What is fixed belongs to some best packing.
    assert sum(b.count for b in fixed) + best(sorted(rest.elements(), reverse=True), []) == best(items, [])


def test_second_run_encodes_only_new_texts(spark, tmp_path):
    # A text of its own, since earlier runs may share the work folder.
    text = f"only in {tmp_path}"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    cache_path = f"{work_root(spark)}/kestrel/llm/token_count_cache"
    rows = []
    for _ in range(2):
        assert token_counts.document_token_counts(spark, str(tmp_path)).first().n_tokens == len(library(text))
        rows.append(spark.read.parquet(cache_path).count())
    assert rows[0] == rows[1]
