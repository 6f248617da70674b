"""Spelling variants against brute force, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from kestrel.llm import spelling


def edits(a: str, b: str) -> bool:
    """Whether exactly one edit turns ``a`` into ``b``, by trying them all."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(found: list[str | None]) -> list[tuple]:
    counts = {w: n for w, n in Counter(w for w in found if w is not None).items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if edits(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def test_variants_equal_brute_force(spark):
    rng = random.Random(7)
    found: list[str | None] = [None, "", "short", "rare-word"] * 9
    # Runs of equal letters, edits at both ends, a chain of forms and very long words.
    found += ["aaaaaa"] * 5 + ["aaaaaaa"] * 30 + ["aaaaaaaa"] * 200 + ["baaaaaa"] * 6 + ["aaaaaab"] * 7
    found += ["x" * 3000] * 5 + ["x" * 2999] * 40 + ["é" + "x" * 2999] * 5
    for _ in range(150):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 8)))
        found += [word] * rng.choice([4, 5, 5, 30, 200])
    frame = spark.createDataFrame([(w, 1) for w in found], "word string, n int")
    got = sorted(map(tuple, spelling.group_variants(frame).collect()))
    want = expected(found)
    assert got == want
    assert any(r[1] and r[2] != r[1] for r in want)
    assert spelling.group_variants(frame.limit(0)).count() == 0


def test_words_are_whole_runs(spark):
    texts = ["Éclair ÉCLAIR eclairs1abcdefg short", None, "", "Straße " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = Counter(map(tuple, spelling.words(docs).collect()))
    assert got == {(0, "Éclair"): 2, (0, "eclairs"): 1, (0, "abcdefg"): 1, (3, "straße"): 20_000}


def test_no_join_side_passes_through_the_driver(spark, monkeypatch):
    plans, write = [], spelling.stored

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(spelling, "stored", stored)
    words = spark.createDataFrame([("marble",)] * 5 + [("marbles",)] * 30, "word string")
    found = spelling.group_variants(words)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans)
    assert not [p for p in plans if "Broadcast" in p]
