"""The prefix trie against a trie of written-out conversations, made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from kestrel.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth long"
BRANCHES = "conv_id long, base_id long, head long"


def expected(convs: dict[int, list[tuple]], branches: dict[int, tuple[int, int]]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(convs):
        base, head = branches.get(c, (c, 0))
        whole = convs.get(base, [])[:head] + convs[c][head:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append((c, d == len(whole)))
    out = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c, last in found if last)
        out.append((found[0][0], len(node), members[node[:-1]][0][0] if node else None, len(found), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, convs, branches):
    rows = [(c, i or None, role or None, text or None, 7) for c, turns in convs.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    made = spark.createDataFrame([(c, *b) for c, b in branches.items()], BRANCHES)
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS), made).collect()), key=str)


def test_trie_equals_written_out_conversations(spark):
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no", "Größe 😀", "a longer answer"]))
    convs = {c: [say() for _ in range(rng.randint(1, 6))] for c in range(60)}
    convs |= {c: list(convs[3]) for c in range(100, 140)}
    # Heads longer than the base, a missing base, nothing left of a conversation, and no branch at all.
    branches = {c: (c - c % 10, rng.randrange(6)) for c in range(60)} | {50: (999, 6), 51: (999, 2), 52: (3, 6)}
    assert trie(spark, convs, branches) == expected(convs, branches)


def test_long_conversations_are_spread_over_tasks(spark):
    long = [("user", f"turn {i}") for i in range(300)]
    convs = {1: long, 2: long[:150], 3: long, 4: [("user", "turn 0"), *long[3:]], 5: [("user", "x" * 100_000)]}
    branches = {4: (1, 2), 5: (1, 0)}
    assert trie(spark, convs, branches) == expected(convs, branches)


def test_no_turns_give_no_nodes(spark):
    assert trie(spark, {}, {}) == []
