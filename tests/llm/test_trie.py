"""The trie of conversation prefixes against a plain tree."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ladle.llm import trie

TURNS = "text string, conv_id long, turn int, role string, depth string, size double"


def brute_force(rows, listed=()) -> Counter:
    talks = defaultdict(list)
    for conv_id in listed:
        talks[conv_id] = []
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(talks.items()):
        path = tuple(turn[1:] for turn in sorted(turns, key=lambda t: t[0]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    )


def frame(spark, rows):
    return spark.createDataFrame([(text, conv_id, turn, role, "x", 0.5) for conv_id, turn, role, text in rows], TURNS)


@pytest.fixture(scope="module")
def talks():
    """Invented chats: shared openings of all lengths, copies, a very long one, null and empty turns, and gaps between numbers."""
    rng = random.Random(8)
    rows = []
    for conv_id in range(200):
        path = [rng.choice("ab") if rng.random() < 0.9 else f"é{rng.random()}" for _ in range(rng.randrange(1, 12))]
        if conv_id % 5 == 0:
            path = list("abbaabba")[: 3 + conv_id % 6]
        turns = sorted(rng.sample(range(100), len(path)))
        rows += [(conv_id * 7, turn, "user" if i % 2 else None, text * 3) for i, (turn, text) in enumerate(zip(turns, path, strict=True))]
    rows += [(5, i, "user", "a" if i % 3 else "") for i in range(900)] + [(6, i, "user", "a" if i % 3 else None) for i in range(700)]
    rows += [(8, None, None, None), (8, 0, "user", "aaa"), (None, 0, "user", "aaa"), (9, 4, "user", "x"), (9, 4, "user", "x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_equals_a_plain_tree(spark, talks, coalesce):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        listed = spark.createDataFrame([(i,) for i in (-3, 7, 5000, None)], "conv_id long")
        found = trie.prefix_trie(frame(spark, talks), listed).collect()
    finally:
        spark.conf.set(setting, before)
    assert Counter(map(tuple, found)) == brute_force(talks, (-3, 7, 5000))


def test_conversations_with_turns_only(spark):
    rows = [(3, 0, "user", "hello"), (3, 1, "assistant", "hi"), (1, 0, "user", "hello")]
    assert Counter(map(tuple, trie.prefix_trie(frame(spark, rows)).collect())) == brute_force(rows)


def test_no_conversations(spark):
    assert trie.prefix_trie(frame(spark, [])).collect() == []
