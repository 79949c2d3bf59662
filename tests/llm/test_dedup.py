"""Line, span and near-duplicate removal against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from ladle.llm import components, line_dedup, simhash, span_dedup
from tests.llm.conftest import SCHEMA, rows_of, sentence


@pytest.mark.parametrize("least", [1, 100, 250])
def test_lines(spark, odd_texts, least):
    rng = random.Random(8)
    pool = [sentence(rng, n) for n in (1, 1, 2, 3, 5, 8, 13, 25)] + ["}", "", " \t"]
    texts = odd_texts + [(100 + i, "\n".join(rng.choices(pool, k=12))) for i in range(40)]
    seen, left = set(), {}
    for row in sorted(set(texts), key=lambda row: (row[0] is not None, row[0] or 0)):
        raw = (row[1] or "").split("\n")
        filled = [i for i, line in enumerate(raw) if line.encode().split()]
        lines, gone = [raw[i].strip(" \t\n\r\v\f") for i in filled], set()
        for end in range(1, len(lines) + 1):
            for start in range(end):
                run = tuple(lines[start:end])
                if sum(len(line.encode()) for line in run) >= least:
                    gone.update(filled[start:end] if run in seen else ())
                    seen.add(run)
        left[row] = None if row[1] is None else "\n".join(line for i, line in enumerate(raw) if i not in gone)
    # Two texts share the doc_id 2, and either may come first.
    expected = Counter((row[0], left[row]) for row in texts if row[0] != 2)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = line_dedup.drop_repeated_lines(docs, least)
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect() if r.doc_id != 2) == expected


def test_long_line_between_different_neighbours(spark):
    rng = random.Random(4)
    line, around = sentence(rng, 60), [sentence(rng, 8) for _ in range(4)]
    texts = [f"{around[0]}\n{line}\n}}\n{around[1]}", f"{around[2]}\n}}\n{line}\n{around[3]}", line]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA))
    assert {r.doc_id: r.text for r in left.collect()} == {0: texts[0], 1: f"{around[2]}\n}}\n{around[3]}", 2: ""}


def test_spans(docs, odd_texts):
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in odd_texts]
    first = defaultdict(lambda: float("inf"))
    for doc_id, words in split:
        for i in range(len(words) - 12):
            if doc_id is not None:
                first[tuple(words[i : i + 13])] = min(first[tuple(words[i : i + 13])], doc_id)
    expected = Counter()
    for doc_id, words in split:
        starts = [i for i in range(len(words) - 12) if doc_id is not None and first[tuple(words[i : i + 13])] < doc_id]
        gone = {i + k for i in starts for k in range(13)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone).decode()
        expected[doc_id, len(words), len(gone), kept] += 1
    assert Counter(map(tuple, span_dedup.drop_repeated_spans(docs).collect())) == expected


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, odd_texts):
    prints = [fingerprint(text) for _, text in odd_texts]
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    names = defaultdict(list)
    for (doc_id, _), group in zip(odd_texts, groups, strict=True):
        names[group] += [doc_id] if doc_id is not None else []
    expected = Counter((row[0], p, min(names[g], default=None)) for row, p, g in zip(odd_texts, prints, groups, strict=True))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {None} | {row[0] for row, g in zip(odd_texts, groups, strict=True) if row[0] == min(names[g], default=None)}


def test_links_between_all_fingerprints_two_bits_apart(spark):
    rng = np.random.default_rng(1)
    flips = [np.uint64(0), *(np.uint64(1 << i) for i in range(64))]
    base = rng.integers(0, 2**64, 20, np.uint64)
    values = np.unique(np.concatenate([base ^ rng.choice(flips, 20) ^ rng.choice(flips, 20) ^ rng.choice(flips, 20) for _ in range(12)]))
    owner, anchor = simhash.anchors(values)
    met = defaultdict(set)
    for i, a in zip(owner.tolist(), anchor.tolist(), strict=True):
        met[i].add(a)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert all(met[i] & met[j] for i, j in zip(*np.nonzero(near), strict=True))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (300, 300), (None, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_empty_tables(no_docs):
    for drop in (line_dedup.drop_repeated_lines, span_dedup.drop_repeated_spans, simhash.drop_near_duplicates):
        assert drop(no_docs).collect() == []
