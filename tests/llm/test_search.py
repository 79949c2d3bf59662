"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ladle.llm import search
from tests.llm.conftest import SCHEMA, WORDS, rows_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def split(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(texts, queries, k=10) -> Counter:
    counts = [(doc_id, Counter(split(text))) for doc_id, text in texts if doc_id is not None and split(text)]
    documents, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    pooled: dict[int, set[str]] = {}
    for item, text in queries:
        if item is not None:
            pooled.setdefault(item, set()).update(split(text))
    found = Counter()
    for item, wanted in pooled.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * documents // total
            impacts = (
                math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in wanted & set(c)
            )
            scores.append((-sum(impacts), doc_id))
        ranked = sorted(s for s in scores if s[0] < 0)[:k]
        found.update((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(ranked, 1))
    return found


@pytest.fixture(scope="module")
def queries(odd_texts):
    rng = random.Random(5)
    texts = [" ".join(rng.sample((text or "none").split() or ["x"], 1) + rng.choices(WORDS, k=2)) for _, text in odd_texts]
    texts += [odd_texts[3][1], odd_texts[1][1][:60], "THE1 the1 The2", "winter seven, glass; 3", "unheard-of"]
    return [*enumerate(texts), (None, texts[0]), (3, texts[5]), (3, texts[5]), (900, None), (901, " .,; ")]


@pytest.mark.parametrize("block_terms", [200, search.BLOCK_TERMS])
def test_equals_scoring_every_document(spark, docs, odd_texts, queries, block_terms, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 20)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id int, text string, doc_id string")
    found = search.search(search.build_index(docs, block_terms), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == brute_force(odd_texts, queries)


def test_many_documents_with_equal_scores(spark):
    rng = random.Random(6)
    texts = [(i, rng.choice(["a b c", "c b a", "a a b", "d", "b, c", "a b c d e"])) for i in rng.sample(range(5000), 1500)]
    queries = [(0, "a"), (1, "a b"), (2, "c d"), (3, "a b c d e")]
    index = search.build_index(spark.createDataFrame(rows_of(texts), SCHEMA))
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), 25)
    assert Counter(map(tuple, found.collect())) == brute_force(texts, queries, 25)


def test_nothing_to_search(spark, docs, no_docs):
    asked = spark.createDataFrame([(1, "the river")], "item_id long, text string")
    assert search.search(search.build_index(no_docs), asked).collect() == []
    assert search.search(search.build_index(docs), asked.limit(0)).collect() == []
