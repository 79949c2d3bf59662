"""Packed token sequences: every piece once, in its place, in as few sequences as possible."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladle.llm import jobs, packing
from ladle.llm.running import running

CAPACITY = 64


def packed(docs):
    pieces = packing.token_pieces(docs, jobs.vocabulary(file=jobs.PACKING_VOCABULARY_FILE), capacity=CAPACITY)
    return packing.pack(pieces, CAPACITY).collect()


def test_pieces_fill_sequences_without_gaps(docs, odd_texts):
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in odd_texts:
        ids = [*reader.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % CAPACITY or CAPACITY
        cuts = [0, *range(first, len(ids) + 1, CAPACITY)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            expected[doc_id, piece, start, end - start, np.array(ids[start:end], "<u4").tobytes()] += 1
    rows = packed(docs)
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in rows) == expected
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for inside in places.values():
        ends = np.cumsum([length for _, length in sorted(inside)]).tolist()
        assert [offset for offset, _ in sorted(inside)] == [0, *ends[:-1]] and ends[-1] <= CAPACITY
    counts = Counter(r.length for r in rows)
    assert len(places) <= packing.sequences(packing.first_packing(counts, CAPACITY, None))


def test_no_documents(no_docs):
    assert packed(no_docs) == []


def planted(groups: int, seed: int) -> dict[int, int]:
    """Lengths that fill ``groups`` sequences of 1000 exactly, three in each."""
    rng, lengths = random.Random(seed), Counter()
    for _ in range(groups):
        first = rng.randint(380, 490)
        second = rng.randint(250, 1000 - first - 250)
        lengths.update((first, second, 1000 - first - second))
    return dict(lengths)


@pytest.mark.parametrize("seed", range(3))
def test_evolution_improves_on_best_fit(spark, seed):
    lengths = planted(60, seed)
    found = packing.evolve(spark, lengths, 1000)
    held = Counter()
    for pattern, copies in found.items():
        assert packing.fill(pattern) <= 1000
        for length, times in pattern:
            held[length] += times * copies
    assert held == lengths
    alone = packing.sequences(packing.first_packing(lengths, 1000, None))
    assert 60 <= packing.sequences(found) < alone


def test_fewest_sequences_is_a_lower_bound():
    rng = random.Random(2)
    for _ in range(200):
        lengths = Counter(rng.randint(1, 20) for _ in range(rng.randint(1, 40)))
        bound = packing.fewest_sequences(lengths, 20)
        assert -(-sum(n * c for n, c in lengths.items()) // 20) <= bound
        assert bound <= packing.sequences(packing.first_packing(dict(lengths), 20, None))


def test_running_totals_of_a_key_over_many_parts(spark):
    rng = random.Random(3)
    rows = [(0 if i % 3 else i, rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key long, at long, value long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sums = running(df, "key", ["at", "value"], total=F.col("value"), n=F.lit(1)).collect()
        mixed = running(df, "key", ["at", "value"], "xor", total=F.col("value")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    expected, xors, total, count, xor = {}, {}, Counter(), Counter(), Counter()
    for row in sorted(rows):
        total[row[0]] += row[2]
        count[row[0]] += 1
        xor[row[0]] ^= row[2]
        expected[row], xors[row] = (total[row[0]], count[row[0]]), xor[row[0]]
    assert {tuple(r[:3]): tuple(r[3:]) for r in sums} == expected
    assert {tuple(r[:3]): r[3] for r in mixed} == xors
