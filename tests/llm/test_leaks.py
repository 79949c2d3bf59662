"""Benchmark items of every length against plain alignment; items and texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ladle.llm import decontaminate
from tests.llm.conftest import SCHEMA, rows_of

LETTERS = "abcdefghijklmnop "


def fewest_edits(item: str, text: str) -> int:
    """Of the item against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


@pytest.mark.parametrize("size", [8, 20, 39, 42, 47, 60, 63, 64, 80, 100])
def test_all_allowed_edits_spread_out(size):
    rng = random.Random(size)
    allowed = int(decontaminate.EDIT_RATE * size)
    for _ in range(30):
        item = "".join(rng.choices(LETTERS[:-1], k=size))
        edited = list(item)
        for i in range(allowed + rng.randrange(2)):
            place = (2 * i + 1) * size // (2 * allowed + 2)
            edited[place] = rng.choice(["", "z", "zz"]) if i % 2 else "z"
        text = "".join(rng.choices(LETTERS[:-1], k=50)) + "".join(edited) + "".join(rng.choices(LETTERS[:-1], k=50))
        (index,) = decontaminate._indexes([(1, decontaminate.fold(item)[0])])
        found = list(index.search(decontaminate.fold(text)[0]))
        assert bool(found) == (fewest_edits(item, text) <= allowed)


def test_short_items_are_whole_words(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "42"), (3, "x"), (4, " "), (5, None), (6, "as it is")], "item_id long, text string")
    texts = ["It is PARIS.", "comparison", "parish 142", "42, x", "", "x42", "As  it\nis"]
    docs = spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA)
    found = decontaminate.find_items(docs, items).select("doc_id", "item_id", "edits").collect()
    assert {tuple(r) for r in found} == {(0, 1, 0), (3, 2, 0), (3, 3, 0), (6, 6, 0)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == set(range(6))
