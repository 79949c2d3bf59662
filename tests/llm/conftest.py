"""Small documents made up for the tests, with the odd rows that crawled tables hold."""

from __future__ import annotations

import random

import pytest

WORDS = ["the", "of", "and", "Ähre", "été", "niño", "river", "stone", "light", "machine", "paper", "winter", "seven", "glass"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, fingerprint string, mark long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(40)}" for _ in range(words))


def rows_of(texts) -> list[tuple]:
    return [(doc_id, text, "en", "s", 0, 0.5, "f", 1) for doc_id, text in texts]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): copies, near copies, shared lines, repeated rows, nulls, empty and long texts."""
    rng = random.Random(7)
    lines = [sentence(rng, 15) for _ in range(12)]
    texts = ["\n".join(rng.sample(lines, 3) + [sentence(rng, 20)]) for _ in range(30)]
    found = list(enumerate(texts))
    found += [(40, texts[3]), (41, texts[3] + " end"), (42, texts[3].replace("the", "a", 1)), (43, texts[5].upper())]
    found += [(50, None), (51, None), (52, ""), (53, " \n\t\n"), (54, "a\na\na\na\nb"), (55, "...\x1c 12 　x")]
    found += [(60, " ".join([texts[1]] * 40)), (61, "x" * 20_000), (None, texts[7]), (None, None), (2, texts[2]), (2, texts[9])]
    return found


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    return spark.createDataFrame(rows_of(odd_texts), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
