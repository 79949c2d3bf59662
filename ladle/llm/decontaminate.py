"""Benchmark items in training texts, found by shared q-grams and confirmed by alignment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import map_batches, utf8

#: Edits allowed per character of an item.
EDIT_RATE = 0.05
#: Characters in a q-gram, and the shortest items looked for by them: an item with all edits it may have still
#: shares one q-gram at least.
Q_SIZES = ((16, 64), (8, 8), (4, 4), (2, 2), (1, 1))
#: Shorter items must stand as words of their own.
MIN_INNER_CHARS = 8
#: Characters of items that one pass over the texts looks for.
BLOCK_CHARS = 2_000_000

_SPACES = np.zeros(128, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_TABLE_BITS = 22


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a text in lower case with single spaces, and where each stood in the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le"), np.uint32)
    space = _SPACES[np.minimum(codes, 127)] & (codes < 127)
    kept = np.flatnonzero(~space | np.append(False, ~space[:-1])[: len(space)])
    return np.where(space, np.uint32(32), codes)[kept], kept


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """One hash per run of ``q`` neighbouring code points; ``q`` is a power of two."""
    hashes = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < q and len(hashes) > step:
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        step *= 2
    return hashes if step == q else hashes[:0]


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, end) of the best match of a whole item that starts anywhere in the text's first part.

    The text is as long as the item and the band is wide: only diagonals inside it are looked at.
    """
    width = len(text) - len(item) + 1
    shifts = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, code in enumerate(item):
        moved = row + (text[i : i + width] != code)
        moved[:-1] = np.minimum(moved[:-1], row[1:] + 1)
        row = np.minimum.accumulate(moved - shifts) + shifts
    best = int(row.argmin())
    return int(row[best]), len(item) + best


class ItemIndex:
    """The q-grams of a block of benchmark items, by hash."""

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], q: int):
        self.q = q
        self.ids, self.codes = zip(*items, strict=True)
        hashes = [grams(codes, q) for codes in self.codes]
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True
        lengths = np.array([len(codes) for codes in self.codes])
        self.budget = (EDIT_RATE * lengths).astype(np.int64)
        self.least = lengths - q + 1 - q * self.budget

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every match within an item's edit budget."""
        found = grams(codes, self.q)
        at = np.flatnonzero(self.table[found >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(self.hashes, found[at], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, times) - self.place[entry] + len(codes)
        # Bands are twice as wide as their distance, so a match's diagonals all lie in one of them.
        step = self.budget[item] + 1
        band = diagonal // step
        keys = np.concatenate((item << 40 | band, item << 40 | band - 1))
        keys, counts = np.unique(keys, return_counts=True)
        seen = set()
        for key in keys[counts >= self.least[keys >> 40]].tolist():
            i, start = key >> 40, (key & (1 << 40) - 1) * int(self.budget[key >> 40] + 1) - len(codes)
            match = self._confirm(i, codes, start)
            if match and match not in seen and self._stands_alone(codes, *match[:3]):
                seen.add(match)
                yield match

    def _stands_alone(self, codes: np.ndarray, i: int, start: int, end: int) -> bool:
        """False for a short item inside a longer word."""
        around = [*codes[max(0, start - 1) : start], *codes[end : end + 1]]
        return len(self.codes[i]) >= MIN_INNER_CHARS or not any(chr(code).isalnum() for code in around)

    def _confirm(self, i: int, codes: np.ndarray, start: int) -> tuple[int, int, int, int] | None:
        item, budget = self.codes[i], int(self.budget[i])
        start, end = start - budget, start + 3 * budget + 2 + len(item)
        text = np.zeros(end - start, np.uint32)
        text[max(0, -start) : max(0, len(codes) - start)] = codes[max(0, start) : max(0, end)]
        edits, stop = align(item, text)
        if edits > budget:
            return None
        room = min(len(item) + budget, stop)
        back = np.zeros(len(item) + 2 * budget + 1, np.uint32)
        back[:room] = text[stop - room : stop][::-1]
        length = self._length_back(item[::-1], back, edits)
        return i, start + stop - length, start + stop, edits

    @staticmethod
    def _length_back(item: np.ndarray, text: np.ndarray, edits: int) -> int:
        """How much of a text, from its start, matches the whole item with so many edits."""
        if not edits:
            return len(item)
        row = np.arange(len(text) + 1)
        shifts = row.copy()
        for i, code in enumerate(item):
            moved = np.minimum(row[1:] + 1, row[:-1] + (text != code))
            row = np.minimum.accumulate(np.append(i + 1, moved) - shifts) + shifts
        return int(np.abs(np.where(row <= edits, shifts - len(item), len(text))).argmin())


def _indexes(items: list[tuple[int, np.ndarray]]) -> list[ItemIndex]:
    by_q: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item in items:
        by_q.setdefault(next(q for q, least in Q_SIZES if len(item[1]) >= least), []).append(item)
    return [ItemIndex(found, q) for q, found in by_q.items()]


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[ItemIndex]]:
    """The items (item_id, text) in blocks of bounded size; null and empty texts are left out."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        codes, _ = fold(text.strip(" \t\n\v\f\r"))
        if not len(codes):
            continue
        if block and size + len(codes) > block_chars:
            yield _indexes(block)
            block, size = [], 0
        block.append((item_id, codes))
        size += len(codes)
    if block:
        yield _indexes(block)


def find_items(docs: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, start, end, edits) of every benchmark item that a text repeats.

    An item counts as repeated if the text holds all of it within its edit budget, letter case and the
    amount of space aside; ``start`` and ``end`` are code points of the text.  A match with k edits keeps
    at least n + 1 - q - kq of an item's q-grams on neighbouring diagonals: bands with fewer are passed over, the
    others are aligned.  Items under eight characters must match exactly, as words of their own.  Items are
    looked for in blocks of bounded size, one pass over the texts each.
    Null texts repeat nothing; repeated rows of either table don't repeat a match.
    """
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for indexes in item_blocks(items, block_chars):
        found = found.union(map_batches(docs.select("doc_id", "text"), _searcher(indexes), schema, 1 << 20))
    return found.distinct()


def _searcher(indexes: list[ItemIndex]):
    names = ["doc_id", "item_id", "start", "end", "edits"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            codes, places = fold(text.decode())
            for index in indexes:
                for i, start, end, edits in index.search(codes):
                    first, last = max(start, 0), min(end, len(places)) - 1
                    rows.append((doc_id, index.ids[i], int(places[first]), int(places[last]) + 1, edits))
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names)

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark item of eight characters or more.

    Shorter ones, a single word mostly, stand in many texts by chance.
    Rows sharing a doc_id stay or go together; rows without a doc_id are judged as one document.
    """
    items = items.where(F.length(F.trim("text")) >= MIN_INNER_CHARS)
    leaks = find_items(docs, items).select(F.col("doc_id").alias("_leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leak_id"]), "left_anti")
