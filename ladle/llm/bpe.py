"""Byte-level BPE by replaying the merges of a given vocabulary over all words of many texts at once."""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ladle.llm.words import map_batches, utf8

#: How rank files of this kind cut a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a task remembers.
REMEMBERED_WORDS = 200_000

_NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Token ids by bytes, and every pair of tokens that merges into a third one."""

    ids: dict[bytes, int]
    pairs: np.ndarray
    merged: np.ndarray

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a rank file: on each line a token in base64 and its id, which is also its merge rank."""
        with open(path, "rb") as lines:
            ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        splits = ((t[:i], t[i:], rank) for t, rank in ids.items() for i in range(1, len(t)))
        found = sorted((ids[a] << 32 | ids[b], rank) for a, b, rank in splits if a in ids and b in ids)
        pairs, merged = zip(*found, strict=True)
        return Vocabulary(ids, np.array(pairs, np.int64), np.array(merged, np.int64))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or a huge number for pairs that don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)


def replay(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """The token ids of each word, packed as little-endian 32-bit integers.

    All words lie in one array of tokens.  An index from merge to positions yields the merges in rank
    order; each is applied at all its positions, and only the pairs beside them are looked up again.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    first = np.array([vocabulary.ids[bytes([b])] for b in range(256)], np.int64)
    tokens = first[np.frombuffer(b"".join(words), np.uint8)]
    size = len(tokens)
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    after[ends - 1], before[ends - lengths] = size, -1
    tokens = np.append(tokens, -1)  # what follows the last token of a word
    merge = np.full(size + 1, _NONE)  # by position: what the token there becomes with its neighbour
    index: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def look_up(at: np.ndarray) -> None:
        found = np.where(after[at] < size, vocabulary.merge_of(tokens[at], tokens[after[at]]), _NONE)
        merge[at] = found
        at, found = at[found < _NONE], found[found < _NONE]
        if not len(at):
            return
        order = np.argsort(found, kind="stable")
        at, found = at[order], found[order]
        cuts = np.flatnonzero(np.diff(found)) + 1
        starts = [0, *cuts.tolist()]
        for start, end, rank in zip(starts, [*starts[1:], len(at)], found[starts].tolist(), strict=True):
            if rank not in index:
                index[rank] = []
                heapq.heappush(ranks, rank)
            index[rank].append(at[start:end])

    look_up(np.arange(size))
    while ranks:
        rank = heapq.heappop(ranks)
        listed = index.pop(rank)
        at = listed[0] if len(listed) == 1 else np.unique(np.concatenate(listed))
        at = at[merge[at] == rank]
        if len(at) > 1:
            at = _leftmost(at, after)
        if not len(at):
            continue
        gone = after[at]
        tokens[at] = rank
        merge[gone] = _NONE
        tokens[gone] = -1
        after[at] = after[gone]
        follows = after[at] < size
        before[after[at][follows]] = at[follows]
        left = before[at]
        look_up(np.concatenate((left[left >= 0], at)) if len(at) == 1 else np.union1d(left[left >= 0], at))
    kept = tokens[:-1] >= 0
    packed = tokens[:-1][kept].astype("<u4").tobytes()
    stops = (np.cumsum(kept)[ends - 1] * 4).tolist()
    return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap their neighbour, every other one from the left."""
    touches = np.append(False, after[at[:-1]] == at[1:])
    if not touches.any():
        return at
    places = np.arange(len(at))
    starts = np.maximum.accumulate(np.where(touches, 0, places))
    return at[(places - starts) % 2 == 0]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the text's token ids, packed as little-endian 32-bit integers.

    Each match of the split pattern is encoded separately, without special tokens.  A null text counts
    as empty and has no ids.  The vocabulary, a few megabytes at any input size, travels with the tasks.
    """
    split = regex.compile(SPLIT_PATTERN).findall
    known: dict[str, bytes] = {}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [split(text.decode()) for text in utf8(batch.column(1))]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list(set().union(*texts).difference(known))
        ids, raw = vocabulary.ids, [word.encode() for word in new]
        known.update((w, ids[r].to_bytes(4, "little")) for w, r in zip(new, raw, strict=True) if r in ids)
        rest = [(w, r) for w, r in zip(new, raw, strict=True) if r not in ids]
        if rest:
            known.update(zip((w for w, _ in rest), replay(vocabulary, [r for _, r in rest]), strict=True))
        packed = pa.array([b"".join(map(known.__getitem__, words)) for words in texts], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, ids binary", 2 << 20)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, decoded) per row of ``encoded``: the bytes that its ids stand for; null ids give none."""
    tokens: dict[int, bytes] = {}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not tokens:
            tokens.update((rank, token) for token, rank in vocabulary.ids.items())
        rows = (np.frombuffer(ids, "<u4").tolist() for ids in utf8(batch.column(1)))
        decoded = pa.array([b"".join(map(tokens.__getitem__, ids)) for ids in rows], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, decoded binary")
