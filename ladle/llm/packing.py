"""Documents packed into as few token sequences as possible, by a grouping genetic algorithm.

Pieces of equal length can take each other's place, so a packing is a table of patterns, the lengths
that share a sequence, each with a number of copies.  It has a few thousand rows at most, whatever the
number of documents.  Islands, one per task, evolve packings of all pieces: a child takes whole
well-filled sequences from one parent and what still fits of the other, and pieces left over go where
they fit best.  After each epoch the best packing of every island moves on to the next one.
"""

from __future__ import annotations

import bisect
import json
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm.bpe import SPLIT_PATTERN, Vocabulary
from ladle.llm.running import running
from ladle.llm.words import checkpointed, map_batches, utf8, written

SEQUENCE_TOKENS = 2048
ISLANDS, PACKINGS_PER_ISLAND = 8, 6
EPOCHS, CHILDREN_PER_EPOCH = 4, 30
#: The share of a parent's well-filled patterns that a child takes first, and the largest share of the other
#: parent's least filled ones that it takes apart.
INJECTED, OPENED = 0.1, 0.3

#: The lengths in one sequence with how often each occurs there, longest first; and the copies of each pattern.
Pattern = tuple[tuple[int, int], ...]
Packing = dict[Pattern, int]


def fill(pattern: Pattern) -> int:
    """The tokens in one sequence of a pattern."""
    return sum(length * times for length, times in pattern)


def sequences(packing: Packing) -> int:
    return sum(packing.values())


def _quality(packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better; of as many, those that leave their room in one place."""
    return sequences(packing), -sum(fill(p) ** 2 * copies for p, copies in packing.items())


def best_fit(kept: Packing, loose: dict[int, int], order: list[int], capacity: int) -> Packing:
    """``kept`` with all loose pieces (copies by length), each in the fullest sequence that still takes it.

    Lengths are placed in the given order, and all copies of a length at once.
    """
    packing = Counter(kept)
    rooms: dict[int, list[Pattern]] = defaultdict(list)
    for pattern in packing:
        rooms[capacity - fill(pattern)].append(pattern)
    sizes = sorted(rooms)
    for length in order:
        left = loose[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                room, pattern, free = capacity, (), left
            else:
                room = sizes[at]
                pattern = rooms[room].pop()
                free = packing.pop(pattern, 0)
                if not rooms[room]:
                    del rooms[room], sizes[at]
            times = min(room // length, left)
            used = min(free, left // times)
            left -= used * times
            grown = Counter(dict(pattern))
            grown[length] += times
            for changed, copies in ((tuple(sorted(grown.items(), reverse=True)), used), (pattern, free - used)):
                if copies and changed:
                    rest = capacity - fill(changed)
                    if changed not in packing:
                        if rest not in rooms:
                            bisect.insort(sizes, rest)
                        rooms[rest].append(changed)
                    packing[changed] += copies
    return dict(packing)


def fewest_sequences(pieces: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence never share one.  For each least length, those too long to take such a piece
    stand alone, and the others must hold all tokens of the pieces from that length on.
    """
    copies = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.items():
        copies[length] += count
    tokens = np.cumsum(copies * np.arange(capacity + 1))
    count = np.cumsum(copies)
    least = np.arange(capacity // 2 + 1)
    alone = count[-1] - count[capacity - least]
    held = tokens[capacity - least] - np.where(least, tokens[np.maximum(least, 1) - 1], 0)
    large = count[-1] - count[capacity // 2]
    return int(np.maximum(alone + -(-held // capacity), large).max())


def crossover(giver: Packing, taker: Packing, pieces: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    """A packing with well-filled sequences of the giver, those of the taker that then still fit, and the rest best-fitted."""
    left, child = dict(pieces), Counter()

    def keep(pattern: Pattern, copies: int) -> None:
        copies = min(copies, *(left[length] // times for length, times in pattern))
        if copies:
            child[pattern] += copies
            for length, times in pattern:
                left[length] -= copies * times

    ranked = sorted(giver, key=fill, reverse=True)
    for pattern in ranked[: 1 + len(ranked) // 2]:
        if rng.random() < INJECTED:
            keep(pattern, giver[pattern])
    ranked = sorted(taker, key=lambda p: fill(p) * rng.uniform(0.97, 1), reverse=True)
    opened = max(1, int(len(ranked) * rng.uniform(0, OPENED)))
    for pattern in ranked[:-opened]:
        keep(pattern, taker[pattern])
    return best_fit(child, left, sorted(left, reverse=True), capacity)


def first_packing(pieces: dict[int, int], capacity: int, rng: random.Random | None) -> Packing:
    """All pieces best-fitted from the longest on, in a somewhat shuffled order if there is a random source."""
    least = rng.uniform(0.7, 1) if rng else 1
    order = sorted(pieces, key=lambda length: length * (rng.uniform(least, 1) if rng else 1), reverse=True)
    return best_fit({}, pieces, order, capacity)


def _evolve(island: int, epoch: int, settlers: list[Packing], pieces: dict[int, int], capacity: int, bound: int) -> list[Packing]:
    """The best packings of an island after an epoch, best first."""
    rng = random.Random(island * 1_000 + epoch)
    alive = settlers or [first_packing(pieces, capacity, None)]
    while len(alive) < PACKINGS_PER_ISLAND and sequences(min(alive, key=_quality)) > bound:
        alive.append(first_packing(pieces, capacity, rng))
    alive.sort(key=_quality)
    for _ in range(CHILDREN_PER_EPOCH):
        if sequences(alive[0]) <= bound or len(alive) < 2:
            break
        giver, taker = rng.sample(alive, 2)
        child = crossover(giver, taker, pieces, capacity, rng)
        if child not in alive:
            alive = sorted([*alive, child], key=_quality)[:PACKINGS_PER_ISLAND]
    return alive


def _epoch(epoch: int, pieces: dict[int, int], capacity: int, bound: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """What an island does in an epoch: its packings evolve, and a copy of the best one moves to the next island."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        island = int(group["island"].iloc[0])
        told = [json.loads(text) for text in sorted(group["packing"].dropna())]
        settlers = [{tuple(map(tuple, pattern)): copies for pattern, copies in one} for one in told]
        alive = _evolve(island, epoch, settlers, pieces, capacity, bound)
        homes = [*((island, one) for one in alive), ((island + 1) % ISLANDS, alive[0])]
        rows = [(home, json.dumps(list(one.items())), sequences(one)) for home, one in homes]
        return pd.DataFrame(rows, columns=["island", "packing", "sequences"])

    return run


def evolve(spark: SparkSession, pieces: dict[int, int], capacity: int = SEQUENCE_TOKENS, epochs: int = EPOCHS) -> Packing:
    """The best packing found for pieces, given as copies by length; no more lengths than ``capacity`` are possible.

    Evolution ends early once a packing has no more sequences than any must have.
    """
    if not pieces:
        return {}
    bound = fewest_sequences(pieces, capacity)
    population = spark.range(ISLANDS).selectExpr("int(id) AS island", "string(null) AS packing", "0L AS sequences")
    for epoch in range(epochs):
        islands = population.repartition(ISLANDS, "island").groupBy("island")
        population = checkpointed(islands.applyInPandas(_epoch(epoch, pieces, capacity, bound), population.schema))
        if population.agg(F.min("sequences")).first()[0] <= bound:
            break
    best = population.orderBy("sequences", "packing").first()["packing"]
    return {tuple(map(tuple, pattern)): copies for pattern, copies in json.loads(best)}


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document: its token ids and an end, cut where longer than ``capacity``.

    All pieces but the first are full then.  ``ids`` are packed as little-endian 32-bit integers.  A null text is
    empty and has the end alone.  The strings of special tokens are ordinary text.
    """
    ranks, encoder = vocabulary.ids, []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoder:
            encoder.append(tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
        rows, pieces, starts, lengths, ids = [], [], [], [], []
        for row, text in enumerate(utf8(batch.column(1))):
            tokens = np.array([*encoder[0].encode_ordinary(text.decode()), end_id], "<u4")
            ends = np.arange((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity).tolist()
            for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                lengths.append(end - start)
                ids.append(tokens[start:end].tobytes())
        own = batch.column(0).take(pa.array(rows, pa.int64()))
        arrays = [own, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), run, schema, 2 << 20)


def _places(packing: Packing) -> tuple[np.ndarray, ...]:
    """(length, first, sequence, offset, times): where the pieces of a length go, from number ``first`` of that length on."""
    rows, given, sequence = [], Counter(), 0
    for pattern, copies in packing.items():
        offset = 0
        for length, times in pattern:
            rows.append((length, given[length], sequence, offset, times))
            given[length] += copies * times
            offset += length * times
        sequence += copies
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that each goes to, and its offset there.

    Needs a ``length`` from 1 to ``capacity`` per row and keeps all other columns.  Sequences are numbered from 0
    and have no gaps.  The driver sees only the number of pieces per length.
    """
    pieces = written(pieces)
    counts = dict(map(tuple, pieces.groupBy("length").count().collect()))
    lengths, firsts, starts, offsets, times = _places(evolve(pieces.sparkSession, counts, capacity))
    others = [c for c in pieces.columns if c != "length"]
    numbered = running(pieces, "length", others, number=F.lit(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = lengths << 44 | firsts
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            place = np.searchsorted(keys, length << 44 | number - 1, "right") - 1
            down, along = np.divmod(number - 1 - firsts[place], times[place])
            own = [batch.column(name) for name in (*others, "length")]
            found = [pa.array(starts[place] + down), pa.array(offsets[place] + along * length)]
            yield pa.RecordBatch.from_arrays([*own, *found], [*others, "length", "sequence_id", "offset"])

    schema = numbered.select(*others, "length", F.col("number").alias("sequence_id"), F.col("number").alias("offset")).schema
    return numbered.mapInArrow(run, schema).select(*pieces.columns, "sequence_id", "offset")
