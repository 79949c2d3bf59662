"""A byte language model by context-tree weighting, beside a word-count model on the same texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import pieces, utf8, word_hashes, written

#: Bytes of context.
DEPTH = 5
#: The most frequent words and cells, whose figures travel with the tasks; those of all others are joined.
FREQUENT_WORDS = 1 << 18
FREQUENT_CELLS = 1 << 20
#: Words and cells that a task holds before it passes on their counts.
HELD_WORDS = 1 << 21
HELD_CELLS = 1 << 21

WORD, CELL = 0, 1


def cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every byte of the texts and their ends, and where each text starts.

    A cell is a byte in the lowest eight bits, and above it the bytes before it, the nearest lowest.  A text
    is preceded by zero bytes and ends with one.
    """
    pad = b"\0" * DEPTH
    data = np.frombuffer(pad + b"".join(text + b"\0" + pad for text in texts), np.uint8)
    found = data[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        found |= data[DEPTH - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    kept, ends = np.ones(len(found), bool), np.cumsum(sizes + DEPTH)
    for back in range(1, DEPTH + 1):
        kept[ends - back] = False
    return found[kept], np.cumsum(sizes) - sizes


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for positive numbers, by Stirling's series seven steps up."""
    x = x.cast("double")
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + float(0.5 * np.log(2 * np.pi)) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))


def _above(node: Column, depth: int) -> Column:
    """The node for the nearest ``depth`` bytes of a node's context."""
    return node.bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))


def _nodes(counted: DataFrame) -> DataFrame:
    """Eight rows per cell: its node for each bit, which is the context and the byte's bits before it, and the bit."""
    each = counted.withColumn("bit", F.explode(F.array(*map(F.lit, range(8)))))
    byte = F.expr("cast(key & 255 as int)")
    prefix = F.expr("shiftleft(1, bit) | shiftright(cast(key & 255 as int), 8 - bit)").cast("long")
    one = F.expr("shiftright(cast(key & 255 as int), 7 - bit) & 1") == 1
    return each.select("key", "n", (F.col("key") - byte + prefix).alias("node"), one.alias("is_one"))


def weigh(counted: DataFrame) -> DataFrame:
    """(key, chance): log10 of the probability of each cell's byte in its context, from how often cells occur.

    ``counted`` has (key, n); n is 0 for cells to predict that never occurred.  Each of a byte's eight bits
    is predicted given the bits before it.  Every context of 0 to DEPTH bytes has a Krichevsky-Trofimov
    estimate of it; a node's weight against the longer contexts below it is its share of the probability
    that both give to the training texts.  Contexts that never occurred leave the word to the shorter ones.
    """
    zero, one, half = F.col("zero"), F.col("one"), float(np.log(2))
    own = (one + 0.5) / (zero + one + 1)
    estimate = _log_gamma(zero + 0.5) + _log_gamma(one + 0.5) - _log_gamma(zero + one + 1) - float(np.log(np.pi))
    sums = [F.sum(F.when(F.col("is_one") == bit, F.col("n")).otherwise(0)).alias(name) for bit, name in ((False, "zero"), (True, "one"))]
    deepest = _nodes(counted).groupBy("node").agg(*sums)
    levels = [written(deepest.select("node", "zero", "one", estimate.alias("mixed"), F.lit(1.0).alias("share")))]
    for depth in reversed(range(DEPTH)):
        below = levels[-1].groupBy(_above(F.col("node"), depth).alias("node"))
        level = below.agg(F.sum("zero").alias("zero"), F.sum("one").alias("one"), F.sum("mixed").alias("below"))
        level = level.withColumn("estimate", estimate)
        high, low = F.greatest("estimate", "below"), F.least("estimate", "below")
        level = level.withColumn("mixed", high + F.log1p(F.exp(low - high)) - half)
        share = F.exp(F.col("estimate") - half - F.col("mixed")).alias("share")
        levels.append(written(level.select("node", "zero", "one", "mixed", share)))
    # From the shortest context down: what the contexts so far say, and the weight left to longer ones.
    said = levels.pop().select("node", own.alias("chance"), (F.col("share") * own).alias("sum"), (1 - F.col("share")).alias("rest"))
    for depth in range(DEPTH):
        shorter = said.toDF("above", "chance", "sum", "rest")
        both = levels.pop().withColumn("above", _above(F.col("node"), depth)).join(shorter, "above")
        said = both.select(
            "node",
            F.when(zero + one > 0, F.col("sum") + F.col("rest") * own).otherwise(F.col("chance")).alias("chance"),
            (F.col("sum") + F.col("rest") * F.col("share") * own).alias("sum"),
            (F.col("rest") * (1 - F.col("share"))).alias("rest"),
        )
    bits = _nodes(counted).join(said.select("node", "chance"), "node")
    chance = F.log10(F.when(F.col("is_one"), F.col("chance")).otherwise(1 - F.col("chance")))
    return bits.groupBy("key").agg(F.sum(chance).alias("chance"))


def count_corpus(docs: DataFrame, learned: Column) -> DataFrame:
    """(kind, key, n, times): how often each word and each cell of the context tree occurs.

    ``n`` counts the rows of ``docs`` for which ``learned`` is true, ``times`` all of them; only cells are
    listed for the others.  Words are runs of anything but ASCII space, in lower case, plus one end per text; a
    word's key is its hash.  Tasks pass on sums, so frequent words cost no more than rare ones.
    """

    def rows(kind: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found, known = map(np.concatenate, zip(*held, strict=True))
        keys, times = np.unique(found, return_counts=True)
        learned_keys, counts = np.unique(found[known], return_counts=True)
        n = np.zeros(len(keys), np.int64)
        n[np.searchsorted(keys, learned_keys)] = counts
        columns = np.full(len(keys), kind, np.int32), keys.view(np.int64), n, times.astype(np.int64)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["kind", "key", "n", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {WORD: [], CELL: []}
        for batch in (piece for whole in batches for piece in pieces(whole, 4 << 20)):
            texts = [text.lower() for text in utf8(batch.column(0))]
            known = np.array(batch.column(1).to_pylist(), bool)
            words = word_hashes([w for text, is_known in zip(texts, known, strict=True) if is_known for w in (*text.split(), b"")])
            held[WORD].append((words, np.ones(len(words), bool)))
            held[CELL].append((cells(texts)[0], np.repeat(known, [len(text) + 1 for text in texts])))
            for kind, most in ((WORD, HELD_WORDS), (CELL, HELD_CELLS)):
                if sum(len(found) for found, _ in held[kind]) > most:
                    yield rows(kind, held[kind])
                    held[kind] = []
        for kind, parts in held.items():
            if parts:
                yield rows(kind, parts)

    chosen = docs.select("text", F.coalesce(learned, F.lit(False)).alias("learned"))
    counted = chosen.mapInArrow(run, "kind int, key long, n long, times long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def commonest(counted: DataFrame, column: str, most: int) -> DataFrame:
    """The rows with the highest counts in ``column``, ``most`` at most, without sorting them.

    Rows are counted by steps of a sixteenth of a doubling, and the highest steps that fit are taken whole.
    """
    step = F.floor(F.log2(column) * 16).alias("step")
    sizes = counted.where(F.col(column) > 0).groupBy(step).count().orderBy(F.desc("step")).collect()
    fitting = [r.step for r, size in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if size <= most]
    return counted.where((F.col(column) > 0) & (step >= fitting[-1])) if fitting else counted.limit(0)


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    ``score`` is the log10 probability of the text in lower case by context-tree weighting over the texts for
    which ``learned`` is true; ``base_score`` that of its words by add-one counts.  A null text is an empty one, which
    still has its end.  Repeated rows stay repeated.  Without texts to learn from, all bytes are as likely.
    """
    counts = written(count_corpus(docs, learned))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree = counts.where(F.col("kind") == CELL).select("key", "n", "times")
    chances = written(weigh(tree.select("key", "n")))
    often = commonest(tree, "times", FREQUENT_CELLS).select("key")
    likely = chances.join(often, "key").toArrow()
    frequent = commonest(words, "n", FREQUENT_WORDS).toArrow()
    order = np.argsort(keys := frequent["key"].to_numpy().view(np.uint64))
    table = likely["key"].to_numpy(), likely["chance"].to_numpy()
    scored = written(_score_rows(docs, table, keys[order], frequent["n"].to_numpy()[order]))
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    unlikely = scored.select("row", F.explode("rare_cells").alias("key")).join(chances, "key")
    unlikely = unlikely.groupBy("row").agg(F.sum("chance").alias("rare_score"))
    each = scored.join(rare, "row", "left").join(unlikely, "row", "left")
    sums = F.col("known_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return each.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (sums - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def _score_rows(docs: DataFrame, table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Scores by frequent cells and words, and the other cells and words that are still to be looked up."""
    chances = np.append(table[1], 0.0)
    logs = np.append(np.log10(counts + 1), 0.0)
    keys = np.append(keys, np.uint64(2**64 - 1))

    def listed(values: np.ndarray, chosen: np.ndarray, starts: np.ndarray) -> pa.Array:
        ends = np.append(0, np.cumsum(np.add.reduceat(chosen, starts, dtype=np.int64)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[chosen].view(np.int64)))

    def run(batch: pa.RecordBatch, places: pd.Index) -> pa.RecordBatch:
        texts = [text.lower() for text in utf8(batch.column(2))]
        split = [(*text.split(), b"") for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        starts = np.cumsum(sizes) - sizes
        hashes = word_hashes([word for words in split for word in words])
        at = np.searchsorted(keys[:-1], hashes)
        known = keys[at] == hashes
        found, firsts = cells(texts)
        place = places.get_indexer(found.view(np.int64))
        columns = [
            pa.array(sizes),
            pa.array(np.add.reduceat(known, starts, dtype=np.int64)),
            pa.array(np.add.reduceat(np.where(known, logs[at], 0.0), starts)),
            listed(hashes, ~known, starts),
            pa.array(np.add.reduceat(chances[place], firsts)),
            listed(found, place < 0, firsts),
        ]
        names = ["row", "doc_id", "n_tokens", "known", "known_sum", "rare", "score", "rare_cells"]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    def run_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = pd.Index(table[0])
        for batch in batches:
            for piece in pieces(batch, 4 << 20):
                yield run(piece, places)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = "row long, doc_id long, n_tokens long, known long, known_sum double, rare array<long>, score double, rare_cells array<long>"
    return rows.mapInArrow(run_all, schema)
