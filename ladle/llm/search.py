"""Ranked search for many query texts at once, over an inverted index kept in blocks of documents.

The index holds the posting list of every term in each block.  A search joins the queries' terms to it and
ranks each block on its own.  There, a sparse table over the posting lists tells the largest impact of a term
in any interval of documents; the sum over a query's terms bounds every score in it.  Intervals are taken best
first and split at their document of largest impact, which is scored, until no bound can enter the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.words import map_batches, utf8, word_hashes, written

#: Bytes that belong to terms, in lower case; all others part them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Terms, with repeats, after which a block of the index is full.
BLOCK_TERMS = 1 << 21
#: Queries that one task ranks at once, and intervals that it splits at once.
QUERIES_AT_ONCE, INTERVALS_AT_ONCE = 1000, 64

INDEX = "block long, term long, documents long, terms long, places binary, counts binary"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits, in lower case, and all other characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per stretch of an array that ends at ``ends``."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _block(block: int, ids: list[int], hashed: list[np.ndarray]) -> pa.RecordBatch:
    """The index rows of a block: one of its documents in order of id, without a term, and one per term."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    lengths = np.array([len(hashed[i]) for i in order], np.int64)
    found, term = np.unique(np.concatenate([hashed[i] for i in order]), return_inverse=True)
    keys, counts = np.unique(term * len(order) + np.repeat(np.arange(len(order)), lengths), return_counts=True)
    term, places = np.divmod(keys, len(order))
    ends = np.flatnonzero(np.append(term[1:] != term[:-1], True)) + 1
    own, sizes = pa.array([None], pa.int64()), np.diff(np.append(0, ends))
    head = [pa.array([block]), own, pa.array([len(order)]), pa.array([int(lengths.sum())])]
    head += [pa.array([np.array(ids, np.int64)[order].tobytes()]), pa.array([lengths.tobytes()])]
    rows = [pa.array(np.full(len(ends), block)), pa.array(found.view(np.int64)), pa.array(sizes), pa.array(np.add.reduceat(counts, ends - sizes))]
    rows += [_packed(values.astype(np.int32), ends) for values in (places, counts)]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in zip(head, rows, strict=True)], INDEX.replace(",", "").split()[::2])


def build_index(docs: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The inverted index of all documents that have a doc_id and a term, written as a table; see ``INDEX``.

    A term's row holds the places in the block where it occurs, and how often; ``documents`` is their number.
    The row without a term holds the block's doc_ids, by which places count, and their numbers of terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, size, ids, hashed = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                found = word_hashes(terms(text))
                if len(found):
                    ids.append(doc_id)
                    hashed.append(found)
                    size += len(found)
                if size >= block_terms:
                    yield _block(part << 32 | blocks, ids, hashed)
                    blocks, size, ids, hashed = blocks + 1, 0, [], []
        if ids:
            yield _block(part << 32 | blocks, ids, hashed)

    return written(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, INDEX))


class Block:
    """The posting lists of some terms in one block, ready for ranking."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, postings: pd.DataFrame, documents: int, all_terms: int):
        self.doc_ids = doc_ids
        self.size = len(doc_ids)
        places = [np.frombuffer(p, np.int32) for p in postings["places"]]
        self.ends = np.cumsum([0, *map(len, places)])
        place = np.concatenate(places).astype(np.int64)
        times = np.frombuffer(b"".join(postings["counts"]), np.int32).astype(np.int64)
        weight = np.repeat(postings["weight"].to_numpy(np.int64), np.diff(self.ends))
        norm = 10 + 90 * lengths * documents // all_terms
        self.impact = np.append(weight * (1_000_000_000 * times // (1000 * times + 8 * norm[place])), 0)
        #: Where each posting stands when all are ordered by term, then place.
        self.keys = np.repeat(np.arange(len(places)), np.diff(self.ends)) * self.size + place
        self.place = np.append(place, 0)
        # Row k of the sparse table tells the posting of largest impact among the 2^k from each one on.
        self.largest = np.zeros((int(np.diff(self.ends).max()).bit_length(), len(place)), np.int32)
        self.largest[0] = np.arange(len(place))
        for level in range(1, len(self.largest)):
            step = 1 << level - 1
            a, b = self.largest[level - 1, :-step], self.largest[level - 1, step:]
            self.largest[level, :-step] = np.where(self.impact[a] >= self.impact[b], a, b)

    def peaks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of largest impact between ``start`` and ``end``, or the last one, of no impact, where there is none."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = len(self.keys) - 1
        a = self.largest[level, np.minimum(start, last)]
        b = self.largest[level, np.clip(end - (1 << level), 0, last)]
        return np.where(size > 0, np.where(self.impact[a] >= self.impact[b], a, b), last + 1)

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the ``k`` best documents for a query's terms; of equal scores the smaller doc_id."""
        start, end = self.ends[terms][None, :], self.ends[terms + 1][None, :]
        peak = self.peaks(start, end)
        bound = self.impact[peak].sum(1)
        top, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(bound) and bound.any():
            order = np.argsort(-bound, kind="stable")
            now, later = order[:INTERVALS_AT_ONCE], order[INTERVALS_AT_ONCE:]
            peaks = peak[now]
            split = self.place[peaks[np.arange(len(now)), self.impact[peaks].argmax(1)]]
            cut = np.searchsorted(self.keys, terms * self.size + split[:, None])
            held = (cut < end[now]) & (self.place[cut] == split[:, None])
            top = np.append(top, split)
            scores = np.append(scores, np.where(held, self.impact[cut], 0).sum(1))
            first = np.lexsort((top, -scores))[:k]
            top, scores = top[first], scores[first]
            start = np.concatenate((start[later], start[now], cut + held))
            end = np.concatenate((end[later], cut, end[now]))
            halves = self.peaks(start[len(later) :], end[len(later) :])
            peak = np.concatenate((peak[later], halves))
            bound = np.append(bound[later], self.impact[halves].sum(1))
            # An interval stays if it can hold a better document, or an equal one with a smaller doc_id.
            low, last = (scores[-1], top[-1]) if len(top) == k else (0, -1)
            stays = bound > low
            if (ties := np.flatnonzero((bound == low) & (low > 0))).size:
                stays[ties] = np.where(end[ties] > start[ties], self.place[start[ties]], last).min(1) < last
            start, end, peak, bound = start[stays], end[stays], peak[stays], bound[stays]
        return self.doc_ids[top], scores


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of an index for every query (item_id, text).

    A term's weight falls with the share of documents that hold it, and its impact grows with its occurrences
    relative to the document's length.  Documents that share no weighty term with a query have score 0 and are
    left out.  Equal scores are ranked by doc_id.  Queries without an id or a term find nothing; the texts of
    queries that share an id count as one.
    """
    documents, all_terms = (n or 0 for n in index.where("term is null").agg(F.sum("documents"), F.sum("terms")).first())
    queries = queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    groups = queries.distinct().count() // QUERIES_AT_ONCE + 1

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(word_hashes(terms(text))).view(np.int64) for text in utf8(batch.column(1))]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = pa.array(np.concatenate(found) if found else np.empty(0, np.int64))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), term], ["item_id", "term"])

    wanted = map_batches(queries, split, "item_id long, term long").distinct()
    grouped = wanted.groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("queries"))
    wanted = written(grouped.agg(F.collect_list("item_id").alias("items")))
    held = index.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("held"))
    ratio = (F.lit(documents) * 2 + 2) / (F.col("held") * 2 + 1)
    weighed = wanted.join(held.select("term", F.floor(F.log(ratio.cast("double")) * 1000).alias("weight")), "term")
    postings = index.join(weighed, "term").select("block", "queries", "places", "counts", "weight", "items")
    heads = index.where("term is null").select("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("queries"), "places", "counts")

    def rank(block: pd.DataFrame) -> pd.DataFrame:
        head = block["items"].isna()
        postings = block[~head]
        found = []
        if len(postings):
            doc_ids, lengths = (np.frombuffer(block.loc[head, c].iloc[0], np.int64) for c in ("places", "counts"))
            lists = Block(doc_ids, lengths, postings, documents, all_terms)
            items = np.concatenate(postings["items"].to_list())
            term = np.repeat(np.arange(len(postings)), postings["items"].map(len))
            order = np.argsort(items, kind="stable")
            names, starts = np.unique(items[order], return_index=True)
            for name, own in zip(names, np.split(term[order], starts[1:]), strict=True):
                best, scores = lists.best(own, k)
                found.append(pd.DataFrame({"item_id": name, "doc_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype="int64")

    ranked = postings.unionByName(heads, allowMissingColumns=True).groupBy("block", "queries")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = ranked.applyInPandas(rank, "item_id long, doc_id long, score long").withColumn("rank", F.row_number().over(by_score))
    return best.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
