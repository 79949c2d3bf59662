"""Word spans that an earlier document holds too, found on a compacted de Bruijn graph of the corpus.

Every run of SPAN_WORDS words is an edge of the graph, from its first words to its last ones.  Edges that
follow each other and share their mark, the smallest hash among their short word groups, are compacted
into one path.  A path that looks the same wherever its mark occurs doesn't branch and is settled as a
whole; only the edges of branching paths are compared one by one.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import combine, map_batches, utf8, word_hashes, written

SPAN_WORDS = 13
#: Words in the groups whose smallest hash marks an edge.
MARK_WORDS = 5

_PLACE = "doc_id long, text_key int, place int, size int"


def compact(hashes: np.ndarray, lengths: np.ndarray, span_words: int) -> tuple[np.ndarray, ...]:
    """(mark, path, text, place, size) of the paths of many texts, whose words lie one after another.

    A path has ``size`` edges from word ``place`` of its text on, and ``path`` is a hash of all its words.  Its
    edges all hold the mark, so the first and the last of them cover every word.
    """
    edges = combine(hashes, span_words)
    if not len(edges):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    groups = combine(hashes, MARK_WORDS)
    views = np.lib.stride_tricks.sliding_window_view(groups, span_words - MARK_WORDS + 1)
    lowest = views.argmin(1) + np.arange(len(edges))
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(edges)]
    crosses = np.arange(len(edges)) + span_words > ends[text]
    cuts = np.append(True, (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])) | crosses
    bounds = np.append(np.flatnonzero(cuts), len(edges))
    inside = ~crosses[bounds[:-1]]
    starts, sizes = bounds[:-1][inside], np.diff(bounds)[inside]
    path = combine(np.stack((edges[starts], edges[starts + sizes - 1], sizes.astype(np.uint64)), 1).ravel(), 3)[::3]
    own = text[starts]
    return groups[lowest[starts]], path, own, starts - (ends - lengths)[own], sizes


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash("text").alias("text_key"), "text")


def paths(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """(mark, path, doc_id, text_key, place, size) of every text's paths; see ``compact``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [text.split() for text in utf8(batch.column(2))]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        mark, path, text, place, size = compact(word_hashes(list(chain.from_iterable(words))), lengths, span_words)
        rows = pa.array(text)
        hashed = [pa.array(x.astype(np.uint64).view(np.int64)) for x in (mark, path)]
        own = [batch.column(i).take(rows) for i in range(2)]
        counts = [pa.array(x.astype(np.int32)) for x in (place, size)]
        return pa.RecordBatch.from_arrays([*hashed, *own, *counts], ["mark", "path", "doc_id", "text_key", "place", "size"])

    return map_batches(_keyed(docs).where("doc_id is not null"), run, f"mark long, path long, {_PLACE}")


def _edges(docs: DataFrame, branching: DataFrame, span_words: int) -> DataFrame:
    """(edge, mark, doc_id, text_key, place, size 1) for each edge of the branching paths."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, edges, marks, places = [], [], [], []
        for row, (text, spans) in enumerate(zip(utf8(batch.column(2)), batch.column(3).to_pylist(), strict=True)):
            all_edges = combine(word_hashes(text.split()), span_words).view(np.int64)
            at = np.concatenate([np.arange(s["place"], s["place"] + s["size"]) for s in spans])
            rows.append(np.full(len(at), row))
            edges.append(all_edges[at])
            marks.append(np.repeat([s["mark"] for s in spans], [s["size"] for s in spans]))
            places.append(at.astype(np.int32))
        joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (rows, edges, marks, places)]
        own = [batch.column(i).take(pa.array(joined[0])) for i in range(2)]
        ones = np.ones(len(joined[0]), np.int32)
        arrays = [pa.array(joined[1]), pa.array(joined[2]), *own, pa.array(joined[3].astype(np.int32)), pa.array(ones)]
        return pa.RecordBatch.from_arrays(arrays, ["edge", "mark", "doc_id", "text_key", "place", "size"])

    spans = branching.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("mark", "place", "size")).alias("spans"))
    return map_batches(_keyed(docs).join(spans, ["doc_id", "text_key"]), run, f"edge long, mark long, {_PLACE}")


def repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, text_key, place, size): edges, ``size`` in a row, that start in a smaller doc_id too."""
    found = paths(docs, span_words)
    seen = found.groupBy("mark").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        (F.min("path") < F.max("path")).alias("branches"),
    )
    # Both joins meet a written table, so that Spark can split the rows of a very common mark or edge.
    seen = written(seen.where("first < last").select("mark", "first", "branches"))
    shared = written(found.join(seen, "mark").drop("path"))
    whole = shared.where("not branches and first < doc_id").select("doc_id", "text_key", "place", "size")
    edges = written(_edges(docs, shared.where("branches"), span_words))
    firsts = edges.groupBy("mark", "edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = written(firsts.where("first < last").select("mark", "edge", "first"))
    later = edges.join(firsts, ["mark", "edge"])
    return whole.union(later.where("first < doc_id").select("doc_id", "text_key", "place", "size"))


def drop_repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without the words that an earlier document repeats.

    A word goes if it lies in a run of ``span_words`` words that also starts in a document with a smaller
    doc_id; what is left is joined by single spaces.  A null text has no words.  Texts without a doc_id
    keep all words and remove none; rows that share a doc_id are judged by their own texts.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, texts = [], [], []
        for text, spans in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            counts.append(len(words))
            if spans:
                gone = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    gone[span["place"]] += 1
                    gone[span["place"] + span["size"] + span_words - 1] -= 1
                words = list(compress(words, (np.cumsum(gone)[:-1] == 0).tolist()))
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text"])

    spans = repeated_spans(docs, span_words).groupBy("doc_id", "text_key")
    listed = spans.agg(F.collect_list(F.struct("place", "size")).alias("spans"))
    joined = _keyed(docs).join(listed, ["doc_id", "text_key"], "left")
    return map_batches(joined.select("doc_id", "text", "spans"), run, "doc_id long, n_words long, n_removed long, text string")
