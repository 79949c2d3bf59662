"""Near-duplicate documents by SimHash fingerprints that meet at the anchors of a covering code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.components import connected_components
from ladle.llm.words import map_batches, utf8, written

HASH_SEED = 42
MAX_BITS = 2

#: By syndrome: the bit flips that lead from a fingerprint to every anchor within two bits of it.
_FLIPS = [np.zeros(1, np.uint64)] + [
    np.array([1 << s] + [1 << i | 1 << (i ^ s) for i in range(1, 64) if i < i ^ s], np.uint64) for s in range(1, 64)
]
#: By bit k of a position: the fingerprint bits at positions that have it.
_PARITY = np.array([sum(1 << i for i in range(64) if i >> k & 1) for k in range(6)], np.uint64)


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: each bit is the majority of that bit over the hashes of its shingles.

    A text of fewer words is one shingle; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([digest(b" ".join(shingle), HASH_SEED) for shingle in shingles], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, np.int64) > len(hashes), bitorder="little").view(np.int64)[0])


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of fingerprint, anchor) for every anchor within two bits of a fingerprint.

    Anchors are the words of the perfect Hamming code on bits 1 to 63, whose covering radius is one.
    """
    syndromes = np.zeros(len(fingerprints), np.int64)
    for k, mask in enumerate(_PARITY):
        syndromes |= (np.bitwise_count(fingerprints & mask).astype(np.int64) & 1) << k
    owners, found = [], []
    for s in np.unique(syndromes):
        of = np.flatnonzero(syndromes == s)
        owners.append(np.repeat(of, len(_FLIPS[s])))
        found.append((fingerprints[of, None] ^ _FLIPS[s]).ravel() & ~np.uint64(1))
    return (np.concatenate(owners), np.concatenate(found)) if owners else (syndromes, fingerprints)


def tree_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` differing bits that join all fingerprints joined by such links."""
    rest, links = np.unique(fingerprints), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            reached.extend(rest[near])
            links.extend((int(at.view(np.int64)), int(x)) for x in rest[near].view(np.int64))
            rest = rest[~near]
    return links


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([simhash(text, shingle_words) for text in utf8(batch.column(1))], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``max_bits`` (up to 2) bits.

    Two such fingerprints have a value within one bit of both, and every value has an anchor within
    one bit, so they meet at an anchor within two bits of each.  Each fingerprint goes to its (at most
    32) anchors there and is compared with what else arrived.  No more than 4,034 different
    fingerprints can reach one anchor, whatever the input; of their links a spanning forest is kept.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column(0).to_numpy().view(np.uint64)
        owner, anchor = anchors(own)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (anchor, own[owner])], ["anchor", "own"])

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = (np.array(group, np.int64).view(np.uint64) for group in batch.column(0).to_pylist())
        links = sorted({link for group in groups for link in tree_links(group, max_bits)})
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    distinct = fingerprints.select("fingerprint").distinct()
    met = map_batches(distinct, spread, "anchor long, own long").groupBy("anchor").agg(F.collect_list("own").alias("met"))
    return map_batches(met.where(F.size("met") > 1).select("met"), compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    The component is named by the smallest doc_id that links of at most ``max_bits`` differing bits
    reach from the row, its own included.  Rows without a doc_id get a component too, null if no row in
    it has an id.  Repeated rows stay repeated; texts without words share the fingerprint zero.
    """
    own = written(fingerprint_documents(docs, shingle_words))
    firsts = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_fingerprints(own, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(names, "component").select("fingerprint", "component_id")
    return own.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their component: one document of each group of near copies.

    Rows without a doc_id stay, as nothing tells them apart; rows repeated with their id stay repeated.
    """
    classes = near_duplicates(docs, shingle_words, max_bits)
    later = classes.where("doc_id <> component_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["_later_id"], "left_anti")
