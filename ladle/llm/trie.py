"""The trie of conversation prefixes: which openings conversations share, and the tokens that sharing them saves.

A digest of all turns up to each one names its node.  Conversations are grouped by whole blocks of turns
first.  Where only one block follows an opening, its turns are a chain that all its conversations share; where
siblings diverge, the few distinct blocks are grouped again turn by turn.  A node is represented by its smallest
conversation, so a subtree's totals are sums over the conversations that lead into it, without walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.running import running
from ladle.llm.words import written

BLOCK_TURNS = 4
#: A node's place: its depth, and the digest of all turns up to it in two halves.
NODE = ["depth", "p1", "p2"]


def paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, size, p1, p2, q1, q2) per turn: its number from 1, its length, and the digests with and without it.

    The digest of a prefix is the xor of one hash per turn and depth, so that long conversations can be
    digested in parts.  Turns with equal numbers are taken in a fixed order.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b")]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *hashed, F.char_length(text).alias("size"))
    rows = running(rows, "conv_id", ["turn", "a", "b"], depth=F.lit(1))
    own = [F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64(F.lit(1), "depth", "a", "b").alias("b")]
    rows = running(rows.select("conv_id", "depth", "size", *own), "conv_id", ["depth"], "xor", p1=F.col("a"), p2=F.col("b"))
    before = [F.col("p1").bitwiseXOR(F.col("a")).alias("q1"), F.col("p2").bitwiseXOR(F.col("b")).alias("q2")]
    return written(rows.select("conv_id", "depth", "size", "p1", "p2", *before))


def _nodes(steps: DataFrame, members: DataFrame) -> DataFrame:
    """(depth, p1, p2, q1, q2, size, n_convs, conv_id) of every node, the root included."""
    block = F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")
    ends = [F.max_by("p1", "depth").alias("e1"), F.max_by("p2", "depth").alias("e2")]
    starts = [F.min_by("q1", "depth").alias("s1"), F.min_by("q2", "depth").alias("s2")]
    n_convs, conv_id = F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    blocks = steps.groupBy("conv_id", block).agg(*ends, *starts).groupBy("block", "s1", "s2", "e1", "e2")
    distinct = written(blocks.agg(n_convs, conv_id))
    only = distinct.groupBy("block", "s1", "s2").agg(F.count("*").alias("n"), F.max("e1").alias("e1"), F.max("e2").alias("e2"))
    only = only.where("n = 1").select("block", "e1", "e2", F.lit(True).alias("chain"))
    settled = distinct.join(only, ["block", "e1", "e2"], "left").select("conv_id", "block", "n_convs", "chain")
    inside = written(steps.withColumn("block", block).join(settled, ["conv_id", "block"]).drop("block"))
    columns = [*NODE, "q1", "q2", "size", "n_convs", "conv_id"]
    diverging = inside.where("chain is null").groupBy(*NODE, "q1", "q2", "size").agg(F.sum("n_convs").alias("n_convs"), conv_id)
    root = members.agg(n_convs, conv_id).where("n_convs > 0").selectExpr("0L AS depth", "0L AS p1", "0L AS p2", "0 AS size", "*")
    found = inside.where("chain").select(columns).unionByName(diverging)
    return written(found.unionByName(root, allowMissingColumns=True))


def _ends(steps: DataFrame, members: DataFrame) -> DataFrame:
    """(depth, p1, p2, ends_sha256) of nodes where conversations end: a digest of their ids in ascending order.

    Ids are joined to longer strings by ranges first, so that the one task that must see all ends of a node in
    order has few rows to read.
    """
    last = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("p1", "depth").alias("p1"), F.max_by("p2", "depth").alias("p2"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in NODE))

    def runs(batch: pa.RecordBatch) -> list[tuple[int, int]]:
        keys = np.stack([batch.column(name).to_numpy() for name in NODE])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        return list(zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, found = batch.column("conv_id").to_pylist(), runs(batch)
            firsts = batch.take(pa.array([start for start, _ in found]))
            texts = pa.array([",".join(map(str, ids[start:end])) for start, end in found])
            yield pa.RecordBatch.from_arrays([*(firsts.column(c) for c in (*NODE, "conv_id")), texts], [*NODE, "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if at == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = at, hashlib.sha256(ids.encode())
            yield digests(done)
            done = []
        if node:
            yield digests([(*node, sha.hexdigest())])

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])

    order = [*NODE, "conv_id"]
    texts = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "depth long, p1 long, p2 long, conv_id long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(digest, "depth long, p1 long, p2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), from the empty one on.

    ``conv_id`` is the smallest conversation that starts so, ``n_convs`` their number, ``n_leaves`` the openings
    below that none continues, and ``saved_tokens`` the code points that needn't be stored or read again when equal
    openings are kept once, summed over the subtree.  ``ends_sha256`` digests the ids of conversations that end there.

    Conversations without turns count at the root if ``conversations`` lists them.  Turns are ordered by their
    number, nulls first; a null role or text is empty.  Rows without a conv_id are left out; without any
    conversation there is no root either.
    """
    steps = paths(turns)
    members = steps.select("conv_id")
    members = written((members if conversations is None else members.union(conversations.select("conv_id"))).dropna().distinct())
    nodes = _nodes(steps, members)
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2"))
    nodes = nodes.join(below.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, "n_children")
    # What a conversation's own nodes hold, the ones that it represents, from each of them down.
    saved, leaf = (F.col("n_convs") - 1) * F.col("size"), (F.col("n_children") == 0).cast("long")
    nodes = written(running(nodes.withColumn("up", -F.col("depth")), "conv_id", ["up"], saved=saved, leaves=leaf))
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("saved").alias("saved"), F.max("leaves").alias("leaves")).where("top > 0")
    # They also count for all nodes above, which other conversations represent.
    above = steps.select("conv_id", *NODE).join(own, "conv_id").where("depth < top").select(*NODE, "saved", "leaves")
    above = above.union(own.selectExpr("0L", "0L", "0L", "saved", "leaves"))
    sums = above.groupBy(*NODE).agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", "q1", "q2"], "left").join(sums, NODE, "left").join(_ends(steps, members), NODE, "left")
    return found.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
