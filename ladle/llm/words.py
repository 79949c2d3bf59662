"""Words of texts as all operators of this package count them: runs of bytes other than ASCII space."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.session import new_work_dir, shared_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BatchMap = Callable[[pa.RecordBatch], pa.RecordBatch]


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, equal in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` neighbouring hashes, in order; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for shift in range(size):
        out ^= hashes[shift : shift + count]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def pieces(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``most_bytes``, or of a single row where that is longer."""
    if batch.num_rows < 2 or batch.nbytes <= most_bytes:
        yield batch
        return
    half = batch.num_rows // 2
    yield from pieces(batch.slice(0, half), most_bytes)
    yield from pieces(batch.slice(half), most_bytes)


def map_batches(df: DataFrame, function: BatchMap, schema: str, most_bytes: int = 4 << 20) -> DataFrame:
    """Apply a function to the Arrow batches of ``df``, a few megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, most_bytes):
                yield function(piece)

    return df.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table of its own in the shared checkpoint folder."""
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(parts: int) -> Column:
    """The part from 0 to ``parts`` - 1 that a document falls into by its doc_id; null without one."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
