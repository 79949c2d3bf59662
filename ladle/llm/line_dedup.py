"""Repeated runs of lines, found through window minima of line hashes and removed but for the first."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import map_batches, utf8, word_hashes, written

#: The least size of a repeated run of lines, in UTF-8 bytes without line breaks and space around lines.  A
#: long line is a run by itself; braces, headings and refrains count only as part of a longer run.
MIN_BYTES = 100


def filled_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """The lines of a text that hold a word, without space around them, and their numbers from 0."""
    stripped = [line.strip() for line in text.split(b"\n")]
    return [line for line in stripped if line], [i for i, line in enumerate(stripped) if line]


def windows(sizes: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the shortest runs of lines with ``min_bytes`` from each line on, and back from each line.

    Whatever repeated run of that size a line lies in, one of these windows inside the run holds the line.
    """
    total = np.append(0, np.cumsum(sizes))
    ends = np.searchsorted(total, total[:-1] + min_bytes)
    starts = np.searchsorted(total, total[1:] - min_bytes, "right") - 1
    onward, back = np.flatnonzero(ends < len(total)), np.flatnonzero(starts >= 0)
    both = np.unique(np.concatenate([onward * len(total) + ends[onward], starts[back] * len(total) + back + 1]))
    return both // len(total), both % len(total)


def line_windows(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per window of each text: (mark, marked, run, doc_id, text_key, place, size).

    ``mark`` is the smallest line hash of the window and ``marked`` the line that has it; ``run`` is a hash of
    all ``size`` lines from ``place`` on.  Wherever a window repeats, its mark does too.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [np.empty((6, 0), np.int64)]
        for row, text in enumerate(utf8(batch.column(2))):
            lines, _ = filled_lines(text)
            starts, ends = windows(np.fromiter(map(len, lines), np.int64, len(lines)), min_bytes)
            if len(starts):
                hashes = word_hashes(lines)
                data, spans = hashes.tobytes(), list(zip(starts.tolist(), ends.tolist(), strict=True))
                marked = np.array([a if b == a + 1 else a + int(hashes[a:b].argmin()) for a, b in spans])
                runs = np.array([xxhash.xxh64_intdigest(data[8 * a : 8 * b]) for a, b in spans], np.uint64)
                owner = np.full(len(spans), row)
                parts.append(np.stack([hashes[marked].view(np.int64), marked, runs.view(np.int64), owner, starts, ends - starts]))
        mark, marked, runs, owner, place, size = np.concatenate(parts, 1)
        own = [batch.column(i).take(pa.array(owner)) for i in range(2)]
        short = [pa.array(x.astype(np.int32)) for x in (marked, place, size)]
        arrays = [pa.array(mark), short[0], pa.array(runs), *own, *short[1:]]
        return pa.RecordBatch.from_arrays(arrays, ["mark", "marked", "run", "doc_id", "text_key", "place", "size"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return map_batches(keyed, run, "mark long, marked int, run long, doc_id long, text_key long, place int, size int")


def repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, text_key, spans): where each text repeats ``min_bytes`` or more of whole lines of an earlier place.

    Places count the text's filled lines from 0; earlier means a smaller doc_id (null first), or further up
    in the same text.  Marks found in one place only are dropped.  Around the others, windows are matched by
    their content, so a match extends both ways for as long as the lines agree.
    """
    found = written(line_windows(docs, min_bytes))
    position = F.xxhash64("doc_id", "text_key", "marked")
    known = found.groupBy("mark").agg(F.min(position).alias("low"), F.max(position).alias("high"))
    # Both joins meet written tables, so that Spark can split the rows of a very common line.
    known = written(known.where("low < high").select("mark"))
    at = F.struct("doc_id", "text_key", "place").alias("at")
    shared = written(found.join(known, "mark").select("mark", "run", at, "size"))
    first = shared.groupBy("mark", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    first = written(first.where("first < last").drop("last"))
    later = shared.join(first, ["mark", "run"]).where("first < at")
    spans = F.collect_set(F.struct("at.place", "size")).alias("spans")
    return later.groupBy("at.doc_id", "at.text_key").agg(spans)


def drop_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with every run of lines of at least ``min_bytes`` kept only where it stands first.

    Empty lines don't interrupt a run and stay.  Rows with the same doc_id and text count as one document,
    and are treated alike.  A text that repeats throughout becomes empty; a null text stays null.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = repeated_lines(docs, min_bytes).toDF("_doc_id", "_text_key", "_spans")
    same = docs["doc_id"].eqNullSafe(found["_doc_id"]) & (F.xxhash64(docs["text"]) == found["_text_key"])
    joined = docs.join(found, same, "left")
    changed = F.when(found["_spans"].isNotNull(), docs["text"])
    text = F.when(found["_spans"].isNull(), docs["text"]).otherwise(without(changed, found["_spans"]))
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def _cut(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    _, numbers = filled_lines(text.encode())
    gone = {number for span in spans for number in numbers[span["place"] : span["place"] + span["size"]]}
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
