"""The preceding row of the same key, without gathering a key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    groups: Sequence[str],
    position: str,
    value: Column,
    slice_rows: int = 1_000_000,
    name: str = "_prev",
) -> DataFrame:
    """Add ``name``: ``value`` of the row before each row of the same ``key``.

    Rows of a key are ordered by the ``groups`` columns, then by ``position``
    (for delivered records: file time and file name, then record number).
    They are cut into slices of one ``groups`` value and ``slice_rows``
    consecutive positions; the predecessor is found inside a slice, and for a
    slice's first row it is the last row of the key's preceding slice, carried
    by one summary row per slice.  So even a key holding a large share of all
    rows is spread over many tasks.  NULL for a key's first row.  Also adds
    ``_slice``, the slice number within the group.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(position) / slice_rows)).withColumn("_value", value)
    slice_key = [key, *groups, "_slice"]
    in_slice = Window.partitionBy(*slice_key).orderBy(position)
    across = Window.partitionBy(key).orderBy(*groups, "_slice")
    last = sliced.groupBy(*slice_key).agg(F.max_by("_value", position).alias("_last"))
    last = last.select(
        *[F.col(k).alias(f"_k_{k}") for k in slice_key], F.lag("_last").over(across).alias("_before")
    )
    joined = sliced.join(last, [sliced[k].eqNullSafe(last[f"_k_{k}"]) for k in slice_key]).select(
        *[sliced[c] for c in sliced.columns], "_before"
    )
    previous = F.coalesce(F.lag("_value").over(in_slice), F.col("_before"))
    return joined.withColumn(name, previous).drop("_value", "_before")
