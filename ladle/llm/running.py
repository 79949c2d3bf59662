"""Running totals over the ordered rows of a key, shared among tasks however many rows one key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.words import checkpointed


def running(df: DataFrame, key: str, order: list[str], combine: str = "sum", **totals: Column) -> DataFrame:
    """``df`` with a column per total: its sum (or xor) over the key's rows up to and including each row.

    Rows are dealt to parts by ranges of the key and the order.  A key that spans parts carries the totals of
    its earlier parts into the later ones through one small row each, of which there are never more than
    parts.  Rows that are equal in the whole order count one after the other.  The key must not be null.
    """
    total = {"sum": F.sum, "xor": F.bit_xor}[combine]
    add = {"sum": lambda a, b: a + b, "xor": lambda a, b: a.bitwiseXOR(b)}[combine]
    rows = df.withColumns({f"_{name}": value for name, value in totals.items()})
    cut = checkpointed(rows.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))
    parts = cut.groupBy(key, "_part").agg(*(total(f"_{name}").alias(f"_{name}") for name in totals))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(key, "_part", *(total(f"_{name}").over(before).alias(f"_carried_{name}") for name in totals))
    carried = carried.where(F.coalesce(*(F.col(f"_carried_{name}") for name in totals)).isNotNull())
    here = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = cut.join(F.broadcast(carried), [key, "_part"], "left")
    sums = (add(total(f"_{n}").over(here), F.coalesce(f"_carried_{n}", F.lit(0))).cast("long").alias(n) for n in totals)
    return found.select(*(F.col(c) for c in df.columns), *sums)
