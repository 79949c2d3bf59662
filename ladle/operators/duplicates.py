"""Exact repeats and reused ids in the order table.

All three operators start from one aggregate over the eight source columns
(NULL equal to NULL), which Spark combines partially before the shuffle, so a
row repeated very many times is counted on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle import schemas


def orders_exact_dedup(orders: DataFrame) -> DataFrame:
    """One row per distinct order row with ``copies``, its number of repeats."""
    return orders.groupBy(*schemas.ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _per_id(orders: DataFrame) -> DataFrame:
    return orders_exact_dedup(orders).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("order_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )


def order_duplicate_report(orders: DataFrame) -> DataFrame:
    """One row: total, distinct and repeated rows, conflicting ids, NULL-id rows."""
    per_id = orders_exact_dedup(orders).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("order_rows")
    )
    out = per_id.agg(
        F.coalesce(F.sum("order_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("id").isNotNull() & (F.col("versions") >= 2)).cast("bigint").alias("conflicting_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("order_rows"))), F.lit(0)).cast("bigint").alias("null_id_rows"),
    )
    return out.select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_ids",
        "null_id_rows",
    )


def order_conflicting_ids(orders: DataFrame) -> DataFrame:
    """Non-NULL ids seen in two or more distinct rows, with versions and statuses.

    ``statuses`` holds the distinct non-NULL status texts, sorted in binary
    order; it is bounded by the number of distinct status values.
    """
    return (
        _per_id(orders)
        .where(F.col("id").isNotNull() & (F.col("versions") >= 2))
        .select("id", "versions", F.col("order_rows").cast("bigint"), "statuses")
    )
