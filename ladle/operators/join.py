"""The restaurant-to-order join that feeds every report.

Restaurants are the preserved side: each restaurant row pairs with every order
whose ``restaurant_id`` equals its ``id`` exactly, and a restaurant without
orders appears once with NULL order columns.  The join is planned as

    orders INNER JOIN restaurants
    UNION ALL restaurants LEFT ANTI JOIN (distinct order restaurant ids)

rather than as a left outer join.  When the restaurant table is proven small
it is broadcast, and the large, skewed order table is joined where it is read,
without a shuffle.  Otherwise the inner join runs as a shuffle join in which
adaptive execution can split the partitions of a restaurant holding a large
share of the orders; in a left outer join it could split only the
restaurant side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest restaurant side, in bytes of column data, that is broadcast.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def data_bytes(df: DataFrame) -> int:
    """Exact size of a frame's column data: string bytes plus fixed widths.

    One aggregate over the frame; used to prove a side small before it is
    broadcast to every executor.
    """
    parts: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)).cast("long"))
        else:
            parts.append(F.lit(_FIXED_WIDTH.get(type(f.dataType), 16)).cast("long"))
    row = df.agg(F.sum(sum(parts[1:], parts[0]) + F.lit(16)).alias("b")).first()
    return int(row["b"] or 0)


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """True when ``df`` holds at most ``limit_bytes`` of column data."""
    return data_bytes(df) <= limit_bytes


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its data is proven at most ``limit_bytes``."""
    return F.broadcast(df) if limit_bytes > 0 and fits_broadcast(df, limit_bytes) else df


def left_join_preserving(
    dim: DataFrame,
    fact: DataFrame,
    dim_key: str,
    fact_key: str,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``dim LEFT JOIN fact ON dim_key = fact_key``, planned as described above.

    Both frames keep their own columns; the result has dim's columns then
    fact's.  Key equality is exact and NULL never matches.
    """
    side = broadcast_if_small(dim, broadcast_limit_bytes)
    matched = fact.join(side, fact[fact_key] == dim[dim_key], "inner")
    matched = matched.select(*[dim[c] for c in dim.columns], *[fact[c] for c in fact.columns])
    used = fact.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("_k")).distinct()
    lonely = dim.join(used, dim[dim_key] == used["_k"], "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in fact.schema.fields]
    lonely = lonely.select(*[lonely[c] for c in dim.columns], *padding)
    return matched.unionByName(lonely)


JOIN_COLUMNS = [
    "restaurant_name",
    "category",
    "estimated_cooking_time",
    "latitude",
    "longitude",
    "restaurant_dt",
    "cooking_bin",
    "order_created_timestamp",
    "status",
    "price",
    "discount",
    "driver_id",
    "user_id",
    "restaurant_id",
    "order_dt",
    "discount_no_null",
]


def restaurant_order_join(
    restaurants: DataFrame,
    orders: DataFrame,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join enriched restaurants to enriched orders; both ``id`` columns dropped.

    The restaurant's ``dt`` becomes ``restaurant_dt`` and the order's
    ``order_dt``, so the result can be selected and written.
    """
    r = restaurants.withColumnRenamed("dt", "restaurant_dt")
    o = orders.withColumnRenamed("dt", "order_dt").withColumnRenamed("id", "order_id")
    joined = left_join_preserving(r, o, "id", "restaurant_id", broadcast_limit_bytes)
    return joined.select(*JOIN_COLUMNS)
