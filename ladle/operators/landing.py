"""Landing transforms: decimal rounding and partition keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle import schemas
from ladle.functions import day_key, round_half_up
from ladle.functions.text import packed_id, unpacked_id

SNAPSHOT_PARTITION = "latest"
ORDER_IDS = ("id", "driver_id", "user_id")


def round_discount(orders: DataFrame, scale: int = 2) -> DataFrame:
    """Round ``discount`` in place to cents, ties away from zero: decimal(23,2)."""
    return orders.withColumn("discount", round_half_up("discount", scale))


def round_coordinates(restaurants: DataFrame, scale: int = 8) -> DataFrame:
    """Round ``latitude`` and ``longitude`` in place to 8 places: decimal(29,8)."""
    return restaurants.withColumns(
        {c: round_half_up(c, scale) for c in ("latitude", "longitude")}
    )


def add_day_partition(orders: DataFrame, ts: str = "order_created_timestamp") -> DataFrame:
    """Add ``dt``, the calendar day of the order time as ``yyyyMMdd`` text."""
    return orders.withColumn("dt", day_key(ts))


def add_snapshot_partition(df: DataFrame, value: str = SNAPSHOT_PARTITION) -> DataFrame:
    """Give every dimension row the constant partition value ``latest``."""
    return df.withColumn("dt", F.lit(value))


def add_source_tag(df: DataFrame, label: str = "warehouse") -> DataFrame:
    """Tag rows read back from a store with a ``Source`` label."""
    return df.withColumn("Source", F.lit(label))


def land_orders(orders: DataFrame) -> DataFrame:
    """Source orders as landed: every row kept, discount to cents, ``dt`` added."""
    out = orders.transform(round_discount).transform(add_day_partition)
    return out.select(*schemas.ORDER_COLUMNS, "dt")


def land_restaurants(restaurants: DataFrame) -> DataFrame:
    """Source restaurants as landed: coordinates to 8 places, ``dt`` = latest."""
    out = restaurants.transform(round_coordinates).transform(add_snapshot_partition)
    return out.select(*schemas.RESTAURANT_COLUMNS, "dt")


def spread_by_day(df: DataFrame, day: str = "dt") -> DataFrame:
    """Shuffle rows by day before a write by day.

    Each task then writes few day folders.  Partitions are merged or split to an
    even size once the rows are shuffled, so a day holding a large share of them
    doesn't land in one task, and the input is read once, without a pass that
    samples it for ranges.  Ids travel in a short form, as they make up most of
    an order.
    """
    ids = [c for c in ORDER_IDS if c in df.columns]
    short = df.withColumns({c: packed_id(F.col(c)) for c in ids})
    spread = short.hint("rebalance", F.col(day))
    return spread.withColumns({c: unpacked_id(F.col(c)) for c in ids})
