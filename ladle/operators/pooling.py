"""Orders that one driver could have collected together: close in time, from restaurants close to each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.columns import order_instant_micros
from ladle.operators.suggestions import EARTH_RADIUS_METRES, great_circle_metres
from ladle.session import shared_dir

#: Edge of the regions searched for companions, in multiples of the greatest distance and time between two of them.
REGION = 4


def _in_space(edge: float) -> dict[str, Column]:
    """A place as a point in space, in units of so many metres; no meridian or pole is a border."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {c: v * (EARTH_RADIUS_METRES / edge) for c, v in axes.items()}


def _since(at: Column, width: int) -> Column:
    """The start of the span of so many microseconds that holds a time."""
    return at - F.pmod(at, F.lit(width))


def poolable_orders(restaurants: DataFrame, orders: DataFrame, max_metres: float = 500, max_minutes: float = 5) -> DataFrame:
    """Per day, the orders, and those that a driver could have collected together with another one.

    That takes an order with another id, created at most ``max_minutes`` before or after, at a restaurant at most
    ``max_metres`` away.  Orders without an id or a time, and those of restaurants without a valid place, take
    no part; repeated rows count once.

    Orders of a busy place are never paired with each other.  Space is cut into cells and time into slots, so
    small that all orders of one cell and slot are close enough: if they have two ids, all of them are poolable.
    That leaves one id per cell and slot to compare with its surroundings, so the work grows with the orders,
    not with the square of those in one place.  Its companions are looked for in regions a few times larger than
    their greatest distance, so that most orders have to be looked up in few regions.
    """
    shared_dir(orders.sparkSession)
    reach = round(max_minutes * 60_000_000)
    width = max(reach, 1)
    straight = 2 * EARTH_RADIUS_METRES * math.sin(min(max_metres / 2 / EARTH_RADIUS_METRES, math.pi / 2))
    # A cube's diagonal is the longest way within it; the rest keeps rounding errors away from the bounds.
    cell, region = max(straight / math.sqrt(3) * (1 - 1e-6), 1e-6), REGION * max(straight * (1 + 1e-6), 1e-6)
    places = restaurants.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        F.col("id").alias("restaurant_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    )
    taken = orders.where("id is not null and order_created_timestamp is not null").select(
        "id", "restaurant_id", F.to_date("order_created_timestamp").alias("order_day"), order_instant_micros("order_created_timestamp").alias("at")
    )
    # The smallest and largest id of a cell and slot tell whether any other order was there.
    there = Window.partitionBy(*(F.floor(v) for v in _in_space(cell).values()), _since(F.col("at"), width))
    lone = F.min("id").over(there) == F.max("id").over(there)
    taken = taken.join(places, "restaurant_id").select("order_day", "id", "at", "lat", "lon", lone.alias("lone")).checkpoint()
    asked, span = taken.where("lone"), REGION * width
    edges = {c: (F.floor(v - 1 / REGION), F.floor(v + 1 / REGION)) for c, v in _in_space(region).items()}
    edges["span"] = _since(F.col("at") - reach, span), _since(F.col("at") + reach, span)
    for c, ends in edges.items():
        asked = asked.withColumn(c, F.explode(F.array_distinct(F.array(*ends))))
    # Regions are told apart by a hash: should two share one, their orders are compared in vain.
    asked = asked.select("order_day", "id", "at", "lat", "lon", F.xxhash64(*edges).alias("region"))
    own = F.xxhash64(*(F.floor(v) for v in _in_space(region).values()), _since(F.col("at"), span))
    others = taken.select(own.alias("region"), *(F.col(c).alias(f"other_{c}") for c in ("id", "at", "lat", "lon")))
    metres = great_circle_metres(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    # Latitudes alone rule most places out, at less cost.
    apart = math.degrees(max_metres / EARTH_RADIUS_METRES) * (1 + 1e-6) + 1e-9
    close = (F.abs(F.col("at") - F.col("other_at")) <= reach) & (F.abs(F.col("lat") - F.col("other_lat")) <= apart) & (metres <= max_metres)
    near = (asked["region"] == others["region"]) & close & (F.col("id") != F.col("other_id"))
    met = asked.join(others, near, "left_semi").select("order_day", "id", F.lit(True).alias("poolable"))
    each = taken.select("order_day", "id", (~F.col("lone")).alias("poolable")).unionByName(met)
    each = each.groupBy("order_day", "id").agg(F.max("poolable").alias("poolable"))
    daily = each.groupBy("order_day").agg(F.count("*").alias("orders"), F.count_if("poolable").alias("poolable_orders"))
    return daily.withColumn("share", F.col("poolable_orders") / F.col("orders"))
