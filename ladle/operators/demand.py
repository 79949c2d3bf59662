"""Orders per restaurant and day: days without any where some were due, and those to expect next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of orders that tell how busy a restaurant is: whole weeks, so that every weekday counts alike.
HISTORY_DAYS = 28


def daily_orders(restaurants: DataFrame, orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(id, day, order_rows) of known restaurants on the days from ``first`` to ``last`` that had orders.

    Orders are counted before they meet the restaurants, so at most one row per restaurant and day is joined.
    Orders without a time or restaurant count nowhere.
    """
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (first, last + dt.timedelta(1)))
    time = F.col("order_created_timestamp")
    counted = orders.where((time >= start) & (time < end)).groupBy(F.col("restaurant_id").alias("id"), time.cast("date").alias("day"))
    return counted.agg(F.count("*").alias("order_rows")).join(restaurants.select("id"), "id", "left_semi")


def restaurant_outages(
    restaurants: DataFrame,
    orders: DataFrame,
    first: dt.date = dt.date(2025, 1, 1),
    last: dt.date = dt.date(2025, 3, 31),
    min_missed: float = 7,
) -> DataFrame:
    """Spells of days without orders during which a restaurant would have had at least ``min_missed``.

    A spell follows a day with orders and lasts to the next one, or to ``last`` (``ongoing``).  What was missed
    is reckoned from the orders of the 28 days before it.
    """
    days = daily_orders(restaurants, orders, first, last)
    number = F.date_diff("day", F.lit(dt.date(1970, 1, 1)))
    by_day = Window.partitionBy("id").orderBy(number)
    before = F.sum("order_rows").over(by_day.rangeBetween(1 - HISTORY_DAYS, 0))
    spells = days.select("id", "day", before.alias("orders_before"), F.lead("day").over(by_day).alias("next"))
    length = F.date_diff(F.coalesce("next", F.lit(last + dt.timedelta(1))), "day") - 1
    spells = spells.withColumn("days", length).where("days > 0")
    missed = F.col("orders_before") * F.col("days") / HISTORY_DAYS
    found = spells.select("id", F.date_add("day", 1).alias("first_day"), "days", "orders_before", missed.alias("missed_orders"), F.isnull("next").alias("ongoing"))
    return found.where(F.col("missed_orders") >= min_missed)


def order_demand_forecast(restaurants: DataFrame, orders: DataFrame, first: dt.date = dt.date(2025, 3, 25)) -> DataFrame:
    """Per restaurant, the orders to expect on each of the seven days from ``first`` on, and those that came.

    A restaurant's weekly mean over the 28 days before ``first`` is spread over the weekdays as the orders of all
    restaurants are.  One without orders in that time is expected to get none.
    """
    days = daily_orders(restaurants, orders, first - dt.timedelta(HISTORY_DAYS), first + dt.timedelta(6))
    past, place = F.col("day") < F.lit(first), F.pmod(F.date_diff("day", F.lit(first)), F.lit(7)).alias("place")
    came = [F.sum(F.when(~past & (place == i), F.col("order_rows")).otherwise(0)).alias(f"came_{i}") for i in range(7)]
    each = days.groupBy("id").agg(F.sum(F.when(past, F.col("order_rows")).otherwise(0)).alias("known"), *came)
    # Seven numbers that describe all restaurants.
    week = {r.place: r.n for r in days.where(past).groupBy(place).agg(F.sum("order_rows").alias("n")).collect()}
    share = [week.get(i, 0) / max(sum(week.values()), 1) for i in range(7)]
    weekly = F.coalesce("known", F.lit(0)) / (HISTORY_DAYS / 7)
    seven = [
        F.struct(
            F.lit(first + dt.timedelta(i)).alias("order_day"),
            (weekly * share[i]).alias("expected_orders"),
            F.coalesce(f"came_{i}", F.lit(0)).cast("bigint").alias("order_rows"),
        )
        for i in range(7)
    ]
    return restaurants.select("id").distinct().join(each, "id", "left").select("id", F.inline(F.array(*seven)))
