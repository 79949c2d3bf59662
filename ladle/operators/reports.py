"""Reports over restaurants joined with their orders.

The row-level join (``restaurant_order_join``) is never materialised for a
report.  Orders are first reduced per ``restaurant_id`` (or per restaurant and
day), which Spark aggregates partially on the map side, so the shuffle carries
at most one row per key and task, and a restaurant holding a large share of
all orders costs no more than any other.  The small result is then joined to
the restaurants.  Means come from sums and counts with the same decimal steps
as Spark's ``avg`` (see ``mean_from_sum``), so the reports equal the direct
aggregate over the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle import schemas
from ladle.functions import mean_from_sum, order_instant_micros
from ladle.functions.columns import COOKING_BIN_DEFAULT, COOKING_BINS, cooking_bin
from ladle.functions.text import category_key
from ladle.operators.join import BROADCAST_LIMIT_BYTES, broadcast_if_small
from ladle.operators.sequences import with_previous


def order_totals(orders: DataFrame, keys: tuple[str, ...] = ("restaurant_id",)) -> DataFrame:
    """Per key: order rows, rows with a discount and the sum of discounts."""
    return (
        orders.where(F.col("restaurant_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count("discount").alias("discount_rows"),
            F.sum("discount").cast(schemas.DISCOUNT_SUM).alias("discount_sum"),
        )
    )


def restaurant_order_summary(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per restaurant: bin, matching order rows and discount totals.

    ``joined_rows`` = max(1, order_rows) is the restaurant's share of the
    row-level join, from which both published reports follow.
    """
    return summary_of_totals(restaurants, order_totals(orders))


def summary_of_totals(restaurants: DataFrame, totals: DataFrame) -> DataFrame:
    """``restaurant_order_summary`` from orders already totalled per ``restaurant_id``."""
    r = restaurants.select("id", "category", "cooking_bin")
    s = r.join(totals, r["id"] == totals["restaurant_id"], "left")
    return s.select(
        r["id"],
        "category",
        "cooking_bin",
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("discount_rows", F.lit(0)).cast("bigint").alias("discount_rows"),
        "discount_sum",
        F.greatest(F.coalesce("order_rows", F.lit(0)), F.lit(1)).cast("bigint").alias("joined_rows"),
    )


def avg_discount_by_category(summary: DataFrame) -> DataFrame:
    """Mean non-NULL discount per category (NULL a group), rounded to cents."""
    return summary.groupBy("category").agg(
        mean_from_sum(F.sum("discount_sum"), F.sum("discount_rows")).alias("avg_discount")
    )


def row_count_by_cooking_bin(summary: DataFrame) -> DataFrame:
    """Joined rows per cooking bin: each restaurant counts max(1, its orders)."""
    return summary.groupBy("cooking_bin").agg(
        F.sum("joined_rows").cast("bigint").alias("row_count")
    )


def avg_discount_by_category_day(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows and mean discount per (category, order day) of the join.

    Unmatched restaurants fall in their category's NULL day with 0 order rows.
    """
    totals = order_totals(orders, ("restaurant_id", "dt"))
    r = restaurants.select("id", "category")
    j = r.join(totals, r["id"] == totals["restaurant_id"], "left")
    return j.groupBy("category", F.col("dt").alias("order_dt")).agg(
        F.coalesce(F.sum("order_rows"), F.lit(0)).cast("bigint").alias("order_rows"),
        mean_from_sum(F.sum("discount_sum"), F.sum("discount_rows")).alias("avg_discount"),
    )


def discount_null_rate_by_category(summary: DataFrame) -> DataFrame:
    """Share of a category's joined orders whose discount is NULL."""
    agg = summary.groupBy("category").agg(
        F.sum("order_rows").cast("bigint").alias("order_rows"),
        (F.sum("order_rows") - F.sum("discount_rows")).cast("bigint").alias("null_discount_rows"),
    )
    return agg.withColumn(
        "null_rate",
        F.when(
            F.col("order_rows") > 0,
            F.col("null_discount_rows").cast("double") / F.col("order_rows").cast("double"),
        ),
    )


def cooking_bin_restaurant_counts(enriched_restaurants: DataFrame) -> DataFrame:
    """Restaurants, and those without a cooking time, per cooking bin."""
    return enriched_restaurants.groupBy("cooking_bin").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count_if(F.col("estimated_cooking_time").isNull()).cast("bigint").alias(
            "null_time_restaurants"
        ),
    )


def top_restaurants_by_orders(restaurants: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` restaurants with most order rows; ties by id in binary order.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n merged once, so no
    task sorts the whole table.
    """
    totals = order_totals(orders).select("restaurant_id", "order_rows")
    r = restaurants.select("id", "restaurant_name")
    ranked = (
        r.join(totals, r["id"] == totals["restaurant_id"], "left")
        .select("id", "restaurant_name", F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"))
        .orderBy(F.col("order_rows").desc(), F.col("id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("order_rows").desc(), F.col("id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "restaurant_name", "order_rows"
    )


def _strip(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def orphan_orders(
    orders: DataFrame, restaurants: DataFrame, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Orders no restaurant receives, per day and reason.

    ``null_restaurant_id``; ``variant_of_known_id`` when trimming and
    upper-casing both sides finds a restaurant; else ``unknown_restaurant_id``.
    The restaurant ids are broadcast when proven small, so the orders are
    filtered where they are read.  What is left is counted per day and id before
    it meets the folded ids, so many orders without an id cost no more than one.
    """
    ids = broadcast_if_small(restaurants.select(F.col("id").alias("_id")), broadcast_limit_bytes)
    missing = orders.join(ids, orders["restaurant_id"] == ids["_id"], "left_anti")
    folded = restaurants.select(F.upper(_strip(F.col("id"))).alias("_fold")).distinct()
    counts = missing.groupBy("dt", "restaurant_id").agg(F.count(F.lit(1)).alias("_rows"))
    m = counts.withColumn("_key", F.upper(_strip(F.col("restaurant_id"))))
    m = m.join(folded, m["_key"] == folded["_fold"], "left")
    reason = (
        F.when(F.col("restaurant_id").isNull(), F.lit("null_restaurant_id"))
        .when(F.col("_fold").isNotNull(), F.lit("variant_of_known_id"))
        .otherwise(F.lit("unknown_restaurant_id"))
    )
    return m.groupBy("dt", reason.alias("reason")).agg(F.sum("_rows").alias("order_rows"))


def restaurants_without_orders(
    restaurants: DataFrame,
    orders: DataFrame,
    bins=COOKING_BINS,
    default: int = COOKING_BIN_DEFAULT,
) -> DataFrame:
    """Restaurants whose id no order refers to, with category and cooking bin."""
    used = orders.where(F.col("restaurant_id").isNotNull()).select("restaurant_id").distinct()
    lonely = restaurants.join(used, restaurants["id"] == used["restaurant_id"], "left_anti")
    return lonely.select(
        "id", "category", cooking_bin("estimated_cooking_time", bins, default).alias("cooking_bin")
    )


def daily_orders_by_status(landed: DataFrame) -> DataFrame:
    """Order rows, price total and discount total per (day, exact status)."""
    return landed.groupBy("dt", "status").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.col("price").cast("bigint")).alias("price_sum"),
        F.sum("discount").cast(schemas.DISCOUNT_SUM).alias("discount_sum"),
    )


def normalized_category_report(summary: DataFrame) -> DataFrame:
    """Mean discount per folded category: case, edge spaces and accent forms merged.

    The folding (Unicode NFC) runs only on the distinct labels, which are few,
    and is joined back to the per-restaurant summary.
    """
    labels = (
        summary.where(F.col("category").isNotNull())
        .select(F.col("category").alias("_label"))
        .distinct()
    )
    keys = labels.withColumn("category_key", category_key(F.col("_label")))
    s = summary.join(keys, summary["category"] == keys["_label"], "left")
    return s.groupBy("category_key").agg(
        mean_from_sum(F.sum("discount_sum"), F.sum("discount_rows")).alias("avg_discount"),
        F.count_distinct("id").alias("restaurants"),
        F.count_distinct("category").alias("labels"),
    )


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``UNION ALL`` of labelled row counts, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast(T.LongType()))


def late_order_report(valid_orders: DataFrame, lateness_seconds: int = 48 * 3600) -> DataFrame:
    """Per delivered order file: how its valid records' order times relate to the file time.

    Order times are read as UTC and compared with the file's arrival instant in
    microseconds, independent of the session time zone.  ``late_records`` lag
    the file by more than the lateness bound (the records a streaming count
    drops), ``ahead_records`` are later than the file, ``null_time_records``
    have no time; ``max_lag_seconds`` is the largest lag (NULL without times).
    """
    order_us = order_instant_micros("order_created_timestamp")
    lag = F.unix_micros(F.col("file_time")) - order_us
    return valid_orders.groupBy("file_name", "file_time").agg(
        F.count(F.lit(1)).alias("valid_records"),
        F.count_if(lag > F.lit(lateness_seconds * 1_000_000)).cast("bigint").alias("late_records"),
        F.count_if(lag < 0).cast("bigint").alias("ahead_records"),
        F.count_if(F.col("order_created_timestamp").isNull()).cast("bigint").alias("null_time_records"),
        F.floor(F.max(lag) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def status_transition_report(valid_orders: DataFrame, slice_rows: int = 1_000_000) -> DataFrame:
    """How often an order's status changes from one value to another across deliveries.

    Input: valid delivered order records (file_name, file_time, record_no, id,
    status).  Per non-NULL order id, records are taken in (file_time,
    file_name, record_no) order; status is folded (surrounding white space
    trimmed, upper case, empty as NULL).  Each record whose folded status
    differs from the previous record's of the same id (NULL equal to NULL)
    counts as one transition.  One row per (from_status, to_status):
    transitions and orders (distinct ids with that transition).
    """
    folded = F.upper(_strip(F.col("status")))
    rows = valid_orders.where(F.col("id").isNotNull()).select(
        "id", "file_time", "file_name", "record_no", F.when(folded != "", folded).alias("status")
    )
    ev = with_previous(rows, "id", ["file_time", "file_name"], "record_no", F.struct("status"), slice_rows)
    changes = ev.where(F.col("_prev").isNotNull() & ~F.col("status").eqNullSafe(F.col("_prev.status")))
    return changes.groupBy(F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("id").alias("orders"),
    )


def driver_daily_workload(landed: DataFrame) -> DataFrame:
    """Per driver and order day: orders, completed and cancelled ones, restaurants served.

    Orders without a driver are left out; status is folded (surrounding white
    space trimmed, upper case) before it is compared.
    """
    status = F.upper(_strip(F.col("status")))
    return landed.where(F.col("driver_id").isNotNull()).groupBy("driver_id", "dt").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(status == "COMPLETED").cast("bigint").alias("completed_rows"),
        F.count_if(status == "CANCELLED").cast("bigint").alias("cancelled_rows"),
        F.count_distinct("restaurant_id").alias("restaurants"),
    )


def repeat_customer_report(
    restaurants: DataFrame, orders: DataFrame, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Per restaurant category: customers, repeat customers and their share of orders.

    Over the restaurant-order join, orders with a user: a customer repeats in a
    category with two or more order rows there.  Every category of the
    restaurants appears (NULL its own group); repeat_order_share is NULL
    without orders.  Orders are first counted per (restaurant, user) on the
    map side, then per (category, user).
    """
    per_user = (
        orders.where(F.col("restaurant_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("restaurant_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    r = broadcast_if_small(restaurants.select("id", "category"), broadcast_limit_bytes)
    by_cat = (
        per_user.join(r, per_user["restaurant_id"] == r["id"], "inner")
        .groupBy("category", "user_id")
        .agg(F.sum("n").alias("n"))
    )
    stats = by_cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_customers"),
        F.sum("n").cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("bigint").alias("repeat_orders"),
    )
    cats = restaurants.select(F.col("category").alias("_cat")).distinct()
    out = cats.join(stats, cats["_cat"].eqNullSafe(stats["category"]), "left")
    return out.select(
        F.col("_cat").alias("category"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("repeat_customers", F.lit(0)).cast("bigint").alias("repeat_customers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("repeat_orders", F.lit(0)).cast("bigint").alias("repeat_orders"),
        F.when(F.col("orders") > 0, F.col("repeat_orders").cast("double") / F.col("orders").cast("double")).alias(
            "repeat_order_share"
        ),
    )


def category_day_of_week_report(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows and mean discount per restaurant category and weekday of the order time.

    Over the restaurant-order join, rows that carry an order; weekday is ISO
    (1 Monday to 7 Sunday) of the wall-clock order time, NULL when the time is
    NULL.  Orders are reduced per (restaurant, weekday) before the join.
    """
    totals = order_totals(
        orders.withColumn("day_of_week", (F.weekday("order_created_timestamp") + 1).cast("int")),
        ("restaurant_id", "day_of_week"),
    )
    r = restaurants.select("id", "category")
    j = totals.join(r, totals["restaurant_id"] == r["id"], "inner")
    return j.groupBy("category", "day_of_week").agg(
        F.sum("order_rows").cast("bigint").alias("order_rows"),
        mean_from_sum(F.sum("discount_sum"), F.sum("discount_rows")).alias("avg_discount"),
    )


def hourly_peak_report(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows per restaurant and hour of day, with the restaurant's busiest hour.

    The busiest hour is the earliest on a tie.  Orders without a time or of
    unknown restaurants are left out.  Orders are counted before they meet the
    restaurants, so at most 24 rows of a restaurant are joined.
    """
    hour = F.hour("order_created_timestamp").alias("order_hour")
    timed = orders.where("order_created_timestamp is not null and restaurant_id is not null")
    counts = timed.groupBy(F.col("restaurant_id").alias("id"), hour).agg(F.count("*").alias("order_rows"))
    busiest = F.max(F.struct("order_rows", -F.col("order_hour"))).over(Window.partitionBy("id"))
    known = counts.join(restaurants.select("id"), "id", "left_semi")
    return known.select("id", "order_hour", "order_rows", (-busiest["col2"]).alias("busiest_hour"))


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers who order again, by the week of their first order and the weeks since.

    Weeks start on Monday.  Each customer's weeks are made distinct first, so
    repeated orders and very active customers cost no more than others.
    """
    day = F.col("order_created_timestamp").cast("date")
    monday = F.date_sub(day, F.weekday(day)).alias("week")
    weeks = orders.where("user_id is not null and order_created_timestamp is not null").select("user_id", monday).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("customers"))).over(Window.partitionBy("cohort_week"))
    since = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    sized = active.select("cohort_week", since, "customers", size.alias("cohort_size"))
    return sized.withColumn("retention", F.col("customers") / F.col("cohort_size"))
