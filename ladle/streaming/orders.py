"""Streaming jobs over arriving order and restaurant record files.

The input is a folder where each arriving file holds delivered CSV records
``(file_name, file_time, record_no, record)``, with all records of a delivered
file in one arriving file, so a micro-batch always sees whole delivered files.
Every job keeps its progress in a checkpoint folder; a stopped query restarted
on the same checkpoint replays an unfinished micro-batch with the same batch
id, and all writes are idempotent per batch id, so nothing is lost or doubled.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladle import schemas
from ladle.functions import mean_from_sum, order_instant_micros
from ladle.plans.dimension_store import DimensionStore
from ladle.plans.drops import LANDED_DROPS, QUARANTINE, landed_rows
from ladle.sinks.warehouse import FileSystem, Warehouse
from ladle.sources import csv_records

DAILY_COUNTS = "stream_daily_order_counts"
CATEGORY_TOTALS = "stream_restaurant_order_totals"

Batch = Callable[[DataFrame, int], None]


def record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Arriving record files as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.CSV_RECORDS)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(folder)
    )


def run_batches(stream: DataFrame, batch: Batch, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Hand a stream's micro-batches to ``batch`` until the files present are read."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(batch)
        .start()
    )


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of a checkpoint folder; it outlives restarts."""
    return json.loads(FileSystem(spark, checkpoint).read_text(f"{checkpoint.rstrip('/')}/metadata"))["id"]


def land_order_stream(
    records: DataFrame, warehouse: Warehouse, checkpoint: str, name: str = "order_landing"
) -> StreamingQuery:
    """Land valid order records by day and quarantine the rest, per micro-batch."""

    def batch(df: DataFrame, batch_id: int) -> None:
        flagged = csv_records.flag_order_records(df)
        token = f"{name}-{query_id(warehouse.spark, checkpoint)}-{batch_id}"
        warehouse.append(landed_rows(flagged), LANDED_DROPS, ["dt"], token=f"{token}-l")
        warehouse.append(csv_records.quarantine(flagged), QUARANTINE, (), token=f"{token}-q")

    return run_batches(records, batch, checkpoint)


def valid_orders(records: DataFrame) -> DataFrame:
    """Typed rows of the valid order records with their file time."""
    flagged = csv_records.flag_order_records(records)
    return flagged.where(F.col("reason").isNull()).select("file_time", *schemas.ORDER_COLUMNS)


def on_time(orders: DataFrame, lateness_seconds: int) -> DataFrame:
    """Rows whose order time, read as UTC, is at most the lateness before the file time.

    Both instants are compared as microseconds since the epoch, so the result
    does not depend on the session time zone.  NULL times are dropped.
    """
    order_us = order_instant_micros("order_created_timestamp")
    file_us = F.unix_micros(F.col("file_time"))
    return orders.where(
        F.col("order_created_timestamp").isNotNull()
        & (file_us - order_us <= F.lit(lateness_seconds * 1_000_000))
    )


def daily_order_count_stream(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    lateness_seconds: int = 48 * 3600,
) -> StreamingQuery:
    """Running order rows and discount totals per order day.

    The running totals live in the query's state store (one row per day);
    after each micro-batch the complete result replaces the result table.
    """
    rows = on_time(valid_orders(records), lateness_seconds)
    totals = rows.groupBy(F.date_format("order_created_timestamp", "yyyyMMdd").alias("dt")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.round("discount", 2)).cast(schemas.DISCOUNT_SUM).alias("discount_sum"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite(df, DAILY_COUNTS)

    return run_batches(totals, batch, checkpoint, "complete")


def restaurant_totals_stream(records: DataFrame, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Running discount sums and counts per restaurant id of the valid records.

    State holds one row per restaurant id; the per-category mean follows by
    joining these totals to the restaurants (``category_means``).
    """
    rows = valid_orders(records).where(F.col("restaurant_id").isNotNull())
    totals = rows.groupBy("restaurant_id").agg(
        F.count("discount").alias("discount_rows"),
        F.sum(F.round("discount", 2)).cast(schemas.DISCOUNT_SUM).alias("discount_sum"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite(df, CATEGORY_TOTALS)

    return run_batches(totals, batch, checkpoint, "complete")


def category_means(restaurants: DataFrame, totals: DataFrame) -> DataFrame:
    """Mean discount per category of ``restaurants`` from per-restaurant totals."""
    r = restaurants.select("id", "category")
    j = r.join(totals, r["id"] == totals["restaurant_id"], "left")
    return j.groupBy("category").agg(
        mean_from_sum(F.sum("discount_sum"), F.sum("discount_rows")).alias("avg_discount")
    )


def restaurant_change_stream(
    records: DataFrame, warehouse: Warehouse, checkpoint: str, base: DataFrame, name: str = "restaurant_changes"
) -> StreamingQuery:
    """Merge each micro-batch's delivered files into the restaurant dimension table.

    The in-file duplicate rule is applied per delivered file, which a
    micro-batch always holds whole.  ``base`` is the dimension before the first
    file; one arriving late still loses to records with a greater (file_time,
    file_name, record_no).
    """
    store = DimensionStore(warehouse, base)

    def batch(df: DataFrame, batch_id: int) -> None:
        store.apply(df, token=f"{name}-{query_id(warehouse.spark, checkpoint)}-{batch_id}")

    return run_batches(records, batch, checkpoint)
