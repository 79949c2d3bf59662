"""Alarms for orders that reach no final status in time, while order files keep arriving.

Every micro-batch logs its valid records in a warehouse table and then looks for the
orders whose time ran out between the latest file before it and its own latest file.
Each order thus comes up in one batch alone, however often it is delivered again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladle.functions.text import packed_id, unpacked_id
from ladle.sinks.warehouse import Warehouse
from ladle.sources import csv_records
from ladle.streaming.orders import query_id, run_batches

ALARMS = "stuck_order_alarms"
SIGHTINGS = "stuck_order_sightings"
FINAL_STATUSES = ("COMPLETED", "CANCELLED", "REFUNDED", "FAILED")


def sightings(records: DataFrame) -> DataFrame:
    """(id, at, file_name, record_no, status) of the valid order records, ids in their short form.

    One more row, without an id, has the time of the latest file, whatever that file holds.
    """
    # A batch has few files, and checking records takes most of its time.
    spread = records.repartition(records.sparkSession.sparkContext.defaultParallelism)
    flagged = csv_records.flag_order_records(spread)
    rows = flagged.where(F.col("reason").isNull() & F.col("id").isNotNull()).select(
        packed_id(F.col("id")).alias("id"),
        F.unix_micros("file_time").alias("at"),
        "file_name",
        "record_no",
        F.upper(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status"),
    )
    latest = records.agg(F.max(F.unix_micros("file_time")).alias("at"))
    return rows.unionByName(latest, allowMissingColumns=True)


def stuck_orders(
    seen: DataFrame, since: int | None, until: int, hours: int = 24, final_statuses: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """(id, first_seen, alarm_time, last_status) of orders without a final status ``hours`` after their first record.

    ``seen`` has the sightings of all files so far.  Alarms are those with a time from ``since`` to before
    ``until``, in microseconds; a final status that comes later withdraws none.
    """
    wait = hours * 3_600_000_000
    seen = seen.where("id is not null")
    begun = seen.where(F.col("at") < until - wait)
    if since is not None:
        begun = begun.where(F.col("at") >= since - wait)
    due = begun.groupBy("id").agg(F.min("at").alias("first_seen"))
    in_time = seen.join(due, "id").where(F.col("at") <= F.col("first_seen") + wait)
    orders = in_time.groupBy("id", "first_seen").agg(
        F.min("at").alias("earliest"),
        F.coalesce(F.bool_or(F.col("status").isin(*final_statuses)), F.lit(False)).alias("settled"),
        F.max(F.struct("at", "file_name", "record_no", "status")).alias("last"),
    )
    # An order with an earlier record had its time before.
    return orders.where((F.col("earliest") == F.col("first_seen")) & ~F.col("settled")).select(
        unpacked_id(F.col("id")).alias("id"),
        F.timestamp_micros("first_seen").alias("first_seen"),
        F.timestamp_micros(F.col("first_seen") + wait).alias("alarm_time"),
        F.col("last.status").alias("last_status"),
    )


def alarm_stream(records: DataFrame, warehouse: Warehouse, checkpoint: str, hours: int = 24) -> StreamingQuery:
    """Write each alarm once to the table ``stuck_order_alarms``, also across a restart.

    ``records`` is a stream of delivered order records whose files arrive in order of their file time.  An
    alarm is written once any file is later than its time.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        stream = query_id(warehouse.spark, checkpoint)
        token = f"alarms-{stream}-{batch_id}"
        rows = sightings(df).withColumns({"stream": F.lit(stream), "batch": F.lit(batch_id).cast("long")})
        warehouse.append(rows, SIGHTINGS, ["stream", "batch"], token=f"{token}-s")
        seen = warehouse.read(SIGHTINGS).where((F.col("stream") == stream) & (F.col("batch") <= batch_id))
        before = F.when(F.col("batch") < batch_id, F.col("at"))
        since, until = seen.where("id is null").agg(F.max(before), F.max("at")).first()
        warehouse.append(stuck_orders(seen, since, until, hours), ALARMS, (), token=token)

    return run_batches(records, batch, checkpoint)
