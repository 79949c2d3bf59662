"""Restaurant dimension maintenance: latest-wins upsert and dated history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle import schemas
from ladle.functions import order_instant_micros
from ladle.operators.sequences import with_previous

VALUE_COLUMNS = schemas.RESTAURANT_COLUMNS[1:]


def latest_records(records: DataFrame) -> DataFrame:
    """Per id, the valid record with the greatest (file_time, file_name, record_no).

    ``max`` over a struct is a partially combined aggregate, so an id with very
    many records does not gather them in one task.
    """
    order = F.struct(
        "file_time",
        "file_name",
        "record_no",
        *[F.col(c) for c in VALUE_COLUMNS],
    )
    latest = records.groupBy("id").agg(F.max(order).alias("_r"))
    return latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])


def restaurant_upsert(dimension: DataFrame, records: DataFrame) -> DataFrame:
    """Merge valid delivered records into the dimension, one row per id.

    New ids are inserted, ids with records are replaced whole by their latest
    record (NULL fields included), other rows stay; nothing is deleted.
    Merging the same records again gives the same dimension.
    """
    latest = latest_records(records).select(
        *[F.col(c).alias(f"_new_{c}") for c in schemas.RESTAURANT_COLUMNS], F.lit(True).alias("_new")
    )
    d = dimension.select(*schemas.RESTAURANT_COLUMNS)
    merged = d.join(latest, d["id"] == latest["_new_id"], "full_outer")
    take_new = F.coalesce(F.col("_new"), F.lit(False))
    cols = [F.coalesce(F.col("_new_id"), d["id"]).alias("id")]
    for c in VALUE_COLUMNS:
        cols.append(F.when(take_new, F.col(f"_new_{c}")).otherwise(d[c]).alias(c))
    out = merged.select(*cols)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RESTAURANT_SOURCE.fields])


def restaurant_history(
    dimension: DataFrame, records: DataFrame, slice_rows: int = 1_000_000
) -> DataFrame:
    """Type-2 history: one dated version per change of a restaurant's values.

    Version 1 is the dimension row (valid_from NULL) or, for a new id, its first
    valid record.  Records are taken in (file_time, file_name, record_no) order
    and a record whose values differ from the current version (NULL equal to
    NULL) closes it and opens the next one.  Because an unchanged record keeps
    the current values, comparing each record with its predecessor suffices.

    Each id's events are cut into slices of one delivered file and
    ``slice_rows`` consecutive record numbers.  Predecessors, version numbers
    and end times are found inside each slice and carried across slices
    through one summary row per slice, so no task holds more than one slice of
    a restaurant with very many records.
    """
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    slice_order = ["_src", "file_time", "file_name", "_slice"]
    slice_key = ["id", *slice_order]
    across = Window.partitionBy("id").orderBy(*slice_order)
    ev = with_previous(
        _events(dimension, records), "id", ["_src", "file_time", "file_name"], "record_no", values, slice_rows
    )
    ev = ev.withColumn("_opens", F.col("_prev").isNull() | ~values.eqNullSafe(F.col("_prev"))).drop("_prev")

    # Version numbers: opens in earlier slices plus opens so far in this slice;
    # a version ends where the next one opens, in this slice or a later one.
    counts = ev.groupBy(*slice_key).agg(F.count_if("_opens").alias("_n"))
    counts = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in slice_key],
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.first(F.when(F.col("_n") > 0, F.col("file_time")), ignorenulls=True)
        .over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("_next_open"),
        F.first(F.when(F.col("_n") > 0, F.lit(True)), ignorenulls=True)
        .over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("_later"),
    )
    versions = ev.where("_opens").join(counts, [ev[k].eqNullSafe(counts[f"_k_{k}"]) for k in slice_key]).select(
        *[ev[c] for c in ev.columns], "_offset", "_next_open", "_later"
    )
    opens_in_slice = Window.partitionBy(*slice_key).orderBy("record_no")
    next_here = F.lead("record_no").over(opens_in_slice)
    versions = versions.select(
        "id",
        (F.col("_offset") + F.row_number().over(opens_in_slice)).cast("int").alias("version"),
        *VALUE_COLUMNS,
        F.col("file_time").alias("valid_from"),
        F.when(next_here.isNotNull(), F.col("file_time")).otherwise(F.col("_next_open")).alias("valid_to"),
        (next_here.isNull() & F.col("_later").isNull()).alias("is_current"),
    )
    return versions


def _events(dimension: DataFrame, records: DataFrame) -> DataFrame:
    base = dimension.select(
        *schemas.RESTAURANT_COLUMNS,
        F.lit(None).cast(T.TimestampType()).alias("file_time"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(0).cast("bigint").alias("record_no"),
        F.lit(0).alias("_src"),
    )
    recs = records.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.RESTAURANT_SOURCE.fields],
        "file_time",
        "file_name",
        "record_no",
        F.lit(1).alias("_src"),
    )
    return base.unionByName(recs)


# Start of time for the first version of a restaurant known from the dimension.
_BEGINNING = "0001-01-01 00:00:00"


def orders_with_restaurant_version(
    orders: DataFrame, history: DataFrame, broadcast_limit_bytes: int | None = None
) -> DataFrame:
    """Each order with the restaurant version valid at its order time (as-of join).

    The order time is read as UTC; a version is valid from ``valid_from``
    (NULL: since always) up to, not including, ``valid_to``.  Orders with a
    NULL time or restaurant id, or of a restaurant without a version by then,
    get NULL version columns; every order row is kept.

    Version starts and orders of a restaurant form one stream in time order
    (a start before an order at the same instant).  The stream is range
    partitioned by (id, time), so each partition holds a contiguous stretch of
    it and a restaurant with very many orders spans many partitions.  Each
    order takes the latest start before it in its partition, or else the last
    start of the restaurant's earlier partitions, carried by one summary row
    per partition.  The version's values are then attached by an equi-join on
    (id, version), with the versions broadcast when proven small.
    """
    from ladle.operators.join import BROADCAST_LIMIT_BYTES, broadcast_if_small
    from ladle.session import shared_dir

    shared_dir(orders.sparkSession)
    limit = BROADCAST_LIMIT_BYTES if broadcast_limit_bytes is None else broadcast_limit_bytes
    order_us = order_instant_micros("order_created_timestamp")
    row = F.struct(*[F.col(c) for c in orders.columns])
    keyed = orders.select(F.timestamp_micros(order_us).alias("_t"), row.alias("_order"))
    timed = keyed.where(F.col("_t").isNotNull() & F.col("_order.restaurant_id").isNotNull())
    untimed = keyed.where(F.col("_t").isNull() | F.col("_order.restaurant_id").isNull())
    starts = history.select(
        F.col("id").alias("_id"),
        F.coalesce("valid_from", F.lit(_BEGINNING).cast("timestamp")).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("version").alias("_version"),
        F.lit(None).cast(keyed.schema["_order"].dataType).alias("_order"),
    )
    stream = starts.unionByName(
        timed.select(
            F.col("_order.restaurant_id").alias("_id"), "_t", F.lit(1).alias("_kind"),
            F.lit(None).cast("int").alias("_version"), "_order",
        )
    )
    # The partition number is written once with the rows (a reliable checkpoint
    # in the shared folder), so both uses below see the same partitioning.
    ranged = stream.repartitionByRange("_id", "_t", "_kind", "_version").withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    in_part = Window.partitionBy("_id", "_part").orderBy("_t", "_kind", "_version").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_here", F.last("_version", ignorenulls=True).over(in_part))
    last_start = ranged.groupBy("_id", "_part").agg(
        F.max_by(F.col("_version"), F.when(F.col("_kind") == 0, F.struct("_t", "_version"))).alias("_last")
    )
    before = Window.partitionBy("_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.select(
        F.col("_id").alias("_cid"),
        F.col("_part").alias("_cpart"),
        F.last("_last", ignorenulls=True).over(before).alias("_carried"),
    )
    picked = (
        ranged.where(F.col("_kind") == 1)
        .join(carried, (F.col("_id") == F.col("_cid")) & (F.col("_part") == F.col("_cpart")))
        .select("_order", F.coalesce("_here", "_carried").alias("version"))
    )
    every = picked.unionByName(untimed.select("_order", F.lit(None).cast("int").alias("version")))
    flat = every.select("_order.*", "version")
    versions = broadcast_if_small(
        history.select(
            F.col("id").alias("_vid"), F.col("version").alias("_vversion"),
            "restaurant_name", "category", "estimated_cooking_time",
        ),
        limit,
    )
    out = flat.join(
        versions,
        (flat["restaurant_id"] == versions["_vid"]) & (flat["version"] == versions["_vversion"]),
        "left",
    )
    return out.select(*orders.columns, "version", "restaurant_name", "category", "estimated_cooking_time")
