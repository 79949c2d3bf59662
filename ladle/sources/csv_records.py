"""Parse delivered CSV records into typed rows plus a quarantine with reasons.

Input is a DataFrame of raw records ``(file_name, file_time, record_no,
record)``, one row per record of a delivered file, record 1 being the header.
Each data record is split by the PostgreSQL CSV rules and every field is
checked against what the source table's declared type accepts.  One pass
yields a flagged frame from which the loaded rows, the quarantine and the
per-rule violation counts all follow, so the three never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle import schemas
from ladle.functions import records as R
from ladle.session import shared_dir

ORDER_RULES = ["field_count", *schemas.ORDER_COLUMNS]
RESTAURANT_RULES = [
    "field_count",
    "id",
    "estimated_cooking_time",
    "latitude",
    "longitude",
    "duplicate_id",
]


def _fields(records: DataFrame, n: int) -> DataFrame:
    data = records.where(F.col("record_no") > 1)
    return data.withColumn("_f", R.split_fields(F.col("record"))).withColumn(
        "_split_ok", R.field_count(F.col("_f")) == n
    )


def _settle(df: DataFrame) -> DataFrame:
    """Pass every row through a one-row generator, unchanged.

    Filters on the flags and the reason cannot move below a generator, so
    they do not drag the per-record split and checks into the filter, where
    they would run again for every reference.  Each record is split and
    checked exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, bad in checks:
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def flag_order_records(records: DataFrame) -> DataFrame:
    """Split and check order records.

    Returns one row per data record (record_no > 1) with the raw columns, a
    boolean ``bad_<rule>`` for every rule, ``reason`` (first failing rule in
    source column order, NULL when valid) and the typed order columns.
    """
    df = _fields(records, len(schemas.ORDER_COLUMNS))
    ok = F.col("_split_ok")
    v = {c: R.field(F.col("_f"), i) for i, c in enumerate(schemas.ORDER_COLUMNS)}
    typed = {
        "order_created_timestamp": R.to_timestamp(v["order_created_timestamp"]),
        "status": v["status"],
        "price": R.to_int(v["price"]),
        "discount": R.to_decimal(v["discount"]),
        "id": v["id"],
        "driver_id": v["driver_id"],
        "user_id": v["user_id"],
        "restaurant_id": v["restaurant_id"],
    }
    bad = {
        "field_count": ~ok,
        "order_created_timestamp": ok
        & v["order_created_timestamp"].isNotNull()
        & typed["order_created_timestamp"].isNull(),
        "status": ok & (F.length(v["status"]) > schemas.STATUS_MAX_LENGTH),
        "price": ok & v["price"].isNotNull() & typed["price"].isNull(),
        "discount": ok & v["discount"].isNotNull() & typed["discount"].isNull(),
        "restaurant_id": ok & (F.length(v["restaurant_id"]) > schemas.RESTAURANT_ID_MAX_LENGTH),
    }
    for c in ("id", "driver_id", "user_id"):
        bad[c] = ok & v[c].isNotNull() & ~R.is_uuid(v[c])
        typed[c] = F.when(v[c].isNotNull(), R.normalize_uuid(v[c]))
    cols = [F.coalesce(bad[r], F.lit(False)).alias(f"bad_{r}") for r in ORDER_RULES]
    out = df.select(
        "file_name",
        "file_time",
        "record_no",
        "record",
        *cols,
        *[F.when(ok, typed[c]).alias(c) for c in schemas.ORDER_COLUMNS],
    )
    reason = _first_reason([(r, F.col(f"bad_{r}")) for r in ORDER_RULES])
    return _settle(out.withColumn("reason", reason))


def flag_restaurant_records(records: DataFrame) -> DataFrame:
    """Split and check restaurant records, including the in-file key rule.

    ``bad_duplicate_id`` marks 6-field records whose non-NULL id also occurs in
    another 6-field record of the same file.  ``reason`` gives a column rule
    first and ``duplicate_id`` only when an id is shared among records that are
    otherwise valid, so every such record is set aside, the first one included.
    """
    df = _fields(records, len(schemas.RESTAURANT_COLUMNS))
    ok = F.col("_split_ok")
    v = {c: R.field(F.col("_f"), i) for i, c in enumerate(schemas.RESTAURANT_COLUMNS)}
    # Parsed with 30 places, so that rounding to 1 place is exact; numerals too
    # large for that type are far above the limit and invalid either way.
    cooking = F.round(R.to_decimal(v["estimated_cooking_time"], 38, 30), 1)
    typed = {
        "id": v["id"],
        "restaurant_name": v["restaurant_name"],
        "category": v["category"],
        "estimated_cooking_time": F.when(
            F.abs(cooking) < schemas.COOKING_TIME_LIMIT, cooking
        ).cast(schemas.COOKING_TIME),
        "latitude": R.to_decimal(v["latitude"]),
        "longitude": R.to_decimal(v["longitude"]),
    }
    bad = {
        "field_count": ~ok,
        "id": ok & (v["id"].isNull() | (F.length(v["id"]) > schemas.RESTAURANT_ID_MAX_LENGTH)),
        "estimated_cooking_time": ok
        & v["estimated_cooking_time"].isNotNull()
        & typed["estimated_cooking_time"].isNull(),
        "latitude": ok & v["latitude"].isNotNull() & typed["latitude"].isNull(),
        "longitude": ok & v["longitude"].isNotNull() & typed["longitude"].isNull(),
    }
    col_rules = RESTAURANT_RULES[:-1]
    flagged = _settle(df.select(
        "file_name",
        "file_time",
        "record_no",
        "record",
        *[F.coalesce(bad[r], F.lit(False)).alias(f"bad_{r}") for r in col_rules],
        *[F.when(ok, typed[c]).alias(c) for c in schemas.RESTAURANT_COLUMNS],
    ))
    column_fault = F.lit(False)
    for r in col_rules[1:]:
        column_fault = column_fault | F.col(f"bad_{r}")
    # Ids shared within a file: one aggregate over (file, id) pairs, partially
    # combined before the shuffle, joined back on the same key.
    six = flagged.where(~F.col("bad_field_count") & F.col("id").isNotNull())
    shared_any = (
        six.groupBy("file_name", "id").count().where(F.col("count") > 1)
        .select("file_name", "id", F.lit(True).alias("_shared_any"))
    )
    shared_valid = (
        six.where(~column_fault)
        .groupBy("file_name", "id").count().where(F.col("count") > 1)
        .select("file_name", "id", F.lit(True).alias("_shared_valid"))
    )
    out = (
        flagged.join(shared_any, ["file_name", "id"], "left")
        .join(shared_valid, ["file_name", "id"], "left")
        .withColumn("bad_duplicate_id", F.coalesce(F.col("_shared_any"), F.lit(False)))
    )
    reason = _first_reason(
        [(r, F.col(f"bad_{r}")) for r in col_rules]
        + [("duplicate_id", F.coalesce(F.col("_shared_valid"), F.lit(False)))]
    )
    return out.withColumn("reason", reason).drop("_shared_any", "_shared_valid")


def stored(flagged: DataFrame) -> DataFrame:
    """Checked records in the shared checkpoint folder, so that no use checks them again.

    Of the text only that of invalid records is kept, which the quarantine shows, and of the flags the reason.
    """
    shared_dir(flagged.sparkSession)
    text = F.when(F.col("reason").isNotNull(), F.col("record"))
    flags = [c for c in flagged.columns if c.startswith("bad_")]
    return flagged.withColumn("record", text).drop(*flags).checkpoint()


def order_rows(flagged: DataFrame) -> DataFrame:
    """Typed order rows of the valid records, keyed by (file_name, record_no)."""
    return flagged.where(F.col("reason").isNull()).select(
        "file_name", "record_no", *schemas.ORDER_COLUMNS
    )


def restaurant_rows(flagged: DataFrame) -> DataFrame:
    """Typed restaurant rows of the valid records, with their file time."""
    return flagged.where(F.col("reason").isNull()).select(
        "file_name", "file_time", "record_no", *schemas.RESTAURANT_COLUMNS
    )


def quarantine(flagged: DataFrame) -> DataFrame:
    """Invalid data records with their text unchanged and the first reason."""
    return flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "record_no", "record", "reason"
    )


def constraint_report(flagged: DataFrame, rules: list[str]) -> DataFrame:
    """Violations per rule, every rule present with zero included.

    One aggregate computes all counts; the result is unpivoted into
    ``(rule, violations)`` rows.
    """
    counts = flagged.agg(
        *[F.count_if(F.col(f"bad_{r}")).alias(r) for r in rules]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )
