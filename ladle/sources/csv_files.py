"""Typed load of header CSV files by the PostgreSQL CSV rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle import schemas

# A NULL marker that no delivered value holds, so that only an unquoted empty
# field reads as NULL while a quoted empty field stays an empty string.
NULL_MARKER = "\u0000<null>\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
}


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record) of header CSV files, without headers and blank lines; one file is read by many tasks.

    Files are read by lines, in blocks.  A line starts a record if the quotes before it in its file are even in
    number, which follows from one count per block and a running count inside each.  Only lines of records with
    line breaks in them are brought together.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    inside = Window.partitionBy("file", "block").orderBy("at")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("sum"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    placed = lines.join(blocks, ["file", "block"]).select(
        *("file", "block", "at", "value", "quotes"),
        ((F.col("before") + F.sum("quotes").over(inside) - F.col("quotes")) % 2 == 0).alias("starts"),
        ((F.col("block") == 0) & (F.row_number().over(inside) == 1)).alias("header"),
    )
    whole = F.col("starts") & (F.col("quotes") % 2 == 0)
    # A broken record's lines follow its first one, in this block or an earlier one.
    broken = placed.where(~whole)
    first = F.last(F.when(F.col("starts"), F.col("at")), ignorenulls=True)
    opened = broken.groupBy("file", "block").agg(F.max(F.when(F.col("starts"), F.col("at"))).alias("last"))
    opened = opened.select("file", "block", F.last("last", ignorenulls=True).over(earlier).alias("open"))
    ordered = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    joined = (
        broken.withColumn("first", first.over(inside)).join(opened, ["file", "block"])
        .groupBy("file", F.coalesce("first", "open"))
        .agg(F.array_join(F.transform(ordered, lambda line: line["value"]), "\n").alias("record"), F.max("header").alias("header"))
    )
    records = placed.where(whole).select(F.col("value").alias("record"), "header").union(joined.select("record", "header"))
    bare = F.regexp_replace("record", r"\r\z", "")
    return records.where(~F.col("header")).select(bare.alias("record")).where("record <> ''")


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    fail_fast: bool = True,
) -> DataFrame:
    """Load header CSV files into declared columns, by position.

    Unquoted empty fields become NULL, ``""`` an empty string, doubled quotes
    one quote, and quoted line breaks stay inside the value.  Files are split
    across tasks either way; turn ``multi_line`` off for files known to hold no
    quoted line breaks, which saves looking for them.  ``fail_fast`` aborts on a
    malformed row as a bulk copy does.
    """
    mode = {"mode": "FAILFAST" if fail_fast else "PERMISSIVE"}
    if not multi_line:
        return spark.read.schema(schema).options(**CSV_OPTIONS, **mode).csv(path)
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | mode | {"multiLine": "true"}
    return read_csv_records(spark, path).select(F.from_csv("record", schemas.ddl(schema), options).alias("row")).select("row.*")
