"""Whole-file behaviour of delivered CSV files: bulk copies and resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_outcome(flagged: DataFrame, records: DataFrame, bad) -> DataFrame:
    """Per file: whether a whole-file bulk copy succeeds and where it first fails.

    ``flagged`` holds the checked data records, ``bad`` a boolean column that
    marks records the copy rejects.  Files without data records load.
    """
    files = records.select("file_name").distinct()
    per_file = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.min(F.when(bad, F.col("record_no"))).alias("first_bad_record_no"),
    )
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.col("first_bad_record_no").isNull().alias("loaded"),
        F.coalesce("data_records", F.lit(0)).cast("bigint").alias("data_records"),
        F.col("first_bad_record_no").cast("bigint"),
    )


def repeats_earlier_id(flagged: DataFrame) -> DataFrame:
    """Mark records whose id already occurred at a lower record_no of the file.

    A bulk copy into a table keyed by id fails on the second occurrence.  The
    first occurrence per (file, id) comes from a grouped minimum, joined back.
    """
    keyed = flagged.where(~F.col("bad_field_count") & F.col("id").isNotNull())
    first = keyed.groupBy("file_name", "id").agg(F.min("record_no").alias("_first_no"))
    out = flagged.join(first, ["file_name", "id"], "left")
    return out.withColumn(
        "repeats_id", F.coalesce(F.col("record_no") > F.col("_first_no"), F.lit(False))
    ).drop("_first_no")


def _content_fingerprint(records: DataFrame) -> DataFrame:
    """Per file: record count and two independent order-aware content hashes.

    Each record is hashed together with its position, and the hashes are
    summed, so the fingerprint of a file of any size is one partial aggregate.
    """
    h1 = F.xxhash64(F.col("record_no"), F.col("record")).cast("decimal(38,0)")
    h2 = F.conv(F.substring(F.sha2(F.concat_ws("\u0001", F.col("record_no").cast("string"), F.col("record")), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    return records.groupBy("file_name", "file_time").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    )


def file_resend_detection(records: DataFrame) -> DataFrame:
    """Files whose record sequence equals that of an earlier delivered file.

    Candidates share (record count, fingerprint); each is paired with the
    earliest file of its group by (file_time, file_name), and the pairing is
    then verified record by record on (record_no, text), so the answer is
    exact and no group emits more than one pair per file.
    """
    fp = _content_fingerprint(records)
    order = F.struct("file_time", "file_name")
    groups = fp.groupBy("records", "_h1", "_h2").agg(
        F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    cand = fp.join(groups, ["records", "_h1", "_h2"]).where(
        F.col("file_name") != F.col("_first.file_name")
    ).select("file_name", F.col("_first.file_name").alias("original_file_name"), "records")
    a = records.join(cand.select("file_name"), "file_name", "left_semi").select(
        "file_name", "record_no", "record"
    )
    originals = cand.select(F.col("original_file_name").alias("file_name")).distinct()
    b = records.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original_file_name"),
        F.col("record_no"),
        F.col("record").alias("_orig_record"),
    )
    pairs = cand.join(a, "file_name").join(b, ["original_file_name", "record_no"], "left")
    verified = pairs.groupBy("file_name", "original_file_name", "records").agg(
        F.count_if(F.col("record") == F.col("_orig_record")).alias("_same")
    )
    return verified.where(F.col("_same") == F.col("records")).select(
        "file_name", "original_file_name", F.col("records").cast("bigint")
    )
