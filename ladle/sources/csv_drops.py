"""Delivered CSV files as records: one row per record of each file.

A folder of delivered CSV files becomes the record table the record jobs read
``(file_name, file_time, record_no, record)``: each file is read whole (a
quoted line break must stay inside its record, so a file is not split across
tasks), cut into records at line breaks outside quotes, and numbered from 1.
``file_time`` is the file's modification time and ``file_name`` its path
relative to the folder.  Works for batch reads and, through
``spark.readStream``, for files arriving in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One record and its line break; a quoted field may hold line breaks.
_RECORD = r'((?:"(?:[^"]|"")*+"|[^"\r\n]++)*+)(?:\r\n|\n|\r)'


def records_from_text(files: DataFrame, folder: str) -> DataFrame:
    """Cut whole-file text rows (``value``, ``_metadata``) into numbered records."""
    base = folder.rstrip("/") + "/"
    # Every record, the last one included, ends with exactly one line break.
    text = F.concat(F.regexp_replace(F.col("value"), r"(\r\n|\n|\r)\z", ""), F.lit("\n"))
    records = F.when(F.length("value") > 0, F.regexp_extract_all(text, F.lit(_RECORD), 1)).otherwise(
        F.array().cast("array<string>")
    )
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rel = F.when(path.startswith(base), F.expr(f"substring(_path, {len(base) + 1})")).otherwise(F.col("_path"))
    with_path = files.withColumn("_path", path)
    return with_path.select(
        rel.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.posexplode(records).alias("pos", "record"),
    ).select("file_name", "file_time", (F.col("pos") + 1).cast("bigint").alias("record_no"), "record")


def read_csv_drops(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Records of every delivered CSV file below ``folder``."""
    files = (
        spark.read.text(folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select("value", "_metadata")
    )
    return records_from_text(files, _qualified(spark, folder))


def stream_csv_drops(spark: SparkSession, folder: str, pattern: str = "*.csv", max_files_per_trigger: int = 1) -> DataFrame:
    """Records of delivered CSV files as they arrive in ``folder``."""
    files = (
        spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
        .text(folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select("value", "_metadata")
    )
    return records_from_text(files, _qualified(spark, folder))


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath()
