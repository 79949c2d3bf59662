"""Export a small report as one comma-separated file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladle.sources.csv_files import NULL_MARKER

EXPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # NULL is written as an empty unquoted field, an empty string as "".
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}


# Wall-clock and instant timestamps with all six fractional digits.
TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV part files, one per task, by the same rules.

    For tables of any size: the write runs in parallel and every part file has
    its own header line.  Timestamps keep microseconds.
    """
    df.write.mode(mode).options(**EXPORT_OPTIONS).options(**TIMESTAMP_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Replace folder ``path`` with exactly one CSV part file holding ``df``.

    Values with commas, quotes, line breaks or edge spaces are quoted and quotes
    doubled, so the file reads back unchanged with the matching reader.  The
    last stage runs as one task, so use it for reports, not for fact tables.
    """
    df.coalesce(1).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_export(spark, path: str, schema) -> DataFrame:
    """Read an exported report back under the same CSV rules."""
    opts = dict(EXPORT_OPTIONS)
    opts.update({"nullValue": NULL_MARKER, "emptyValue": "", "multiLine": "true"})
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df
