"""Reading and writing relational database tables over JDBC."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_MODES = ("overwrite", "append")


def write_mode(mode: str) -> str:
    """Normalise a write mode; 'overwrite' and 'append' in any letter case.

    Any other name is refused before anything is written, so a typo cannot
    silently duplicate data.
    """
    m = (mode or "").strip().lower()
    if m not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use 'overwrite' or 'append'")
    return m


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 1,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10000,
    schema: T.StructType | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel slices.

    With a numeric slicing ``column`` and bounds, Spark issues one range query
    per slice; the first slice also takes values below the lower bound and
    NULLs, the last one values above the upper bound, so no row is lost or
    doubled whatever the bounds.  Without a column the table is read in one
    slice.  Timestamps come back without a time zone.  ``schema`` casts the
    columns to declared types (e.g. wider decimals than the database keeps).

    ``predicates`` slices a table without a usable numeric or time column: one
    slice per WHERE condition, e.g. hash buckets written in the database's own
    SQL.  The conditions must cover every row exactly once, NULLs included.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a slicing column needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    if predicates:
        props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = reader.load()
    if schema is not None:
        by_name = {c.lower(): c for c in df.columns}
        df = df.select(*[df[by_name[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema])
    return df


def balanced_slices(
    spark: SparkSession, url: str, table: str, column: str, slices: int, properties: dict[str, str] | None = None
) -> list[str]:
    """Conditions that cut a table into ranges of ``column`` with about as many rows each, for ``read_jdbc``.

    The database numbers the rows in order of the column, which may hold numbers, times or text, and returns
    only the values at the cuts.  NULLs are in the first slice.  A value on many rows isn't split, so there can
    be fewer slices.  ``column`` is written as the database's own SQL needs it.
    """
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    ordered = f"SELECT v, ROW_NUMBER() OVER () AS n FROM (SELECT {column} AS v FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}) o"
    rows = reader.option("query", f"SELECT COUNT({column}) AS n FROM {table}").load().first()[0]
    if slices < 2 or rows < slices:
        return ["1 = 1"]
    places = ", ".join(str(rows * i // slices + 1) for i in range(1, slices))
    found = reader.option("query", f"SELECT v FROM ({ordered}) p WHERE n IN ({places})").load().collect()
    cuts = [_literal(v) for v in sorted({r[0] for r in found})]
    ranges = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:], strict=False)]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *ranges, f"{column} >= {cuts[-1]}"]


def _literal(value: object) -> str:
    """A number, time or text as every database's JDBC driver reads it."""
    if isinstance(value, (int, float, Decimal)):
        return str(value)
    text = str(value).replace("'", "''")
    return f"{{ts '{text}'}}" if isinstance(value, datetime) else f"'{text}'"


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    truncate: bool = False,
) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table.

    ``overwrite`` drops and recreates the table from the frame's schema, or
    with ``truncate`` empties it and keeps its definition (grants, indexes).
    The table is created when absent in either mode.
    """
    m = write_mode(mode)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size)).option("truncate", str(truncate).lower())
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(m).save()
