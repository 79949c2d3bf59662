"""Reading source tables stored as Parquet files or catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ladle import schemas

ORDER_DETAIL = "order_detail"
RESTAURANT_DETAIL = "restaurant_detail"
ORDER_DETAIL_CSV = "order_detail_csv"
RESTAURANT_DETAIL_CSV = "restaurant_detail_csv"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order source table with its declared column types."""
    df = read_parquet_table(spark, folder, ORDER_DETAIL)
    return df.select(*[df[f.name].cast(f.dataType) for f in schemas.ORDER_SOURCE.fields])


def read_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """The restaurant source table with its declared column types."""
    df = read_parquet_table(spark, folder, RESTAURANT_DETAIL)
    return df.select(
        *[df[f.name].cast(f.dataType) for f in schemas.RESTAURANT_SOURCE.fields]
    )


def read_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order CSV records, one row per record."""
    return read_parquet_table(spark, folder, ORDER_DETAIL_CSV)


def read_restaurant_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered restaurant CSV records, one row per record."""
    return read_parquet_table(spark, folder, RESTAURANT_DETAIL_CSV)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read every partition of a catalog table (partition filters still prune)."""
    return spark.read.table(f"`{database}`.`{table}`")
