"""Delivered CSV records built in tests; contents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ladle import schemas

ORDER_HEADER = ",".join(schemas.ORDER_COLUMNS)
RESTAURANT_HEADER = ",".join(schemas.RESTAURANT_COLUMNS)
U1 = "11111111-1111-4111-8111-111111111111"
U2 = "22222222-2222-4222-8222-222222222222"


def order_line(ts="2025-04-01 10:00:00", status="COMPLETED", price="100", discount="1.005",
               oid=U1, driver=U2, user=U2, rid="R00000001") -> str:
    return ",".join([ts, status, price, discount, oid, driver, user, rid])


def files(spark: SparkSession, deliveries: dict[str, tuple[dt.datetime, list[str]]], header: str) -> DataFrame:
    """Records of several delivered files: {name: (file_time, data lines)}."""
    rows = []
    for name, (when, lines) in deliveries.items():
        rows.append((name, when, 1, header))
        for i, line in enumerate(lines, start=2):
            rows.append((name, when, i, line))
    return spark.createDataFrame(rows, schemas.CSV_RECORDS)


def forget_tables(spark, wh):
    """Empty a warehouse's catalog, as a new process with an in-memory catalog starts with; the files stay."""
    for database, kind in ((wh.database, "VIEW"), (wh.versions, "TABLE")):
        for table in spark.catalog.listTables(database):
            spark.sql(f"DROP {kind} {database}.{table.name}")
