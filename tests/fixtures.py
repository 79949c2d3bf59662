"""Small hand-built inputs with every edge case of the pipeline."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from ladle import schemas

# (id, category, cooking time) with the bin each must get.
RESTAURANTS = [
    ("R01", "thai", D("10.0"), 1),
    ("R02", "thai", D("40.0"), 1),
    ("R03", "thai", D("40.5"), 4),
    ("R04", "cafe", D("41.0"), 2),
    ("R05", "cafe", D("80.0"), 2),
    ("R06", "cafe", D("80.5"), 4),
    ("R07", "grill", D("81.0"), 3),
    ("R08", "grill", D("120.0"), 3),
    ("R09", "bakery", D("120.1"), 4),
    ("R10", None, D("9.9"), 4),
    ("R11", None, None, 4),
]

# (restaurant_id, order time, raw discount, landed discount, dt)
ORDERS = [
    ("R01", dt.datetime(2024, 1, 1, 0, 0, 0), D("1.005"), D("1.01"), "20240101"),
    ("R01", dt.datetime(2024, 1, 1, 23, 59, 59, 999999), None, None, "20240101"),
    ("R01", dt.datetime(2024, 1, 2, 0, 0, 0), D("2.004"), D("2.00"), "20240102"),
    ("R04", dt.datetime(2024, 2, 29, 12, 0, 0), D("-1.005"), D("-1.01"), "20240229"),
    ("R04", dt.datetime(2024, 2, 29, 12, 0, 0), D("-1.005"), D("-1.01"), "20240229"),
    ("R05", dt.datetime(2024, 1, 2, 9, 0, 0), D("0"), D("0.00"), "20240102"),
    ("R07", dt.datetime(2024, 12, 30, 8, 0, 0), None, None, "20241230"),
    ("R10", None, D("5"), D("5.00"), None),
    ("R99", dt.datetime(2024, 1, 2, 10, 0, 0), D("100"), D("100.00"), "20240102"),
    (None, dt.datetime(2024, 1, 2, 11, 0, 0), D("50"), D("50.00"), "20240102"),
]

DISCOUNT_REPORT = {"thai": D("1.51"), "cafe": D("-0.67"), "grill": None, "bakery": None, None: D("5.00")}
BIN_REPORT = {1: 4, 2: 3, 3: 2, 4: 5}


def restaurants(spark: SparkSession) -> DataFrame:
    rows = [
        (rid, f"name {rid}", cat, t, D("13.123456785"), D("-100.123456785"))
        for rid, cat, t, _ in RESTAURANTS
    ]
    return spark.createDataFrame(rows, schemas.RESTAURANT_SOURCE)


def orders(spark: SparkSession) -> DataFrame:
    rows = [
        (ts, "COMPLETED", 100, raw, f"00000000-0000-4000-8000-{i:012d}", None, None, rid)
        for i, (rid, ts, raw, _, _) in enumerate(ORDERS)
    ]
    return spark.createDataFrame(rows, schemas.ORDER_SOURCE)
