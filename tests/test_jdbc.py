"""JDBC reads in slices and writes by mode, against an in-process database."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from ladle import schemas
from ladle.operators import landing
from ladle.plans import refresh
from ladle.session import unique_name
from ladle.sources import jdbc
from ladle.sources import tables as src
from tests.conftest import bag, data_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
READ = {**DERBY, "pushDownPredicate": "false"}


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


@pytest.mark.parametrize("slices,lo,hi", [(1, None, None), (3, 0, 1000), (7, 300, 400), (4, -10, -5)])
def test_sliced_read_returns_every_row_once(spark, slices, lo, hi):
    url = _url()
    orders = src.read_orders(spark, data_dir("odd"))
    jdbc.write_jdbc(orders, url, "ORDERS", "overwrite", DERBY)
    column = "PRICE" if lo is not None else None
    back = jdbc.read_jdbc(spark, url, "ORDERS", READ, slices, column, lo, hi, schema=schemas.ORDER_SOURCE)
    assert back.rdd.getNumPartitions() == (slices if column else 1)
    assert back.schema == schemas.ORDER_SOURCE
    assert bag(back.collect()) == bag(orders.collect())


def test_modes(spark):
    url = _url()
    df = spark.createDataFrame([("a", 1), (None, 2)], "category string, n int")
    jdbc.write_jdbc(df, url, "T", "Append", DERBY)
    jdbc.write_jdbc(df, url, "T", "APPEND", DERBY)
    assert jdbc.read_jdbc(spark, url, "T", READ).count() == 4
    jdbc.write_jdbc(df, url, "T", "overwrite", DERBY)
    assert jdbc.read_jdbc(spark, url, "T", READ).count() == 2
    with pytest.raises(ValueError):
        jdbc.write_jdbc(df, url, "T", "ignore", DERBY)
    assert jdbc.read_jdbc(spark, url, "T", READ).count() == 2


def test_predicate_slices_cover_every_row_once(spark):
    url = _url()
    orders = src.read_orders(spark, data_dir("odd"))
    jdbc.write_jdbc(orders, url, "ORDERS", "overwrite", DERBY)
    # Raw SQL: the table's columns were created as quoted lower-case names.
    slices = ['"price" < 200', '"price" >= 200 AND "price" < 500', '"price" >= 500', '"price" IS NULL']
    back = jdbc.read_jdbc(spark, url, "ORDERS", READ, schema=schemas.ORDER_SOURCE, predicates=slices)
    assert back.rdd.getNumPartitions() == 4
    assert bag(back.collect()) == bag(orders.collect())


@pytest.mark.parametrize("column", ['"n"', '"name"', '"at"'])
def test_balanced_slices_of_skewed_values(spark, column):
    url = _url()
    skewed = F.pow(F.col("id") / 100, F.lit(6)).cast("int")
    rows = spark.range(2000).select(
        F.when(F.col("id") % 50 > 0, skewed + F.col("id")).alias("n"),
        F.concat(F.lit("it's "), F.lpad(F.col("id").cast("string"), 6, "0")).alias("name"),
        F.timestamp_seconds(skewed + F.col("id")).cast("timestamp_ntz").alias("at"),
    )
    jdbc.write_jdbc(rows, url, "SKEWED", "overwrite", {**DERBY, "createTableColumnTypes": "name VARCHAR(40)"})
    slices = jdbc.balanced_slices(spark, url, "SKEWED", column, 8, READ)
    back = jdbc.read_jdbc(spark, url, "SKEWED", READ, predicates=slices)
    counts = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert len(counts) == 8 and max(counts) < 2 * 2000 / 8
    assert bag(back.collect()) == bag(rows.collect())


def test_small_and_empty_tables_are_one_slice(spark):
    url = _url()
    jdbc.write_jdbc(spark.range(3), url, "FEW", "overwrite", DERBY)
    assert jdbc.balanced_slices(spark, url, "FEW", '"id"', 8, READ) == ["1 = 1"]


def test_landing_from_a_database_equals_the_sources(spark):
    url, folder = _url(), data_dir("odd")
    orders, restaurants = src.read_orders(spark, folder), src.read_restaurants(spark, folder)
    jdbc.write_jdbc(orders, url, "ORDER_DETAIL", "overwrite", DERBY)
    jdbc.write_jdbc(restaurants, url, "RESTAURANT_DETAIL", "overwrite", DERBY)
    target = refresh.new_target(spark, tempfile.mkdtemp(prefix="ladle-jdbc-"), unique_name("food"))
    landed = refresh.land_from_database(target, url, READ, "db", slice_by=('"price"', '"latitude"'))
    for got, want in zip(landed, (landing.land_orders(orders), landing.land_restaurants(restaurants)), strict=True):
        assert bag(got.select(*want.columns, "Source").collect()) == bag(want.withColumn("Source", F.lit("db")).collect())
