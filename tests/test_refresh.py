"""Refresh runs: a failed landing stops the run; repeated runs keep the reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ladle import jobs
from ladle.operators.landing import spread_by_day
from ladle.plans import refresh as plan
from ladle.session import unique_name
from ladle.sinks.csv_export import read_export
from ladle.sources import tables as src
from tests.conftest import bag, data_dir
from tests.records import forget_tables


class Stop(Exception):
    pass


def _target(spark):
    return plan.new_target(spark, tempfile.mkdtemp(prefix="ladle-refresh-"), unique_name("food"))


def test_failed_landing_skips_the_transformation(spark):
    folder = data_dir("sf0.001")
    target = _target(spark)

    def hook(point):
        if point == "landed:orders":
            raise Stop(point)

    with pytest.raises(Stop):
        plan.refresh(target, src.read_orders(spark, folder), src.read_restaurants(spark, folder), hook=hook)
    assert target.warehouse.list_tables() == ["order_detail"]


def test_restarted_run_lands_each_table_once(spark):
    folder = data_dir("sf0.001")
    orders, restaurants = src.read_orders(spark, folder), src.read_restaurants(spark, folder)
    target = _target(spark)

    def landed_files():
        return {t: set(target.warehouse.read(t).inputFiles()) for t in (plan.LANDED_ORDERS, plan.LANDED_RESTAURANTS)}

    def hook(point):
        if point == "appended:restaurants":
            raise Stop(point)

    with pytest.raises(Stop):
        plan.refresh(target, orders, restaurants, run_id="first", hook=hook)
    before = landed_files()
    forget_tables(spark, target.warehouse)
    plan.refresh(target, orders, restaurants, run_id="first")
    assert landed_files() == before
    # A later run lands the tables anew, and so does an earlier one that comes after it.
    plan.refresh(target, orders, restaurants, run_id="second")
    second = landed_files()
    plan.refresh(target, orders, restaurants, run_id="first")
    assert all(not (before[t] & second[t]) and not (second[t] & landed_files()[t]) for t in before)
    assert target.warehouse.read(plan.ENRICHED_ORDERS).count() == 2 * orders.count()


def test_repeated_runs_export_the_reports_of_one_run(spark):
    folder = data_dir("sf0.01")
    target = _target(spark)
    audit = dict(plan.full_refresh(target, src.read_orders(spark, folder), src.read_restaurants(spark, folder), runs=3).collect())
    orders = src.read_orders(spark, folder).count()
    assert audit["order_detail"] == orders and audit["order_detail_enriched"] == 3 * orders
    discount = read_export(spark, target.export_path(plan.DISCOUNT_REPORT), plan.DISCOUNT_REPORT_SCHEMA)
    bins = read_export(spark, target.export_path(plan.BIN_REPORT), plan.BIN_REPORT_SCHEMA)
    assert bag(discount.collect()) == bag(jobs.avg_discount_by_category(spark, folder).collect())
    assert bag(bins.collect()) == bag(jobs.row_count_by_cooking_bin(spark, folder).collect())


def test_runs_must_be_positive(spark):
    with pytest.raises(ValueError):
        plan.full_refresh(_target(spark), None, None, runs=0)


def test_rows_are_spread_by_day_in_one_pass_and_a_large_day_over_tasks(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(number):
        seen.add(1)
        return None if number % 7 == 0 else f"order {number}"

    ids = F.udf(counted, "string")("id").alias("id")
    day = F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 10 == 1, "20250302").otherwise("20250301")
    rows = spark.range(0, 4000, 1, 8).select(ids, day.alias("dt"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        spread = spread_by_day(rows).select("id", "dt", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert seen.value == 4000
    assert len({r.task for r in spread if r.dt == "20250301"}) > 1
    expected = [(None if n % 7 == 0 else f"order {n}", {0: None, 1: "20250302"}.get(n % 10, "20250301")) for n in range(4000)]
    assert bag((r.id, r.dt) for r in spread) == bag(expected)
