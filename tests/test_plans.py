"""Physical plans: pruned scans, partition filters, broadcast joins, no Python."""

from __future__ import annotations

import re

from ladle import jobs
from ladle.operators.join import restaurant_order_join
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_schema(text: str, table: str) -> str:
    for line in text.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line:
            m = re.search(r"ReadSchema: (struct<[^>]*>)", line)
            if m:
                return m.group(1)
    raise AssertionError(f"no scan of {table}")


def test_flagship_reads_two_order_columns_and_no_python(spark):
    p = plan(jobs.avg_discount_by_category(spark, data_dir("sf0.01")))
    assert scan_schema(p, "/order_detail") == "struct<discount:decimal(38,18),restaurant_id:string>"
    assert "PythonUDF" not in p and "EvalPython" not in p
    assert "partial_sum" in p or "partial_count" in p


def test_report_plans_stay_in_the_jvm(spark):
    for name in ["row_count_by_cooking_bin", "avg_discount_by_category_day", "orphan_orders",
                 "order_duplicate_report", "order_csv_load", "restaurant_upsert", "file_resend_detection"]:
        p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "EvalPython" not in p, name


def test_day_range_reads_only_its_partitions(spark):
    df = jobs.landed_orders_for_days(spark, data_dir("sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in p and "20250301" in p


def test_small_restaurant_side_is_broadcast_and_orders_not_shuffled(spark):
    folder = data_dir("sf0.01")
    j = restaurant_order_join(jobs.enriched_restaurants(spark, folder), jobs.enriched_orders(spark, folder))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(j)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" in p
    assert "hashpartitioning(restaurant_id" not in p.replace(" ", "")


def test_each_record_is_split_once(spark):
    p = plan(jobs.order_csv_load(spark, data_dir("sf0.01")))
    assert p.count("regexp_extract_all") == 1


def test_large_restaurant_side_uses_a_splittable_inner_join(spark):
    folder = data_dir("sf0.01")
    j = restaurant_order_join(
        jobs.enriched_restaurants(spark, folder), jobs.enriched_orders(spark, folder), broadcast_limit_bytes=0
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(j)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in p and "Inner" in p
    assert "LeftOuter" not in p
    assert j.count() == restaurant_order_join(
        jobs.enriched_restaurants(spark, folder), jobs.enriched_orders(spark, folder)
    ).count()
