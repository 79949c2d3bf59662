"""Delivered records correct landed orders once, day by day; orders and records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ladle import jobs, schemas
from ladle.operators import landing, reports
from ladle.plans import corrections
from ladle.plans import refresh as plan
from ladle.plans.corrections import IncrementalRefresh, OrderCorrections
from ladle.session import unique_name
from ladle.sinks.csv_export import read_export
from ladle.sources import tables as src
from tests import records as R
from tests.conftest import bag, data_dir

T0 = dt.datetime(2025, 4, 1, 12)
IDS = [f"{i:08d}-1111-4111-8111-111111111111" for i in range(6)]


class Stop(Exception):
    pass


def target(spark):
    return plan.new_target(spark, tempfile.mkdtemp(prefix="ladle-corrections-"), unique_name("food"))


def landed(spark, rows):
    """A warehouse with landed orders: (day of March 2025 or None, status, id) each."""
    source = [
        (day and dt.datetime(2025, 3, day, 12), status, 100, Decimal("1.005"), oid, R.U1, R.U2, "R1") for day, status, oid in rows
    ]
    found = target(spark)
    plan.land_orders(found, spark.createDataFrame(source, schemas.ORDER_SOURCE))
    return found.warehouse


def delivery(spark, name, hours, *lines):
    """One file: (day of March 2025, status, id) per record."""
    texts = [R.order_line(ts=f"2025-03-{day:02d} 10:00:00", status=status, oid=oid) for day, status, oid in lines]
    return R.files(spark, {name: (T0 + dt.timedelta(hours=hours), texts)}, R.ORDER_HEADER)


def rows(merge):
    return sorted((r.dt, r.status, r.id or "") for r in merge.landed().collect())


def stored(merge):
    """Data files per day."""
    found = merge.landed().select("dt", F.input_file_name().alias("file")).distinct().collect()
    return {day: {r.file for r in found if r.dt == day} for day in {r.dt for r in found}}


@pytest.mark.parametrize(("sent", "moved"), [(corrections.SENT_IDS, 1), (0, 3)])
def test_rows_that_stay_are_moved_only_if_many_go(spark, monkeypatch, sent, moved):
    merge = OrderCorrections(landed(spark, [(1, "NEW", IDS[0]), (1, "NEW", IDS[1]), (1, "NEW", None)]))
    counts, spread = [], landing.spread_by_day
    monkeypatch.setattr(corrections, "SENT_IDS", sent)
    monkeypatch.setattr(landing, "spread_by_day", lambda df: counts.append(df.count()) or spread(df))
    merge.run(delivery(spark, "a.csv", 1, (1, "COMPLETED", IDS[0])))
    assert counts == [moved]
    assert rows(merge) == [("20250301", "COMPLETED", IDS[0]), ("20250301", "NEW", ""), ("20250301", "NEW", IDS[1])]


def counted(spark, records):
    """Records, and how often the text of one has been read."""
    seen = spark.sparkContext.accumulator(0)

    def text(record):
        seen.add(1)
        return record

    return records.withColumn("record", F.udf(text, "string")("record")), seen


def test_delivered_records_are_checked_once(spark):
    merge = OrderCorrections(landed(spark, [(1, "NEW", IDS[0])]))
    sent, seen = counted(spark, delivery(spark, "a.csv", 1, (1, "COMPLETED", IDS[0]), (2, "NEW", "no id"), (2, "PAID", "")))
    merge.run(sent)
    assert 3 <= seen.value <= sent.count() == 4
    assert rows(merge) == [("20250301", "COMPLETED", IDS[0]), ("20250302", "PAID", "")]
    assert [(r.record_no, r.reason, "no id" in r.record) for r in merge.quarantined().collect()] == [(3, "id", True)]


def test_only_days_with_changes_are_rewritten(spark):
    merge = OrderCorrections(landed(spark, [(1, "NEW", IDS[0]), (1, "NEW", None), (1, "NEW", None), (2, "NEW", IDS[1]), (3, "NEW", IDS[2]), (3, "OLD", IDS[2])]))
    before = stored(merge)
    merge.run(delivery(spark, "b.csv", 5, (1, "COMPLETED", IDS[0]), (4, "PAID", "")))
    after = stored(merge)
    assert after["20250302"] == before["20250302"] and after["20250303"] == before["20250303"]
    assert after["20250301"] != before["20250301"] and set(after) == {*before, "20250304"}
    # An older file that arrives late changes nothing, and neither does the same content again.
    merge.run(delivery(spark, "a.csv", 1, (2, "LATE", IDS[0])).union(delivery(spark, "b.csv", 5, (1, "COMPLETED", IDS[0]))))
    assert stored(merge) == after
    # An order that moves to another day leaves its old one, here the last of its day.
    merge.run(delivery(spark, "c.csv", 6, (5, "COMPLETED", IDS[1]), (3, "NEW", IDS[2])))
    assert rows(merge) == [
        ("20250301", "COMPLETED", IDS[0]), ("20250301", "NEW", ""), ("20250301", "NEW", ""),
        ("20250303", "NEW", IDS[2]), ("20250304", "PAID", ""), ("20250305", "COMPLETED", IDS[1]),
    ]
    R.forget_tables(spark, merge.wh)
    assert len(rows(OrderCorrections(merge.wh))) == 6


@pytest.mark.parametrize("stop", ["appended:changes", "appended:totals", "written:order_detail", "appended:quarantine"])
def test_stopped_merge_is_finished_once(spark, stop):
    wh = landed(spark, [(None, "NEW", IDS[0]), (2, "NEW", IDS[1])])

    def hook(point):
        if point == stop:
            raise Stop(point)

    first = delivery(spark, "a.csv", 1, (1, "COMPLETED", IDS[0]), (2, "PAID", ""))
    with pytest.raises(Stop):
        OrderCorrections(wh, hook).run(first)
    merge = OrderCorrections(wh)
    merge.run(first.union(delivery(spark, "b.csv", 2, (2, "PAID", ""))))
    assert rows(merge) == [("20250301", "COMPLETED", IDS[0]), ("20250302", "NEW", IDS[1]), ("20250302", "PAID", ""), ("20250302", "PAID", "")]
    assert bag(merge.totals().collect()) == bag(reports.order_totals(merge.landed()).collect())


def test_files_in_any_order_and_runs_give_the_same_reports(spark):
    folder = data_dir("sf0.001")
    orders, restaurants = src.read_order_records(spark, folder), src.read_restaurant_records(spark, folder)
    names = [r.file_name for r in orders.union(restaurants).select("file_name").distinct().collect()]
    random.Random(1).shuffle(names)
    found = target(spark)
    plan.land(found, src.read_orders(spark, folder), src.read_restaurants(spark, folder))
    for arrived in (names[: len(names) // 3], names, names):
        IncrementalRefresh(found).run(*(records.where(F.col("file_name").isin(arrived)) for records in (orders, restaurants)))
    merge = OrderCorrections(found.warehouse)
    assert bag(merge.landed().collect()) == bag(jobs.order_correction_merge(spark, folder).collect())
    assert bag(merge.totals().where("order_rows > 0").select("restaurant_id", "order_rows", "discount_rows").collect()) == bag(
        reports.order_totals(merge.landed()).select("restaurant_id", "order_rows", "discount_rows").collect()
    )
    discount = read_export(spark, found.export_path(plan.DISCOUNT_REPORT), plan.DISCOUNT_REPORT_SCHEMA)
    assert bag(discount.collect()) == bag(jobs.incremental_refresh(spark, folder).collect())
