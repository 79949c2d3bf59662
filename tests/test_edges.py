"""Values at the edges of what the source tables allow, and results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ladle import schemas
from ladle.functions import mean_from_sum, order_instant_micros, records
from ladle.functions.text import packed_id, unpacked_id
from ladle.operators import dimension, reports
from ladle.plans.dimension_store import DimensionStore
from ladle.session import new_work_dir, unique_name
from ladle.sinks.warehouse import Warehouse
from ladle.sources.csv_drops import read_csv_drops
from ladle.streaming import orders as streams


def test_mean_has_no_upper_limit(spark):
    rows = [(Decimal("1000000000000000000.00"), 1), (Decimal("5000000000000000000000.01"), 7), (Decimal("-0.01"), 8), (None, 0)]
    df = spark.createDataFrame(rows, "s decimal(38,2), n long")
    got = [r[0] for r in df.select(mean_from_sum(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("1000000000000000000.00"), Decimal("714285714285714285714.29"), Decimal("0.00"), None]


@pytest.mark.parametrize("record", ['"' + 'a""b,' * 50_000 + '",x', "a" * 300_000 + ",x"])
def test_fields_of_any_length(spark, tmp_path, record):
    df = spark.createDataFrame([(record,)], "record string")
    fields = records.split_fields(F.col("record"))
    size, second = df.select(records.field_count(fields), records.field(fields, 1)).first()
    assert (size, second) == (2, "x")
    (tmp_path / "a.csv").write_text(record + "\n" + record)
    assert [r.record for r in read_csv_drops(spark, str(tmp_path)).orderBy("record_no").collect()] == [record] * 2


def test_typed_text_ends_where_it_ends(spark):
    df = spark.createDataFrame([("12\n", "12")], "bad string, good string")
    assert tuple(df.select(records.to_int(F.col("bad")), records.to_int(F.col("good"))).first()) == (None, 12)


def test_order_instant_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 7, 1, 0, 0, 0, 1), dt.datetime(1960, 1, 1, 5)]
    expected = [int((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) for t in times]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
        assert [r[0] for r in df.orderBy("i").select(order_instant_micros("t")).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("backwards", [False, True])
def test_asof_join_takes_the_last_of_two_versions_at_one_instant(spark, backwards):
    at = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    versions = [("R1", v, f"v{v}", "c", None, start, end) for v, start, end in ((1, None, at), (2, at, at), (3, at, None))]
    columns = "id string, version int, restaurant_name string, category string, estimated_cooking_time decimal(5,1), valid_from timestamp, valid_to timestamp"
    history = spark.createDataFrame(versions[::-1] if backwards else versions, columns)
    order = (dt.datetime(2025, 4, 2), "COMPLETED", 1, None, "o", None, None, "R1")
    orders = spark.createDataFrame([order], schemas.ORDER_SOURCE)
    assert dimension.orders_with_restaurant_version(orders, history).first().version == 3


def _orders(spark, rows):
    """Made-up orders of (time, user, restaurant)."""
    full = [(t, "COMPLETED", 1, None, str(i), None, user, restaurant) for i, (t, user, restaurant) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.ORDER_SOURCE)


def test_hourly_peaks(spark):
    at = lambda day, hour: dt.datetime(2025, 1, day, hour, 59)
    rows = [(at(1, 9), "u", "R1"), (at(2, 9), "u", "R1"), (at(1, 8), "u", "R1"), (at(3, 8), None, "R1"), (at(1, 12), "u", "R1")]
    rows += [(None, "u", "R1"), (at(1, 9), "u", "r1"), (at(1, 9), "u", None), (at(1, 0), "u", "R2")]
    restaurants = spark.createDataFrame([(i, None, None, None, None, None) for i in ("R1", "R2", "R3")], schemas.RESTAURANT_SOURCE)
    got = {tuple(r) for r in reports.hourly_peak_report(restaurants, _orders(spark, rows)).collect()}
    assert got == {("R1", 8, 2, 8), ("R1", 9, 2, 8), ("R1", 12, 1, 8), ("R2", 0, 1, 0)}


def test_retention_cohorts(spark):
    day = lambda m, d: dt.datetime(2025, m, d, 23)
    rows = [(day(1, 5), "a", None), (day(1, 6), "a", None), (day(1, 6), "a", None), (day(1, 5), "b", None), (day(1, 20), "b", None)]
    rows += [(day(1, 8), "c", None), (None, "c", None), (day(1, 1), None, None)]
    got = {tuple(r) for r in reports.customer_retention_cohorts(_orders(spark, rows)).collect()}
    first, second = dt.date(2024, 12, 30), dt.date(2025, 1, 6)
    assert got == {(first, 0, 2, 2, 1.0), (first, 1, 1, 2, 0.5), (first, 3, 1, 2, 0.5), (second, 0, 1, 1, 1.0)}


def _delivery(name, hour, *lines):
    """A made-up delivered file."""
    at = dt.datetime(2025, 4, 1, hour, tzinfo=dt.timezone.utc)
    return [(name, at, i, line) for i, line in enumerate(("header", *lines), 1)]


def test_dimension_table_takes_each_delivery_once(spark):
    wh = Warehouse(spark, new_work_dir(spark, "dimension"), unique_name("dimension"))
    store = DimensionStore(wh, spark.createDataFrame([("R1", "old", None, None, None, None)], schemas.RESTAURANT_SOURCE))
    first = spark.createDataFrame(_delivery("b.csv", 5, "R1,new,c,10,1,1", "R2,two,c,10,1,1", "too,short"), schemas.CSV_RECORDS)
    late = spark.createDataFrame(_delivery("a.csv", 4, "R1,late,c,10,1,1", "R3,three,c,10,1,1"), schemas.CSV_RECORDS)
    for records_, names in ((first, {"R1": "new", "R2": "two"}), (first, {"R1": "new", "R2": "two"}), (late, {"R1": "new", "R2": "two", "R3": "three"})):
        store.apply(records_)
        assert {r.id: r.restaurant_name for r in wh.read("restaurant_detail").collect()} == names
    assert wh.read("restaurant_detail_quarantine").count() == 1


def test_streams_with_separate_checkpoints_share_a_warehouse(spark, tmp_path):
    wh = Warehouse(spark, new_work_dir(spark, "streams"), unique_name("streams"))
    for name in ("one", "two"):
        line = f"2025-04-01 10:00:00,COMPLETED,1,,{'0' * 31}{len(name)},,,R1"
        records_ = spark.createDataFrame(_delivery(f"{name}.csv", 11, line), schemas.CSV_RECORDS)
        records_.write.parquet(str(tmp_path / name))
        for _ in range(2):
            stream = streams.record_stream(spark, str(tmp_path / name))
            streams.land_order_stream(stream, wh, str(tmp_path / f"checkpoint-{name}")).awaitTermination()
    assert wh.read(streams.LANDED_DROPS).count() == 2


def test_packed_ids_give_every_text_back(spark):
    uuid = "0820dff9-2628-43d0-8759-33e9624beff0"
    texts = [None, "", "a", uuid, uuid.upper(), uuid + "\n", "é\x00", "\x01" + "a" * 16]
    packed = spark.createDataFrame([(t,) for t in texts], "t string").select(packed_id(F.col("t")).alias("p")).repartition(1)
    found = packed.select(unpacked_id(F.col("p")).alias("t"), F.length("p").alias("n")).collect()
    assert {r.t for r in found} == set(texts) and [r.n for r in found if r.t == uuid] == [17]
