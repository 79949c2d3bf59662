"""Incremental file landing and streaming jobs land every record exactly once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ladle.plans.drops import OrderDropLoader
from ladle.session import unique_name
from ladle.sinks.warehouse import Warehouse
from ladle.streaming import orders as streams
from tests import records as R

T0 = dt.datetime(2025, 4, 1, 12, 0, 0)


def _deliveries(spark, n_files=4, start=0):
    out = {}
    for f in range(start, start + n_files):
        lines = [
            R.order_line(ts=f"2025-04-0{1 + f % 3} 1{j}:00:00", discount=f"{f}.{j}05", rid=f"R0000000{j}")
            for j in range(3)
        ]
        lines.append("")  # a blank record, quarantined
        lines.append(R.order_line(price="1.5"))  # a bad price, quarantined
        out[f"drop/f{f}.csv"] = (T0 + dt.timedelta(hours=f), lines)
    return R.files(spark, out, R.ORDER_HEADER)


class Stop(Exception):
    pass


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="ladle-drops-"), unique_name("d"))


@pytest.mark.parametrize(
    "point",
    ["select", "selected", "append:order_detail_landed", "written:order_detail_landed", "appended:landed", "appended:quarantine", "appended:processed"],
)
def test_stopped_drop_run_resumes_exactly_once(spark, point):
    wh = _wh(spark)
    first = _deliveries(spark, 2)
    everything = first.unionByName(_deliveries(spark, 2, start=2))

    def hook(p):
        if p == point:
            raise Stop(p)

    with pytest.raises(Stop):
        OrderDropLoader(wh, hook).run(first)
    loader = OrderDropLoader(wh)
    loader.run(everything)
    loader.run(everything)
    landed = loader.landed()
    assert landed.count() == 12
    assert landed.select("file_name", "record_no").distinct().count() == 12
    assert loader.quarantined().count() == 8
    assert sorted(set(r.reason for r in loader.quarantined().collect())) == ["field_count", "price"]
    assert landed.where(F.col("discount") == F.lit("0.01").cast("decimal(23,2)")).count() == 1


def test_stream_landing_replays_failed_batch_once(spark):
    root = tempfile.mkdtemp(prefix="ladle-stream-")
    drop, ckpt = f"{root}/in", f"{root}/ckpt"
    wh = Warehouse(spark, f"{root}/wh", unique_name("s"))
    recs = _deliveries(spark, 4)
    for f in range(4):
        recs.where(F.col("file_name") == f"drop/f{f}.csv").coalesce(1).write.mode("append").parquet(drop)
    calls = {"n": 0}
    real_append = wh.append

    def flaky_append(df, table, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            real_append(df, table, *args, **kwargs)
            raise Stop("after publishing, before the batch ends")
        return real_append(df, table, *args, **kwargs)

    wh.append = flaky_append
    q = streams.land_order_stream(streams.record_stream(spark, drop, 1), wh, ckpt)
    with pytest.raises(Exception):
        q.awaitTermination()
    wh.append = real_append
    streams.land_order_stream(streams.record_stream(spark, drop, 1), wh, ckpt).awaitTermination()
    landed = wh.read("order_detail_landed")
    assert landed.count() == 12
    assert landed.select("file_name", "record_no").distinct().count() == 12


def test_daily_counts_drop_late_and_null_times(spark):
    root = tempfile.mkdtemp(prefix="ladle-daily-")
    wh = Warehouse(spark, f"{root}/wh", unique_name("s"))
    lines = [
        R.order_line(ts="2025-04-01 11:00:00", discount="1.005"),
        R.order_line(ts="2025-03-30 11:00:00", discount="2"),  # exactly 48 hours before: kept
        R.order_line(ts="2025-03-30 10:59:59", discount="3"),  # late: dropped
        R.order_line(ts="", discount="4"),  # NULL time: dropped
        R.order_line(ts="2025-04-02 11:00:00", discount=""),  # later than the file: kept
    ]
    recs = R.files(spark, {"a.csv": (T0 - dt.timedelta(hours=1), lines)}, R.ORDER_HEADER)
    recs.write.parquet(f"{root}/in")
    streams.daily_order_count_stream(streams.record_stream(spark, f"{root}/in"), wh, f"{root}/ckpt").awaitTermination()
    got = {r.dt: (r.order_rows, r.discount_sum) for r in wh.read(streams.DAILY_COUNTS).collect()}
    assert {k: (v[0], None if v[1] is None else str(v[1])) for k, v in got.items()} == {
        "20250401": (1, "1.01"),
        "20250330": (1, "2.00"),
        "20250402": (1, None),
    }


def test_drop_loader_in_a_new_session_skips_processed_files(spark):
    wh = _wh(spark)
    recs = _deliveries(spark, 2)
    OrderDropLoader(wh).run(recs)
    R.forget_tables(spark, wh)
    loader = OrderDropLoader(Warehouse(spark, wh.root, wh.database))
    loader.run(recs.unionByName(_deliveries(spark, 1, start=2)))
    assert loader.landed().count() == 9
    assert loader.landed().select("file_name", "record_no").distinct().count() == 9


def test_restaurant_stream_late_file_loses_to_newer_records(spark):
    root = tempfile.mkdtemp(prefix="ladle-dim-")
    drop, ckpt = f"{root}/in", f"{root}/ckpt"
    wh = Warehouse(spark, f"{root}/wh", unique_name("s"))
    newer = R.files(spark, {"new.csv": (T0 + dt.timedelta(hours=2), ["A,newer,c,20,,", "B,only,c,,,"])}, R.RESTAURANT_HEADER)
    older = R.files(spark, {"old.csv": (T0, ["A,older,c,10,,", "C,x,c,abc,,"])}, R.RESTAURANT_HEADER)
    base = spark.createDataFrame([("A", "base", None, None, None, None), ("Z", "kept", None, None, None, None)],
                                 "id string, restaurant_name string, category string, estimated_cooking_time decimal(5,1), "
                                 "latitude decimal(38,18), longitude decimal(38,18)")
    for wave in (newer, older):
        wave.coalesce(1).write.mode("append").parquet(drop)
        streams.restaurant_change_stream(streams.record_stream(spark, drop), wh, ckpt, base).awaitTermination()
    got = {r.id: r.restaurant_name for r in wh.read("restaurant_detail").collect()}
    assert got == {"A": "newer", "B": "only", "Z": "kept"}
    assert [r.reason for r in wh.read("restaurant_detail_quarantine").collect()] == ["estimated_cooking_time"]
