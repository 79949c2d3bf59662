"""Stuck-order alarms: one per order that gets no final status in time, however its files arrive."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ladle.session import unique_name
from ladle.sinks.warehouse import Warehouse
from ladle.streaming import alarms
from ladle.streaming import orders as streams
from tests import records as R

T0 = dt.datetime(2025, 4, 1, 12, 0, 0)
#: Hours after T0, and the orders with their status, of each delivered file.
FILES = [
    (0, {"stuck": "created", "settled": "CREATED", "late": "CREATED"}),
    (10, {"stuck": "PREPARING"}),
    (10, {"settled": " completed "}),
    (24, {"stuck": "on_route"}),
    (25, {"late": "COMPLETED", "new": "CREATED"}),
    (26, {"stuck": "CREATED", "settled": "CREATED"}),
    (80, {}),
]
IDS = {order: f"00000000-0000-4000-8000-{n:012d}" for n, order in enumerate(("late", "new", "settled", "stuck"))}
EXPECTED = [("late", 0, 24, "CREATED"), ("new", 25, 49, "CREATED"), ("stuck", 0, 24, "ON_ROUTE")]


class Stop(Exception):
    pass


@pytest.mark.parametrize(("files_at_once", "stop_at"), [(1, 9), (3, None)])
def test_each_stuck_order_has_one_alarm(spark, files_at_once, stop_at):
    root = tempfile.mkdtemp(prefix="ladle-alarms-")
    wh = Warehouse(spark, f"{root}/wh", unique_name("s"))
    for n, (hours, orders) in enumerate(FILES):
        lines = [R.order_line(oid=IDS[order], status=status) for order, status in orders.items()]
        delivered = R.files(spark, {f"f{n}.csv": (T0 + dt.timedelta(hours=hours), lines)}, R.ORDER_HEADER)
        delivered.coalesce(1).write.mode("append").parquet(f"{root}/in")
    append, calls = wh.append, []

    def stopping_append(*args, **kwargs):
        append(*args, **kwargs)
        calls.append(args)
        if len(calls) == stop_at:
            raise Stop("after a write, before the batch ends")

    wh.append = stopping_append
    for _ in range(2):
        query = alarms.alarm_stream(streams.record_stream(spark, f"{root}/in", files_at_once), wh, f"{root}/checkpoint")
        try:
            query.awaitTermination()
        except Exception as stopped:
            assert "before the batch ends" in str(stopped)
    found = [
        (r.id, (r.first_seen - T0) / dt.timedelta(hours=1), (r.alarm_time - T0) / dt.timedelta(hours=1), r.last_status)
        for r in wh.read(alarms.ALARMS).collect()
    ]
    assert sorted(found) == [(IDS[order], *rest) for order, *rest in EXPECTED]


def test_no_order_costs_a_python_call(spark, capsys):
    root = tempfile.mkdtemp(prefix="ladle-alarms-")
    wh = Warehouse(spark, f"{root}/wh", unique_name("s"))
    R.files(spark, {"a.csv": (T0, [R.order_line(status="CREATED")])}, R.ORDER_HEADER).coalesce(1).write.parquet(f"{root}/in")
    append = wh.append

    def explained_append(df, *args, **kwargs):
        df.explain()
        append(df, *args, **kwargs)

    wh.append = explained_append
    query = alarms.alarm_stream(streams.record_stream(spark, f"{root}/in"), wh, f"{root}/checkpoint")
    query.awaitTermination()
    query.explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert "Pandas" not in plans and "Python" not in plans
