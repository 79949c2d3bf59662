"""Outages and expected orders; the orders of the first test are made up for it."""

from __future__ import annotations

import datetime as dt

from ladle import jobs, schemas
from ladle.operators import demand
from tests.conftest import data_dir


def test_outages(spark):
    day = lambda n: dt.datetime(2025, 1, 1, 23, 59) + dt.timedelta(n)
    visits = [("busy", n) for n in range(60) for _ in range(2) if not 30 <= n < 35] + [("calm", 0), ("calm", 50), ("other", 3)]
    rows = [(day(n), None, None, None, None, None, None, name) for name, n in visits] + [(None, *[None] * 6, "busy")]
    orders = spark.createDataFrame(rows, schemas.ORDER_SOURCE)
    restaurants = spark.createDataFrame([(name, *[None] * 5) for name in ("busy", "calm", "new")], schemas.RESTAURANT_SOURCE)
    found = demand.restaurant_outages(restaurants, orders, last=dt.date(2025, 3, 10))
    ongoing = ("busy", day(60).date(), 9, 2 * 28 - 2 * 3, 50 * 9 / 28, True)
    assert sorted(map(tuple, found.collect())) == [("busy", day(30).date(), 5, 56, 10.0, False), ongoing]
    assert demand.restaurant_outages(restaurants, orders.limit(0)).collect() == []
    assert {r.expected_orders for r in demand.order_demand_forecast(restaurants, orders.limit(0)).collect()} == {0.0}


def test_forecast_beats_the_week_before(spark):
    path, first = data_dir("sf0.01"), dt.date(2025, 3, 25)
    found = {(r.id, r.order_day): r for r in jobs.order_demand_forecast(spark, path).collect()}
    before = demand.daily_orders(jobs.src.read_restaurants(spark, path), jobs.src.read_orders(spark, path), first - dt.timedelta(7), first - dt.timedelta(1))
    same_day = {(r.id, r.day + dt.timedelta(7)): r.order_rows for r in before.collect()}
    error = sum((r.expected_orders - r.order_rows) ** 2 for r in found.values())
    assert error < sum((same_day.get(key, 0) - r.order_rows) ** 2 for key, r in found.items())
