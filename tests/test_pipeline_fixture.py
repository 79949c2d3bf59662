"""Landing, enrichment, join and reports on the edge-case fixture."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from ladle.operators import enrich, landing, reports
from ladle.operators.join import restaurant_order_join
from tests import fixtures


def _enriched(spark):
    r = enrich.enrich_restaurants(landing.land_restaurants(fixtures.restaurants(spark)))
    o = enrich.enrich_orders(landing.land_orders(fixtures.orders(spark)))
    return r, o


def test_bins_cover_gaps_bounds_and_nulls(spark):
    r, _ = _enriched(spark)
    got = dict(r.select("id", "cooking_bin").collect())
    assert got == {rid: b for rid, _, _, b in fixtures.RESTAURANTS}


def test_landed_orders_round_half_away_and_day_key(spark):
    o = landing.land_orders(fixtures.orders(spark))
    assert o.schema["discount"].dataType.simpleString() == "decimal(23,2)"
    got = sorted(o.select("id", "discount", "dt").collect())
    want = sorted(
        (f"00000000-0000-4000-8000-{i:012d}", d, day)
        for i, (_, _, _, d, day) in enumerate(fixtures.ORDERS)
    )
    assert [tuple(x) for x in got] == want


def test_coordinates_round_to_eight_places(spark):
    r = landing.land_restaurants(fixtures.restaurants(spark))
    row = r.first()
    assert row["latitude"] == D("13.12345679") and row["longitude"] == D("-100.12345679")
    assert row["dt"] == "latest"
    assert r.schema["latitude"].dataType.simpleString() == "decimal(29,8)"


def test_discount_no_null_keeps_discount(spark):
    _, o = _enriched(spark)
    rows = o.select("discount", "discount_no_null").collect()
    for d, dn in rows:
        assert dn == (d if d is not None else D("0.00"))
    assert o.schema["discount_no_null"].dataType.simpleString() == "decimal(23,2)"


def test_discount_report(spark):
    r, o = _enriched(spark)
    got = dict(reports.avg_discount_by_category(reports.restaurant_order_summary(r, o)).collect())
    assert got == fixtures.DISCOUNT_REPORT


def test_bin_report(spark):
    r, o = _enriched(spark)
    got = dict(reports.row_count_by_cooking_bin(reports.restaurant_order_summary(r, o)).collect())
    assert got == fixtures.BIN_REPORT


def test_join_rows_and_columns(spark):
    r, o = _enriched(spark)
    for limit in (0, 1 << 30):
        j = restaurant_order_join(r, o, broadcast_limit_bytes=limit)
        assert j.count() == 14
        assert "id" not in j.columns and {"restaurant_dt", "order_dt"} <= set(j.columns)
        assert j.where(F.col("restaurant_id") == "R99").count() == 0


def test_reports_from_summary_equal_direct_aggregates(spark):
    r, o = _enriched(spark)
    j = restaurant_order_join(r, o)
    direct = dict(j.groupBy("category").agg(F.round(F.avg("discount"), 2)).collect())
    bins = dict(j.groupBy("cooking_bin").count().collect())
    assert direct == fixtures.DISCOUNT_REPORT
    assert bins == fixtures.BIN_REPORT


def test_folded_categories_merge_label_variants(spark):
    labels = ["Caf\u00e9", "cafe\u0301", "  CAF\u00c9 ", "Thai", "thai", "   ", "", None]
    rows = [(f"R{i}", "name", c, None, None, None) for i, c in enumerate(labels)]
    r = enrich.enrich_restaurants(landing.land_restaurants(spark.createDataFrame(rows, fixtures.restaurants(spark).schema)))
    orders = [
        (None, "COMPLETED", 1, D(d), f"00000000-0000-4000-8000-{i:012d}", None, None, f"R{i}")
        for i, d in enumerate(["1.00", "2.00", "3.00", "4.00", "6.00", "7.00", "8.00", "9.00"])
    ]
    o = enrich.enrich_orders(landing.land_orders(spark.createDataFrame(orders, fixtures.orders(spark).schema)))
    got = {r.category_key: (r.avg_discount, r.restaurants, r.labels)
           for r in reports.normalized_category_report(reports.restaurant_order_summary(r, o)).collect()}
    assert got == {
        "café": (D("2.00"), 3, 3),
        "thai": (D("5.00"), 2, 2),
        None: (D("8.00"), 3, 2),
    }
