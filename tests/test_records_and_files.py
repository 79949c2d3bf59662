"""Record checks, resend detection and dimension merges on built records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ladle.operators import dimension, files
from ladle.sources import csv_records
from tests import records as R

T0 = dt.datetime(2025, 4, 1, 8, 0, 0)


def test_order_record_rules_and_first_reason(spark):
    lines = {
        2: R.order_line(),
        3: R.order_line(oid="{" + R.U1.upper() + "}"),
        4: R.order_line(oid=R.U1.replace("-", "")),
        5: R.order_line(ts="2025-04-31 10:00:00"),
        6: R.order_line(status="x" * 31),
        7: R.order_line(price="2147483648"),
        8: R.order_line(discount="abc"),
        9: R.order_line(oid="1234"),
        10: R.order_line(rid="R" * 21),
        11: R.order_line() + ",extra",
        12: "",
        13: R.ORDER_HEADER,
        14: R.order_line(ts="2025-04-01 10:00:00.1234567"),
        15: R.order_line(status='""', price="", discount="-0.5"),
        16: R.order_line(ts="", oid="1234", price="x"),
    }
    recs = R.files(spark, {"f.csv": (T0, [lines[i] for i in sorted(lines)])}, R.ORDER_HEADER)
    flagged = csv_records.flag_order_records(recs)
    reasons = {r.record_no: r.reason for r in flagged.collect()}
    assert reasons == {
        2: None, 3: None, 4: None, 5: "order_created_timestamp", 6: "status", 7: "price",
        8: "discount", 9: "id", 10: "restaurant_id", 11: "field_count", 12: "field_count",
        13: "order_created_timestamp", 14: "order_created_timestamp", 15: None, 16: "price",
    }
    ids = {r.record_no: r.id for r in csv_records.order_rows(flagged).collect()}
    assert ids[3] == ids[4] == R.U1
    row = [r for r in csv_records.order_rows(flagged).collect() if r.record_no == 15][0]
    assert row.status == "" and row.price is None and row.discount == D("-0.5")
    report = dict(csv_records.constraint_report(flagged, csv_records.ORDER_RULES).collect())
    # The repeated header (record 13) also breaks the id and price rules.
    assert report["field_count"] == 2 and report["id"] == 3 and report["price"] == 3
    assert set(report) == set(csv_records.ORDER_RULES)


def test_restaurant_duplicates_in_one_file(spark):
    lines = [
        "A,n1,c,10,1,2",
        "A,n2,c,11,1,2",
        "B,n,c,10000,1,2",
        "B,n,c,20,1,2",
        '"",empty id,c,,,',
        "C,n,c,9999.95,1,2",
        "D,n,c,9999.94,1,2",
    ]
    recs = R.files(spark, {"r.csv": (T0, lines)}, R.RESTAURANT_HEADER)
    flagged = csv_records.flag_restaurant_records(recs)
    reasons = {r.record_no: r.reason for r in flagged.collect()}
    assert reasons == {2: "duplicate_id", 3: "duplicate_id", 4: "estimated_cooking_time", 5: None,
                       6: None, 7: "estimated_cooking_time", 8: None}
    report = dict(csv_records.constraint_report(flagged, csv_records.RESTAURANT_RULES).collect())
    assert report["duplicate_id"] == 4 and report["estimated_cooking_time"] == 2
    loaded = {r.id: r.estimated_cooking_time for r in csv_records.restaurant_rows(flagged).collect()}
    assert loaded == {"B": D("20.0"), "": None, "D": D("9999.9")}


def _brute_resends(rows):
    content = {}
    for name, when, no, rec in rows:
        content.setdefault((when, name), []).append((no, rec))
    seen = {}
    out = set()
    for key in sorted(content):
        body = tuple(sorted(content[key]))
        if body in seen:
            out.add((key[1], seen[body], len(body)))
        else:
            seen[body] = key[1]
    return out


def test_resend_detection_equals_brute_force(spark):
    a = [R.order_line(discount=str(i)) for i in range(5)]
    deliveries = {
        "a.csv": (T0, a),
        "a_resend.csv": (T0 + dt.timedelta(days=1), a),
        "a_again.csv": (T0 + dt.timedelta(days=2), a),
        "b.csv": (T0, a[:-1]),
        "c.csv": (T0, list(reversed(a))),
        "a_early.csv": (T0 - dt.timedelta(days=1), a[:2] + [a[2] + " "] + a[3:]),
    }
    recs = R.files(spark, deliveries, R.ORDER_HEADER)
    got = {tuple(r) for r in files.file_resend_detection(recs).collect()}
    assert got == _brute_resends([tuple(r) for r in recs.collect()])
    assert got == {("a_resend.csv", "a.csv", 6), ("a_again.csv", "a.csv", 6)}


def test_upsert_latest_wins_and_is_repeatable(spark):
    base = spark.createDataFrame(
        [("A", "old", "c", D("10.0"), None, None), ("Z", "keep", None, None, None, None)],
        "id string, restaurant_name string, category string, estimated_cooking_time decimal(5,1), "
        "latitude decimal(38,18), longitude decimal(38,18)",
    )
    recs = R.files(spark, {
        "1.csv": (T0, ["A,first,c,12,,", "N,new,c,,,"]),
        "2.csv": (T0 + dt.timedelta(hours=1), ["A,second,,,,"]),
        "0.csv": (T0 - dt.timedelta(hours=1), ["A,late file loses,c,1,,"]),
    }, R.RESTAURANT_HEADER)
    valid = csv_records.restaurant_rows(csv_records.flag_restaurant_records(recs))
    once = dimension.restaurant_upsert(base, valid)
    twice = dimension.restaurant_upsert(once, valid)
    got = {r.id: (r.restaurant_name, r.category) for r in once.collect()}
    assert got == {"A": ("second", None), "N": ("new", "c"), "Z": ("keep", None)}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_history_versions(spark):
    base = spark.createDataFrame(
        [("A", "a", "c", D("10.0"), None, None)],
        "id string, restaurant_name string, category string, estimated_cooking_time decimal(5,1), "
        "latitude decimal(38,18), longitude decimal(38,18)",
    )
    recs = R.files(spark, {
        "1.csv": (T0, ["A,a,c,10,,", "B,b,,,,"]),
        "2.csv": (T0 + dt.timedelta(hours=1), ["A,a2,c,10,,", "B,b,,,,"]),
        "3.csv": (T0 + dt.timedelta(hours=2), ["A,a,c,10,,"]),
    }, R.RESTAURANT_HEADER)
    valid = csv_records.restaurant_rows(csv_records.flag_restaurant_records(recs))
    h = dimension.restaurant_history(base, valid).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.restaurant_name, r.is_current) for r in h] == [
        ("A", 1, "a", False), ("A", 2, "a2", False), ("A", 3, "a", True), ("B", 1, "b", True),
    ]
    assert h[0].valid_from is None and h[0].valid_to == T0 + dt.timedelta(hours=1)
    assert h[3].valid_from == T0 and h[3].valid_to is None
    assert dimension.restaurant_history(base, valid).where(F.col("valid_to").isNull()).count() == 2


def test_cooking_time_rounds_long_numerals_exactly(spark):
    lines = ["A,n,c,10.0499999999999999999999,,", "B,n,c,9999.9499999999999999999999,,", "C,n,c,123456789012,,"]
    recs = R.files(spark, {"r.csv": (T0, lines)}, R.RESTAURANT_HEADER)
    flagged = csv_records.flag_restaurant_records(recs)
    got = {r.record_no: (r.reason, r.estimated_cooking_time) for r in flagged.collect()}
    assert got == {2: (None, D("10.0")), 3: (None, D("9999.9")), 4: ("estimated_cooking_time", None)}


def test_history_does_not_depend_on_slicing(spark):
    from ladle import jobs
    from ladle.sources import tables as src
    from tests.conftest import data_dir

    folder = data_dir("odd")
    base = src.read_restaurants(spark, folder)
    valid = jobs.restaurant_csv_load(spark, folder)
    whole = dimension.restaurant_history(base, valid)
    sliced = dimension.restaurant_history(base, valid, slice_rows=2)
    assert sorted(whole.collect()) == sorted(sliced.collect())


def test_status_transitions_do_not_depend_on_slicing(spark):
    from ladle import jobs
    from ladle.operators import reports
    from tests.conftest import data_dir

    valid = jobs.order_csv_load(spark, data_dir("sf0.01")).join(
        spark.read.parquet(f"{data_dir('sf0.01')}/order_detail_csv.parquet").select("file_name", "file_time").distinct(),
        "file_name",
    ).select("file_name", "file_time", "record_no", "id", "status")
    whole = reports.status_transition_report(valid)
    sliced = reports.status_transition_report(valid, slice_rows=2)
    rows = sorted(whole.collect(), key=str)
    assert rows and rows == sorted(sliced.collect(), key=str)


def test_asof_join_across_many_partitions_matches_brute_force(spark):
    import datetime as dtm

    from ladle import schemas as S

    t0 = dtm.datetime(2025, 1, 1)
    # Made-up history: restaurant A changes at three instants, B has one version from a record.
    history = spark.createDataFrame(
        [("A", 1, "a1", None, None, None, None, None, t0 + dtm.timedelta(hours=10), False),
         ("A", 2, "a2", None, None, None, None, t0 + dtm.timedelta(hours=10), t0 + dtm.timedelta(hours=50), False),
         ("A", 3, "a3", None, None, None, None, t0 + dtm.timedelta(hours=50), None, True),
         ("B", 1, "b1", None, None, None, None, t0 + dtm.timedelta(hours=30), None, True)],
        "id string, version int, restaurant_name string, category string, estimated_cooking_time decimal(5,1), "
        "latitude decimal(38,18), longitude decimal(38,18), valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    rows = []
    for i in range(400):
        rid = "A" if i % 4 else "B"
        ts = None if i % 97 == 0 else t0 + dtm.timedelta(minutes=15 * i)
        rows.append((ts, "COMPLETED", i, None, f"o{i}", None, None, rid if i % 89 else None))
    orders = spark.createDataFrame(rows, S.ORDER_SOURCE)

    def expected(ts, rid):
        if ts is None or rid is None:
            return None
        for r in history.collect():
            if r.id == rid and (r.valid_from is None or r.valid_from <= ts) and (r.valid_to is None or ts < r.valid_to):
                return r.version
        return None

    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.id: r.version for r in dimension.orders_with_restaurant_version(orders, history).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert got == {f"o{i}": expected(r[0], r[7]) for i, r in enumerate(rows)}
    assert len(got) == 400
