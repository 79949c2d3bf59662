"""Warehouse writes: overwrite scope, idempotent appends, catalog listing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ladle.session import unique_name
from ladle.sinks.warehouse import Warehouse
from tests.records import forget_tables


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="ladle-wh-"), unique_name("t"))


def test_overwrite_drops_stale_partitions(spark):
    wh = _wh(spark)
    first = spark.createDataFrame([("a", "20240101"), ("b", "20240102"), ("c", None)], "x string, dt string")
    wh.overwrite(first, "t", ["dt"])
    assert wh.read("t").count() == 3
    second = spark.createDataFrame([("z", "20250101")], "x string, dt string")
    wh.overwrite(second, "t", ["dt"])
    assert [tuple(r) for r in wh.read("t").collect()] == [("z", "20250101")]


def test_files_are_compressed_well(spark):
    wh = _wh(spark)
    wh.overwrite(spark.range(5).selectExpr("uuid() id", "'20240101' dt"), "t", ["dt"])
    assert all(name.endswith(".zstd.parquet") for name in wh.read("t").inputFiles())


def test_null_partition_reads_back_as_null(spark):
    wh = _wh(spark)
    df = spark.createDataFrame([("a", None), ("b", "20240101")], "x string, dt string")
    wh.overwrite(df, "t", ["dt"])
    assert wh.read("t").where(F.col("dt").isNull()).count() == 1
    assert wh.read("t").schema["dt"].dataType.simpleString() == "string"


def test_append_adds_one_copy_per_token(spark):
    wh = _wh(spark)
    df = spark.createDataFrame([("a", "20240101"), ("b", None)], "x string, dt string")
    wh.append(df, "t", ["dt"], token="one")
    wh.append(df, "t", ["dt"], token="one")
    assert wh.read("t").count() == 2
    wh.append(df, "t", ["dt"], token="two")
    assert wh.read("t").count() == 4


class Stop(Exception):
    pass


@pytest.mark.parametrize("point", ["append:t", "written:t"])
def test_interrupted_append_finishes_once(spark, point):
    wh = _wh(spark)
    df = spark.createDataFrame([("a", "20240101"), ("b", "20240102"), ("c", None)], "x string, dt string")

    def hook(p):
        if p == point:
            raise Stop(p)

    with pytest.raises(Stop):
        wh.append(df.repartition(3), "t", ["dt"], token="run", hook=hook)
    wh.append(df.repartition(3), "t", ["dt"], token="run")
    assert sorted(r.x for r in wh.read("t").collect()) == ["a", "b", "c"]


def _failing(spark):
    """Rows of two days; the second day's task fails after the first one's has written."""
    rows = spark.createDataFrame([("a", "20240101"), ("b", "20240102")], "x string, dt string")
    bad = F.when(F.col("x") == "b", F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("x"))
    return rows.coalesce(1).select(bad.alias("x"), "dt")


def test_write_that_stops_within_shows_the_old_rows(spark):
    wh = _wh(spark)
    old = spark.createDataFrame([("old", "20240101")], "x string, dt string")
    new = spark.createDataFrame([("a", "20240101"), ("b", "20240102")], "x string, dt string")
    wh.overwrite(old, "t", ["dt"])
    with pytest.raises(Exception, match="stopped"):
        wh.append(_failing(spark), "t", ["dt"], token="run")
    assert [r.x for r in wh.read("t").collect()] == ["old"]
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(_failing(spark), "t", ["dt"])
    assert [r.x for r in wh.read("t").collect()] == ["old"]
    wh.append(new, "t", ["dt"], token="run")
    assert sorted(r.x for r in wh.read("t").collect()) == ["a", "b", "old"]


def test_overwrite_shows_new_rows_only_when_written(spark):
    wh = _wh(spark)
    seen = []
    wh.overwrite(spark.createDataFrame([(1,)], "v int"), "t")
    wh.overwrite(spark.createDataFrame([(2,)], "v int"), "t", hook=lambda _: seen.append(wh.read("t").first().v))
    assert seen == [1, 1] and wh.read("t").first().v == 2


def test_overwrite_is_repeated_under_its_token_only_once_the_table_has_changed(spark):
    wh = _wh(spark)
    one, two = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))
    wh.overwrite(one, "t", token="run")
    wh.overwrite(two, "t", token="run")
    assert [r.v for r in wh.read("t").collect()] == [1]
    wh.append(two, "t")
    wh.overwrite(two, "t", token="run")
    assert [r.v for r in wh.read("t").collect()] == [2]
    wh.overwrite(one, "t")
    wh.overwrite(two, "t", token="run")
    assert [r.v for r in wh.read("t").collect()] == [2]


def test_day_filter_reads_only_that_day(spark):
    wh = _wh(spark)
    wh.append(spark.createDataFrame([("a", "20240101"), ("b", "20240102")], "x string, dt string"), "t", ["dt"])
    day = wh.read("t").where("dt = '20240102'")
    assert [r.x for r in day.collect()] == ["b"]
    assert len(day.inputFiles()) == 1


def test_latest_runs_stay_in_their_order(spark):
    wh = _wh(spark)
    for i in range(4):
        wh.append(spark.createDataFrame([(i, "d"), (i, None)], "v int, dt string"), "t", ["dt"], token=f"z{9 - i}")
    wh.keep_latest_runs("t", 2)
    wh.keep_latest_runs("t", 2)
    assert sorted(r.v for r in wh.read("t").collect()) == [2, 2, 3, 3]
    forget_tables(spark, wh)
    assert sorted(r.v for r in Warehouse(spark, wh.root, wh.database).read("t").collect()) == [2, 2, 3, 3]
    wh.append(spark.createDataFrame([(0, "d")], "v int, dt string"), "t", ["dt"], token="z9")
    assert wh.read("t").count() == 4  # a dropped run doesn't come back
    with pytest.raises(ValueError):
        wh.keep_latest_runs("t", 0)


def test_empty_append_creates_table(spark):
    wh = _wh(spark)
    df = spark.createDataFrame([], "x string, dt string")
    wh.append(df, "t", ["dt"])
    assert wh.exists("t") and wh.read("t").count() == 0


def test_unpartitioned_modes_and_unknown_mode(spark):
    wh = _wh(spark)
    df = spark.createDataFrame([(1, 5)], "cooking_bin int, row_count bigint")
    wh.write(df, "r", "OVERWRITE")
    wh.write(df, "r", "Append")
    assert wh.read("r").count() == 2
    with pytest.raises(ValueError):
        wh.write(df, "r", "ignore")
    assert wh.read("r").count() == 2
    assert wh.list_tables() == ["r"]


def test_recreate_gives_empty_declared_table(spark):
    wh = _wh(spark)
    wh.recreate("s", spark.createDataFrame([], "id string, v int").schema)
    assert wh.read("s").count() == 0 and wh.read("s").columns == ["id", "v"]


def test_new_session_finds_tables_in_their_folders(spark):
    wh = _wh(spark)
    df = spark.createDataFrame([("a", "20240101"), ("b", None)], "x string, dt string")
    wh.overwrite(df, "landed", ["dt"])
    wh.append(df, "history", ["dt"], token="r1")
    wh.write(spark.createDataFrame([(1, 2)], "cooking_bin int, row_count bigint"), "report", "overwrite")
    forget_tables(spark, wh)
    again = Warehouse(spark, wh.root, wh.database)
    assert again.list_tables() == ["history", "landed", "report"]
    assert again.read("landed").schema["dt"].dataType.simpleString() == "string"
    again.append(df, "history", ["dt"], token="r1")
    assert again.read("history").count() == 2
    forget_tables(spark, wh)
    assert Warehouse(spark, wh.root, wh.database).exists("history")
