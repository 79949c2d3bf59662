"""Typed CSV load and single-file export follow the PostgreSQL CSV rules."""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from ladle.sinks.csv_export import export_csv, read_export
from ladle.sources.csv_files import CSV_OPTIONS, read_csv_records, read_typed_csv

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def test_four_field_cases(spark):
    folder = tempfile.mkdtemp(prefix="ladle-csv-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as fh:
        fh.write('k,v\n1,\n2,""\n3,"a,""b"""\n4,"l1\nl2"\n')
    rows = sorted(read_typed_csv(spark, path, SCHEMA).collect())
    assert [tuple(r) for r in rows] == [(1, None), (2, ""), (3, 'a,"b"'), (4, "l1\nl2")]


def test_export_round_trip_and_single_file(spark):
    values = [None, "", "plain", "with,comma", 'with "quote"', "two\nlines", "  edge spaces  ", "Café ☕"]
    df = spark.createDataFrame([(v, D(i) / 100) for i, v in enumerate(values)], "category string, avg_discount decimal(24,2)")
    out = os.path.join(tempfile.mkdtemp(prefix="ladle-export-"), "report")
    export_csv(df, out)
    export_csv(df, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.readline() == "category,avg_discount\n"
    back = read_export(spark, out, "category string, avg_discount decimal(24,2)")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_bad_row_aborts_the_load(spark):
    folder = tempfile.mkdtemp(prefix="ladle-csv-bad-")
    path = os.path.join(folder, "in.csv")
    with open(path, "w") as fh:
        fh.write("k,v\n1,a\nnot a number,b\n")
    with pytest.raises(Exception):
        read_typed_csv(spark, path, SCHEMA).collect()
    rows = read_typed_csv(spark, path, SCHEMA, fail_fast=False).collect()
    assert sorted((r.k, r.v) for r in rows if r.k is not None) == [(1, "a")]


@pytest.mark.parametrize("block_bytes", [7, 64, 1 << 20])
def test_quoted_breaks_anywhere_in_a_split_file(spark, block_bytes):
    rng = random.Random(block_bytes)
    folder = tempfile.mkdtemp(prefix="ladle-csv-split-")
    for name in "ab":
        values = ["".join(rng.choices(["\n", '""', "x", ",", "\r\n", "é"], k=rng.randrange(9))) for _ in range(60)]
        body = "".join(f'{i},"{v}"\n' if i % 3 else f"{i},plain{i}\n" for i, v in enumerate(values))
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as fh:
            fh.write("k,v\n" + body + ("\n" if name == "a" else '60,"no\nend"'))
    settings = {"spark.sql.files.maxPartitionBytes": str(block_bytes), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    whole = sorted(spark.read.schema(SCHEMA).options(**CSV_OPTIONS, multiLine="true").csv(folder).collect(), key=str)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert sorted(read_typed_csv(spark, folder, SCHEMA).collect(), key=str) == whole
        assert len(whole) == 121 and read_csv_records(spark, folder).count() == 121
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
