"""Property tests: bins, exact means and record splitting against plain Python."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladle.functions import cooking_bin, mean_from_sum
from ladle.functions import records as R

SETTINGS = settings(max_examples=25, deadline=None)


def python_bin(v):
    if v is None:
        return 4
    for label, lo, hi in ((1, 10, 40), (2, 41, 80), (3, 81, 120)):
        if lo <= v <= hi:
            return label
    return 4


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-50, max_value=200, places=1)), min_size=1, max_size=40))
def test_every_value_gets_the_first_matching_bin(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t decimal(5,1)")
    got = [r[0] for r in df.select(cooking_bin("t")).collect()]
    assert got == [python_bin(v) for v in values]


def exact_mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    six = (sum(vals) / Decimal(len(vals))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return six.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-100000, 100000))), min_size=1, max_size=60))
def test_mean_from_partial_sums_equals_exact_mean(spark, rows):
    data = [(g, None if c is None else Decimal(c) / 100) for g, c in rows]
    df = spark.createDataFrame(data, "g int, d decimal(23,2)")
    partial = df.groupBy("g", (F.col("g") * 7 % 3).alias("part")).agg(F.sum("d").alias("s"), F.count("d").alias("n"))
    got = dict(partial.groupBy("g").agg(mean_from_sum(F.sum("s"), F.sum("n"))).collect())
    direct = dict(df.groupBy("g").agg(F.round(F.avg("d"), 2)).collect())
    want = {g: exact_mean([d for gg, d in data if gg == g]) for g in {g for g, _ in data}}
    assert got == want == direct


def encode(value):
    """One field by the PostgreSQL CSV rules (quoted when needed)."""
    if value is None:
        return ""
    if value == "" or any(ch in value for ch in ',"\n\r') or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\né☕x1')), max_size=8))


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=10))
def test_split_recovers_every_field(spark, records):
    lines = [",".join(encode(v) for v in rec) for rec in records]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, record string")
    tokens = df.select("i", R.split_fields(F.col("record")).alias("t"))
    rows = {r.i: r for r in tokens.select("i", "t", F.size("t").alias("n")).collect()}
    for i, rec in enumerate(records):
        assert rows[i].n == len(rec)
        got = tokens.where(F.col("i") == i).select(*[R.field(F.col("t"), k) for k in range(len(rec))]).first()
        assert list(got) == rec
