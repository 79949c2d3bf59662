"""Sketch estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from ladle import jobs
from tests.conftest import data_dir, duck

JOIN = """
WITH r AS (SELECT id, category FROM restaurant_detail),
o AS (SELECT restaurant_id, user_id, round(discount, 2) AS d FROM order_detail)
SELECT r.category, o.user_id, o.d FROM r LEFT JOIN o ON o.restaurant_id = r.id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_by_category_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(f"SELECT category, count(DISTINCT user_id) FROM ({JOIN}) GROUP BY 1").fetchall())
    got = dict(jobs.approx_distinct_users_by_category(spark, path).collect())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_by_day_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(
        "SELECT strftime(order_created_timestamp, '%Y%m%d'), count(DISTINCT user_id) FROM order_detail GROUP BY 1"
    ).fetchall())
    got = dict(jobs.approx_distinct_users_by_day(spark, path).collect())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discount_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    values: dict = {}
    for cat, d in duck(path).execute(f"SELECT category, d FROM ({JOIN}) WHERE d IS NOT NULL").fetchall():
        values.setdefault(cat, []).append(d)
    cats = {r[0] for r in duck(path).execute("SELECT DISTINCT category FROM restaurant_detail").fetchall()}
    got = {r.category: (r.p50, r.p90) for r in jobs.approx_discount_quantiles_by_category(spark, path).collect()}
    assert set(got) == cats
    for cat in cats:
        vs = values.get(cat, [])
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[cat]):
            if n == 0:
                assert v is None
                continue
            assert v in vs
            below = sum(1 for x in vs if x <= v)
            above = sum(1 for x in vs if x >= v)
            assert below >= math.floor((q - 0.01) * n) and above >= math.floor((1 - q - 0.01) * n)
