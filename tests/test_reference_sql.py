"""Every query that has a reference statement equals it, row for row."""

from __future__ import annotations

import os

import pytest

from ladle import jobs
from ladle.reference_sql import statements
from tests.conftest import bag, data_dir, diff, duck

NAMES = sorted(statements())
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, path)
    got = bag(df.collect())
    con = duck(path)
    rel = con.execute(statements()[name])
    cols = [d[0] for d in rel.description]
    want = bag(rel.fetchall())
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    assert got == want, diff(got, want)
