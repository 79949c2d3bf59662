"""All DuckDB reference statements, by query name."""

from __future__ import annotations

from ladle import jobs
from ladle.operators import reference_sql as _reports
from ladle.plans import reference_sql as _plans
from ladle.sources import reference_sql as _records


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the source tables."""
    out: dict[str, str] = {}
    for module in (_reports, _plans, _records):
        for name, value in vars(module).items():
            query = name.lower()
            if name.isupper() and isinstance(value, str) and hasattr(jobs, query):
                out[query] = value
    return out
