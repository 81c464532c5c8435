"""Independent DuckDB reference queries for the jobs, written against views named after the input tables.

A job's reference query is ``sql/<job name>.sql`` in the job's package. It omits columns that have no
fixed expected value: surrogate keys, estimates and predictions.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = [
    Path(__file__).parent / package / "sql" / "shared_views.sql"
    for package in ("warehouse", "sources")
]


def has_statement(job: Callable) -> bool:
    return _sql_path(job).exists()


def load_statement(job: Callable) -> str:
    """Load a job's reference query, with the shared views prepended as CTEs."""
    ctes = ",\n".join(
        path.read_text(encoding="utf-8").rstrip() for path in _SHARED_VIEWS
    )
    return (
        f"WITH\n{ctes}\nSELECT * FROM (\n{_sql_path(job).read_text(encoding='utf-8')})"
    )


def _sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
