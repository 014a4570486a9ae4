"""DuckDB reference queries that define the expected output of each job.

A job's reference query is stored in ``sql/<job name>.sql`` next to its module. The queries favor readability
over performance, and the tests compare each job against its query. Shared SQL definitions are in ``terms.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_PATH = Path(__file__).with_name("terms.sql")


def load_reference_sql(job: Callable[..., object]) -> str | None:
    """Load the job's reference query, or return None if it has no exact result (a model, sample or estimate)."""
    return _load_job_sql(job, f"{job.__name__}.sql")


def load_invariants_sql(job: Callable[..., object]) -> str | None:
    """Load the query giving the expected rows and invariants for a job that has no exact result."""
    return _load_job_sql(job, f"{job.__name__}_facts.sql")


def _load_job_sql(job: Callable[..., object], file_name: str) -> str | None:
    sql_path = Path(inspect.getfile(job)).parent / "sql" / file_name
    if not sql_path.exists():
        return None
    shared_sql, query = (
        path.read_text(encoding="utf-8") for path in (SHARED_SQL_PATH, sql_path)
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"
