"""Reference SQL queries that define each job's expected output.

Each query is stored next to the job's module as ``<job name>.sql`` and is written in DuckDB SQL
against the source tables. It specifies the result without regard for scalability, and the tests
compare the job's output with it. Approximate jobs and trained models have no reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
