"""Load the DuckDB reference queries used to verify job results independently.

A query may start with ``-- uses: a, b`` to include the shared views ``a.sql`` and ``b.sql`` from this directory.
"""

import inspect
import re
from pathlib import Path

from skyledger.plans import Job

_SHARED_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_expected_sql(job: Job) -> bool:
    """Return whether the job has reference SQL. Jobs with no exact result, such as estimates and models, do not."""
    return _get_sql_path(job).exists()


def load_expected_sql(job: Job) -> str:
    """Return the job's reference query over the data directory's tables, with shared views inlined as CTEs."""
    query = _get_sql_path(job).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _load_shared_views(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _get_sql_path(job: Job) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _load_shared_views(query: str) -> dict[str, str]:
    views = {}
    for view_names in _USES_PATTERN.findall(query):
        for name in view_names.split(", "):
            view_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= _load_shared_views(view_sql) | {name: view_sql}
    return views
