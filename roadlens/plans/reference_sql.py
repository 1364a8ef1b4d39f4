"""Plain-SQL statements of what each job returns, over the four source tables as views.

The shared table definitions live in ``sql/city_models.sql`` as common table expressions;
each job's own file holds its final query, optionally preceded by further expressions of
its own that start with a comma. The statements are written for DuckDB and serve as an
independent check of the Spark jobs on small inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_MODELS = "city_models.sql"


def available() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != _MODELS)


def reference_sql(name: str) -> str:
    """The complete statement for one job: the shared definitions, then its query."""
    models = (SQL_DIR / _MODELS).read_text().rstrip()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {models}\n{body}"
