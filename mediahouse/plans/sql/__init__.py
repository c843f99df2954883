"""Reference SQL of the queries, one ``<query>.sql`` file each.

Each file states what its query returns in plain SQL (DuckDB dialect) over
views named after the warehouse tables.  They are independent restatements
used to test the Spark jobs, not part of the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
