"""Independent SQL statements of what some queries return, kept beside their code.

Each ``<query>.sql`` file states a query's result in plain SQL over the raw tables
(registered as views under their table names).  Tests run it on DuckDB and compare
with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Query name -> path of its reference SQL, for every ``.sql`` file in the package."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: p.read_text() for name, p in sql_files().items()}
