"""Plain SQL statements of what some batch queries return.

Each ``<query>.sql`` file states a query's result over the input tables,
registered as views under their own names, in DuckDB's dialect.  The tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
