"""DuckDB SQL restating what some queries return, used to cross-check them in tests."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text for one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
