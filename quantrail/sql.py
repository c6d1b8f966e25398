"""Reference SQL stored beside the jobs, for checking them against an
independent engine (DuckDB dialect, tables registered under their names)."""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
