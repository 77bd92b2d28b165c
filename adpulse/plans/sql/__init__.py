"""Reference SQL for the jobs, one file per result, written for DuckDB over the
same tables registered as views under their table names."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
