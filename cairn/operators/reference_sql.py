"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``sql/<report>.sql`` file reads tables registered as views under their
table names. Tests run it next to the Spark report to compare results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have reference SQL."""
    folder = resources.files("cairn.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The SQL text that states what report ``name`` returns."""
    return resources.files("cairn.operators").joinpath("sql", f"{name}.sql").read_text()
