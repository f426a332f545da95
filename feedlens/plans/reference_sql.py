"""Reference SQL (DuckDB dialect) stating what a report returns.

Each ``<report>.sql`` file in this folder computes one report over views
named after the input tables.  Tests run it next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of report ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
