"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<report>.sql`` file computes the report of the same name over
views named after the warehouse tables.  They are independent statements
of the expected result, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()
