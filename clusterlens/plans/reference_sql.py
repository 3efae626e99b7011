"""Reference SQL for the reports: an independent statement of each result in
plain SQL over the fleet tables registered as views under their own names.

The statements are written for DuckDB and serve as oracles in the test-suite;
they are not used by the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    """The reference statement of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
