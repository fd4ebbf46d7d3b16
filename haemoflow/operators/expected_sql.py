"""Expected results, as SQL, for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over views named after the
tables, the same rows as the job of that name with its default
parameters.  The tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
