"""Reference SQL kept beside the jobs: each ``sql/NAME.sql`` states, in plain SQL over the
raw tables, what the job of the same name returns.  The test suite runs these on DuckDB
and compares the rows with the Spark job's result."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
