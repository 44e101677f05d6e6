"""Reference SQL for the reports, in the DuckDB dialect.

Each ``sql/<job>.sql`` states what the job of that name returns, over the
landed tables registered as views under their table names. The test suite
runs it in DuckDB and compares with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
