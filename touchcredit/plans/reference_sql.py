"""Reference SQL of the queries, one file per query in ``sql/``.

Each file states in plain SQL (DuckDB dialect, tables as views named after
them) what its query returns; tests run both and compare. They are small-data
statements of the semantics, not the way the queries run on Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
