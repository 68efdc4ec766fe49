"""Reference SQL of the jobs, written independently for DuckDB over the extract tables.

Each ``sql/<job>.sql`` states what one job returns, with the extract tables as views
under their own names. Tests run both and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
