"""Reference SQL of the catalog reports, for DuckDB over the same tables.

Each ``sql/<name>.sql`` states in plain SQL what report ``name`` returns, with
the tables registered as views under their own names. Tests run both sides
and compare. Folding for case and accents is ``lower(strip_accents(x))``;
exact means are computed with integer arithmetic because DuckDB averages
decimals as doubles.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
