"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file in ``sql/`` computes one query's result over the tables, exposed
as views under their own names.  The tests compare the Spark queries with
them.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
