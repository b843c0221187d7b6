"""Named jobs over the input tables, each a function ``(spark, tables_dir) -> DataFrame``.

Some jobs have an exact statement in SQL as well; :func:`reference_sql` returns those
statements (written for DuckDB over views named like the tables), which the tests run
against the same Parquet files to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
