"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("segments", "languoids", "word_lines", "scored_rows", "training_log", "prompts")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row) -> tuple:
    return tuple((x is None, str(_norm(x))) for x in row)


def compare(spark_df, tables_dir: str, sql: str) -> None:
    """Assert equal columns and equal rows as multisets, floats within 1e-6."""
    cols, drows = duck_rows(tables_dir, sql)
    assert cols == spark_df.columns, f"columns differ: {cols} vs {spark_df.columns}"
    srows = [tuple(r) for r in spark_df.collect()]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    s_sorted, d_sorted = sorted(srows, key=_sort_key), sorted(drows, key=_sort_key)
    bad = [(s, d) for s, d in zip(s_sorted, d_sorted) if not all(_close(x, y) for x, y in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)
