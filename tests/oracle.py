"""Compare a Spark DataFrame with the result of a SQL statement run by DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "corpus_docs",
    "corpus_sources",
    "ngram_lines",
    "served_model",
    "typed_inputs",
    "session_languages",
    "documents",
    "conversations",
]


def duckdb_rows(sql: str, tables_dir: Path):
    con = duckdb.connect(config={"memory_limit": "8GB"})
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Sums in another order differ in the last digits, so large values keep eleven of them.
        return round(v, 9) if abs(v) < 100 else float(f"{v:.11g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, sql: str, tables_dir: Path, check_columns: bool = True):
    columns, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.collect()]
    if check_columns:
        assert list(df.columns) == columns, (df.columns, columns)
    e, g = normalized(expected), normalized(got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(expected)} expected rows, {len(got)} rows; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
