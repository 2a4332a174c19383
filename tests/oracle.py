"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = (
    "poll_records",
    "poll_columns",
    "poll_spec_lists",
    "poll_waves",
    "poll_questions",
    "poll_choices",
    "poll_wave_questions",
    "poll_code_labels",
    "poll_export_files",
    "poll_export_lines",
    "poll_model_files",
    "poll_model_tables",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        return ("~nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows_: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows_).items())[:limit]
    missing = list((sql_rows_ - spark_rows).items())[:limit]
    return f"spark-only {sum((spark_rows - sql_rows_).values())}: {extra}\nsql-only {sum((sql_rows_ - spark_rows).values())}: {missing}"
