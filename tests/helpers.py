"""Comparison helpers: Spark rows against DuckDB rows, as multisets."""

from __future__ import annotations

import datetime
import decimal

import duckdb

LANDING_TABLES = ("match_docs", "event_docs", "lineup_docs", "competitions", "landed_files", "final_lineup_docs")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows(seq) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in seq), key=_key)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def docs_frame(spark, rows_, ts="2024-01-01 00:00:00"):
    """A raw document table from (file_name, element, doc) or (file_name, landed_at, element, doc) tuples."""
    out = []
    for r in rows_:
        if len(r) == 3:
            out.append((r[0], datetime.datetime.fromisoformat(ts), r[1], r[2]))
        else:
            out.append((r[0], datetime.datetime.fromisoformat(r[1]), r[2], r[3]))
    return spark.createDataFrame(out, "file_name string, landed_at timestamp, element int, doc string")
