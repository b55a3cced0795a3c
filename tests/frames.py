"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["track_lines", "sentence_feed", "kafka_records", "word_log", "requests", "count_ledger", "reader_offsets", "answers_sent", "site_hits", "session_reviews"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_cell(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_cell(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
