"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "topic_messages",
    "offset_log",
    "landed_rows",
    "landed_rows_legacy",
    "sink_log",
    "bucket_objects",
    "dir_events",
    "mirror_uploads",
    "events",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_text(df: DataFrame) -> DataFrame:
    """Render times and bytes as text so both engines agree on the form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.to_json(c)

        cols.append(c.alias(f.name))
    return df.select(*cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, list):
        return str([_norm(x) for x in v]).replace("'", '"').replace(" ", "")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in _spark_text(df).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows, else a summary."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows"]
    lines += [f"  spark only: {r}" for r in list(only_a)[:show]]
    lines += [f"  duckdb only: {r}" for r in list(only_b)[:show]]
    return "\n".join(lines)
