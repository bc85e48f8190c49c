"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("part_files", "text_lines", "key_records", "output_listing", "gen_specs",
          "spec_landings", "written_files", "write_manifests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if v is None:
        return ("n",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def compare(df, con, sql, ordered: bool = False) -> str | None:
    """None when equal as multisets of rows (with equal column names), else a description."""
    expected, names = duck_rows(con, sql)
    if list(df.columns) != names:
        return f"columns differ: spark {df.columns} vs reference {names}"
    got = spark_rows(df)
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    extra = [r for r in got if r not in es][:3]
    missing = [r for r in expected if r not in gs][:3]
    return (f"rows differ: spark {len(got)} vs reference {len(expected)}; "
            f"only in spark {extra}; only in reference {missing}")
