"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "forecasts",
    "forecast_lines",
    "climate_panel",
    "district_history",
    "district_clusters",
    "district_boundaries",
    "forecast_deliveries",
    "forecast_delivery_rows",
)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    exp = normalise(expected, places)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatch = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatch, mismatch[:5]
