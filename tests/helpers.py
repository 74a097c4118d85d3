"""Comparing Spark results with DuckDB results row for row."""

from __future__ import annotations

import datetime
import math

import duckdb

from furrow.sources.catalog import FeedCatalog, load_catalog

TABLES = ["readings", "feed_lines", "window_partials", "feed_catalog"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def catalog_of(spark, *feeds: tuple) -> FeedCatalog:
    """A catalog of (feed, directory, key, position) rows."""
    return load_catalog(spark.createDataFrame(
        [(*f, 1.0, 100.0) for f in feeds],
        "feed string, directory string, key string, position int, value_min double, value_max double"))
