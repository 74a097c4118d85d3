"""Readers for the landed Parquet tables, as batch or as stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw lines of the feed directories, one row per line read from a file.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Typed readings, one per decoded record.
READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_ms", T.LongType()),
])

WINDOW = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
])

# Partial window accumulators of one feed, unit and window.
WINDOW_PARTIALS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("window", WINDOW),
    T.StructField("part_no", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value_sum", T.DoubleType()),
    T.StructField("value_count", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
])


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, schema: T.StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files as a stream.

    Files are picked up oldest first; ``max_files_per_trigger`` bounds how much
    one micro-batch takes, so a backlog is worked off in arrival order.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
