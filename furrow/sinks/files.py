"""File sinks for summary lines and feed exports.

Writes go through Spark's commit protocol: a reader of the folder sees whole
committed files only, never a task's partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions import wire
from furrow.functions.text import JOINED_TAP_PREFIX, TAP_PREFIX, parse_record, render
from furrow.functions.time import WINDOW_MS, floor_to, hour_bucket, ms_to_timestamp, timestamp_to_ms
from furrow.session import OPEN_FOLDERS, session_settings


def render_summaries(summaries: DataFrame) -> DataFrame:
    """Add ``line``, the text record of each summary (code, data, description, ts_ms)."""
    return summaries.withColumn(
        "line", render(F.col("code"), F.col("data"), F.col("description"), F.col("ts_ms")))


def record_schema(feeds: list[str]) -> str:
    """Columns of stored records: an aligned row, its text line and its hourly ``bucket``."""
    means = "".join(f"{f} double, " for f in feeds)
    return ("code string, window_start timestamp, window_end timestamp, " + means
            + "description string, ts_ms bigint, line string, bucket string")


def tap_lines(averages: DataFrame) -> DataFrame:
    """Debugging-tap lines of per-feed window averages: prefix plus one-pair record."""
    pairs = F.array(F.struct("key", "value"))
    return averages.select(
        "source", "code", "window_start",
        F.concat(F.lit(TAP_PREFIX), render(F.col("code"), pairs, F.col("description"),
                                           F.col("ts_ms"))).alias("line"))


def joined_tap_lines(summaries: DataFrame) -> DataFrame:
    """Debugging-tap lines of complete aligned records: prefix plus the record's own line."""
    return render_summaries(summaries).select(
        "code", "window_start", F.concat(F.lit(JOINED_TAP_PREFIX), "line").alias("line"))


def show_tap(lines: DataFrame, num_rows: int = 20) -> None:
    """Print the first tap lines of a batch table to the console."""
    lines.select("line").show(num_rows, truncate=False)


def with_hour_bucket(df: DataFrame, time_column: str = "window_start") -> DataFrame:
    """Add ``bucket``: the ``yyyy-MM-dd--HH`` UTC hour of ``time_column``."""
    return df.withColumn("bucket", hour_bucket(timestamp_to_ms(time_column)))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a ``line`` column as UTF-8 text, one line per row.

    ``mode="overwrite"`` replaces all that the folder held before; partition
    columns become ``name=value`` folders, whose rows are gathered into few files.
    Lines end with a line feed, so they may hold carriage returns but no line feeds.
    """
    rows = lines.select("line", *(partition_by or []))
    with session_settings(lines.sparkSession, OPEN_FOLDERS):
        replacing(gathered(rows, partition_by), mode, partition_by).option("lineSep", "\n").text(path)


def gathered(rows: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows of one output folder brought together, in as many tasks as their size asks for."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def replacing(rows: DataFrame, mode: str, partition_by: list[str] | None = None) -> DataFrameWriter:
    """A writer whose overwrite drops every old folder, whatever the session's own setting."""
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def read_lines(spark: SparkSession, path: str,
               partition_columns: list[str] | None = None) -> DataFrame:
    """Read committed text lines back, with partition folders as string columns."""
    fields = [T.StructField("value", T.StringType())]
    fields += [T.StructField(c, T.StringType()) for c in (partition_columns or [])]
    df = spark.read.schema(T.StructType(fields)).text(path, lineSep="\n")
    return df.withColumnRenamed("value", "line")


def load_summaries(spark: SparkSession, lines_dir: str, out_dir: str, mode: str = "errorifexists",
                   size_ms: int = WINDOW_MS) -> DataFrame:
    """Load summary lines from their hourly folders into a typed table at ``out_dir``.

    One row per line: code, window_start (of the window that holds ts_ms), data, description,
    ts_ms and the folder's ``bucket``. A line that isn't a summary record stops the load
    before anything is published, naming the line.
    """
    lines = read_lines(spark, lines_dir, ["bucket"])
    # An exploded array keeps the optimizer from parsing a line once per column.
    parsed = lines.select("bucket", F.explode(F.array(F.coalesce(parse_record(F.col("line")), F.raise_error(
        F.concat(F.lit("not a summary record: "), F.substring("line", 1, 200)))))).alias("_r"))
    rows = parsed.select(
        "_r.code", ms_to_timestamp(floor_to("_r.ts_ms", size_ms)).alias("window_start"),
        "_r.data", "_r.description", "_r.ts_ms", "bucket")
    with session_settings(spark, OPEN_FOLDERS):
        replacing(rows, mode, ["bucket"]).parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings with ``line``, their wire JSON record."""
    return readings.withColumn("line", wire.encode(
        F.col("code"), F.col("description"), F.col("key"), F.col("value"), F.col("ts_ms")))


def export_feeds(readings: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write readings with a value as wire lines, one ``source=<feed>`` folder per feed.

    Each folder can be read back as a feed directory. ``mode="overwrite"``
    replaces an earlier export under ``root``.
    """
    encoded = encode_readings(readings.where(F.col("value").isNotNull()))
    write_lines(encoded, root, mode, ["source"])
