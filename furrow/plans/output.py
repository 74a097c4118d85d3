"""Output jobs: text records, sinks, the console tap and the wire encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import align, averages, decode
from furrow.plans import inputs
from furrow.plans.alignment import _AVERAGES_SQL, _SEVEN, ALIGNED_SUMMARY_SQL
from furrow.session import new_run_dir
from furrow.sinks import files


# Encoding then decoding gives back every reading with a value.
ENCODE_DECODE_ROUNDTRIP_SQL = """
SELECT seq, source, code, description, key, value, ts_ms FROM readings WHERE value IS NOT NULL"""


def _double_text_sql(x: str) -> str:
    """DuckDB text of a double as the records print it, for 0 and magnitudes in
    [1e-3, 1e7); outside that range the statement yields null, so a comparison fails."""
    return (f"CASE WHEN {x} IS NULL THEN 'null' "
            f"WHEN lower(CAST({x} AS VARCHAR)) = 'nan' THEN 'NaN' "
            f"WHEN {x} = 0 THEN '0.0' "
            f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR) END")


def _pair_sql(key: str, value: str) -> str:
    return f"'(' || coalesce({key}, 'null') || ',' || {_double_text_sql(value)} || ')'"


def _record_sql(pairs: str, desc: str, ts: str) -> str:
    quote = "''"
    return (f"'DeviceMsg{{code={quote}' || code || '{quote}, data=[' || {pairs} || "
            f"'], desc={quote}' || coalesce({desc}, 'null') || '{quote}, timestamp=' || "
            f"CAST({ts} AS VARCHAR) || '}}'")


_FEED_PAIRS_SQL = " || ', ' || ".join(
    _pair_sql(f"max(key) FILTER (WHERE source = '{f}')",
              f"max(value) FILTER (WHERE source = '{f}')") for f in _SEVEN)

# Each complete unit-window as its one-line text record.
RENDER_LINES_SQL = _AVERAGES_SQL + """
SELECT code, epoch_ms(ws) AS window_start,
       """ + _record_sql(_FEED_PAIRS_SQL,
                         "max(description) FILTER (WHERE source = 'air_pressure')",
                         "max(ts_ms)") + """ AS line
FROM a WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
GROUP BY code, ws
HAVING count(DISTINCT source) = 7"""

# Every per-feed window average as the tap prints it.
CONSOLE_TAP_SQL = _AVERAGES_SQL + """
SELECT source, code, epoch_ms(ws) AS window_start,
       '--- Agregate: ' || """ + _record_sql(_pair_sql("key", "value"), "description",
                                             "ts_ms") + """ AS line
FROM a"""

# Each rendered record behind the prefix of the tap after the last join.
JOINED_CONSOLE_TAP_SQL = ("SELECT code, window_start, '--- Joined Record : ' || line AS line FROM ("
                          + RENDER_LINES_SQL + ") r")

# The text sink reads back exactly the rendered lines.
TEXT_SINK_SQL = "SELECT line FROM (" + RENDER_LINES_SQL + ") r"

# The rendered lines with the UTC hour of their window.
BUCKETED_SINK_SQL = ("SELECT strftime(window_start, '%Y-%m-%d--%H') AS bucket, line FROM ("
                     + RENDER_LINES_SQL + ") r")

# After the second write only unit_0's lines remain.
REPLACE_OUTPUT_SQL = "SELECT line FROM (" + RENDER_LINES_SQL + ") r WHERE code = 'unit_0'"


def _wire_number_sql(x: str) -> str:
    """DuckDB wire text of a value: whole numbers without a fraction, else as printed."""
    return (f"CASE WHEN {x} IS NULL THEN 'null' "
            f"WHEN lower(CAST({x} AS VARCHAR)) = 'nan' THEN '\"NaN\"' "
            f"WHEN {x} = floor({x}) AND CAST({x} AS VARCHAR) != '-0.0' "
            f"THEN '\"' || CAST(CAST({x} AS HUGEINT) AS VARCHAR) || '\"' "
            f"ELSE '\"' || ({_double_text_sql(x)}) || '\"' END")


# Each reading as a wire JSON line.
ENCODE_READINGS_SQL = """
SELECT seq, '{"id":' || to_json(code) || ',"desc":' || coalesce(CAST(to_json(description) AS VARCHAR), 'null')
       || ',"data":[{"key":' || to_json(key) || ',"value":' || """ + _wire_number_sql("value") + """
       || '}],"timestamp":"' || CAST(ts_ms AS VARCHAR) || '"}' AS line
FROM readings"""

# The exported lines of readings with a value, with their feed folder.
EXPORT_FEEDS_SQL = ("SELECT r.source, e.line FROM readings r JOIN (" + ENCODE_READINGS_SQL
                    + ") e USING (seq) WHERE r.value IS NOT NULL")

# The records loaded back from their text lines.
LOAD_SUMMARY_LINES_SQL = ("SELECT code, window_start, data, description, ts_ms FROM ("
                          + ALIGNED_SUMMARY_SQL + ") s")


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = inputs.catalog(spark, data_dir).unit_feeds
    return align.aligned_summary(inputs.readings(spark, data_dir), feeds)


def render_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aligned summary as the job's one-line text record."""
    return files.render_summaries(_summaries(spark, data_dir)).select(
        "code", "window_start", "line")


def console_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-feed window average as the debugging tap prints it."""
    return files.tap_lines(averages.window_average(inputs.readings(spark, data_dir)))


def joined_console_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete aligned record as the tap after the last join prints it."""
    lines = files.joined_tap_lines(_summaries(spark, data_dir))
    files.show_tap(lines)
    return lines


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered lines written as UTF-8 text files to a new folder, then read back."""
    out = new_run_dir(spark, "text_sink")
    files.write_lines(render_lines(spark, data_dir), out)
    return files.read_lines(spark, out)


def bucketed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered lines written into one folder per UTC hour, read back with their bucket."""
    out = new_run_dir(spark, "bucketed_sink")
    lines = files.with_hour_bucket(render_lines(spark, data_dir))
    files.write_lines(lines, out, partition_by=["bucket"])
    return files.read_lines(spark, out, ["bucket"]).select("bucket", "line")


def replace_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second write replaces the folder's first output: only unit_0's lines remain."""
    out = new_run_dir(spark, "replace_output")
    lines = render_lines(spark, data_dir)
    files.write_lines(lines, out)
    files.write_lines(lines.where(F.col("code") == "unit_0"), out, mode="overwrite")
    return files.read_lines(spark, out)


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as a wire JSON line, every scalar a string."""
    return files.encode_readings(inputs.readings(spark, data_dir)).select("seq", "line")


def encode_decode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a value, encoded to wire lines and decoded again."""
    encoded = files.encode_readings(
        inputs.readings(spark, data_dir).where(F.col("value").isNotNull())).select(
        "seq", "source", "line")
    decoded = decode.decode_records(encoded)
    return decoded.select(
        "seq", "source",
        F.col("decoded_code").alias("code"),
        F.col("decoded_description").alias("description"),
        F.col("decoded_key").alias("key"),
        F.col("decoded_value").alias("value"),
        F.col("decoded_ts_ms").alias("ts_ms"),
    )


def export_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings exported as wire lines in one folder per feed, read back with the folder."""
    out = new_run_dir(spark, "export_feeds")
    files.export_feeds(inputs.readings(spark, data_dir), out, mode="overwrite")
    return files.read_lines(spark, out, ["source"]).select("source", "line")


def load_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly text output loaded back into a typed table of aligned records."""
    out = new_run_dir(spark, "load_summary_lines")
    files.write_lines(files.with_hour_bucket(render_lines(spark, data_dir)), f"{out}/lines", partition_by=["bucket"])
    return files.load_summaries(spark, f"{out}/lines", f"{out}/records").drop("bucket")
