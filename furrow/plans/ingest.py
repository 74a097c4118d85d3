"""Ingest jobs over raw landed feed lines: decoding, validation and line health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.time import WINDOW_MS, window_columns
from furrow.operators import decode, lines as line_ops, runs, wire_format
from furrow.operators.averages import window_average
from furrow.plans import inputs
from furrow.plans.windows import WINDOW_AVERAGE_SQL
from furrow.session import new_run_dir


_NUMERIC_JSON = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"

# Lines of known feed directories with their decoded fields (shared by the statements below).
_DECODED_LINES_SQL = f"""
WITH c AS (
  SELECT l.path, l.line_no, l.modified_at, l.line, f.feed AS source
  FROM feed_lines l JOIN feed_catalog f ON split_part(l.path, '/', 1) = f.directory
), p AS (
  SELECT * FROM c WHERE json_valid(line)
), x AS (
  SELECT path, line_no, modified_at, source, line,
    CASE WHEN json_type(line, '$.id') IN {_NUMERIC_JSON}
         THEN json_extract_string(line, '$.id') END AS code,
    CASE WHEN json_type(line, '$.desc') IN {_NUMERIC_JSON}
         THEN json_extract_string(line, '$.desc') END AS description,
    CASE WHEN json_type(line, '$.timestamp') IN {_NUMERIC_JSON}
         THEN regexp_replace(json_extract_string(line, '$.timestamp'), '^\\s+|\\s+$', '', 'g')
         END AS ts_text,
    coalesce(json_type(line, '$.data') = 'ARRAY' AND json_array_length(line, '$.data') > 0,
             false) AS data_ok,
    CASE WHEN json_type(line, '$.data[0].key') IN {_NUMERIC_JSON}
         THEN json_extract_string(line, '$.data[0].key') END AS key,
    CASE WHEN json_type(line, '$.data[0].value') IN {_NUMERIC_JSON}
         THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.data[0].value'),
                                      '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value
  FROM p
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+')
                 THEN TRY_CAST(ts_text AS BIGINT) END AS ts_ms
  FROM x
), v AS (
  SELECT * FROM t
  WHERE code IS NOT NULL AND ts_ms BETWEEN -62135596800000 AND 253402300799999
    AND data_ok AND key IS NOT NULL AND value IS NOT NULL
)"""

# Valid lines of known feed directories decoded into typed readings.
DECODE_READINGS_SQL = _DECODED_LINES_SQL + """
SELECT path, line_no, modified_at, source, code, description, key, value, ts_ms,
       epoch_ms(ts_ms) AS event_time
FROM v"""

# Valid lines with two or more measurements: the first kept, the other keys listed.
FIRST_MEASUREMENT_SQL = _DECODED_LINES_SQL + f"""
SELECT path, line_no, source, code,
       CAST(json_array_length(line, '$.data') AS INTEGER) AS measurements, key, value,
       list_transform(range(1, CAST(json_array_length(line, '$.data') AS BIGINT)),
         lambda i: CASE WHEN json_type(line, '$.data[' || i || '].key') IN {_NUMERIC_JSON}
                        THEN json_extract_string(line, '$.data[' || i || '].key') END)
         AS dropped_keys
FROM v WHERE json_array_length(line, '$.data') >= 2"""

# Invalid lines of known feed directories with the first failing check.
QUARANTINE_LINES_SQL = f"""
WITH c AS (
  SELECT l.path, l.line_no, l.modified_at, l.line, f.feed AS source
  FROM feed_lines l JOIN feed_catalog f ON split_part(l.path, '/', 1) = f.directory
), x AS (
  SELECT path, line_no, modified_at, line,
    CASE WHEN json_valid(line) AND json_type(line, '$.id') IN {_NUMERIC_JSON}
         THEN json_extract_string(line, '$.id') END AS code,
    CASE WHEN json_valid(line) AND json_type(line, '$.timestamp') IN {_NUMERIC_JSON}
         THEN regexp_replace(json_extract_string(line, '$.timestamp'), '^\\s+|\\s+$', '', 'g')
         END AS ts_text,
    CASE WHEN json_valid(line) THEN coalesce(json_type(line, '$.data') = 'ARRAY'
         AND json_array_length(line, '$.data') > 0, false) END AS data_ok,
    CASE WHEN json_valid(line) AND json_type(line, '$.data[0].key') IN {_NUMERIC_JSON}
         THEN json_extract_string(line, '$.data[0].key') END AS key,
    CASE WHEN json_valid(line) AND json_type(line, '$.data[0].value') IN {_NUMERIC_JSON}
         THEN TRY_CAST(regexp_replace(json_extract_string(line, '$.data[0].value'),
                                      '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value,
    json_valid(line) AS parsed
  FROM c
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+')
                 THEN TRY_CAST(ts_text AS BIGINT) END AS ts_ms
  FROM x
), r AS (
  SELECT path, line_no, modified_at, line,
    CASE WHEN NOT parsed THEN 'not_json'
         WHEN code IS NULL THEN 'no_id'
         WHEN ts_ms IS NULL OR ts_ms NOT BETWEEN -62135596800000 AND 253402300799999
           THEN 'bad_timestamp'
         WHEN NOT data_ok THEN 'no_data'
         WHEN key IS NULL OR value IS NULL THEN 'bad_value' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL"""

# Per catalog feed: lines, valid lines, invalid lines, files and invalid share.
MALFORMED_LINE_COUNTS_SQL = """
WITH d AS (""" + DECODE_READINGS_SQL + """
), v AS (SELECT source, count(*) AS valid_lines FROM d GROUP BY source),
l AS (
  SELECT f.feed, count(*) AS lines, count(DISTINCT l.path) AS distinct_files
  FROM feed_lines l JOIN feed_catalog f ON split_part(l.path, '/', 1) = f.directory
  GROUP BY f.feed
)
SELECT c.feed, coalesce(l.lines, 0) AS lines, coalesce(v.valid_lines, 0) AS valid_lines,
       coalesce(l.lines, 0) - coalesce(v.valid_lines, 0) AS invalid_lines,
       coalesce(l.distinct_files, 0) AS distinct_files,
       (l.lines - coalesce(v.valid_lines, 0)) / l.lines AS invalid_share
FROM feed_catalog c LEFT JOIN l ON c.feed = l.feed LEFT JOIN v ON c.feed = v.source"""

_UNIT_DIRS_SQL = """(SELECT directory FROM feed_catalog WHERE position IS NOT NULL)"""

# Decoded readings of the seven unit feeds' directories.
INGEST_FEEDS_SQL = "SELECT * FROM (" + DECODE_READINGS_SQL + """) d
WHERE split_part(path, '/', 1) IN """ + _UNIT_DIRS_SQL

# Event time of every valid line.
ASSIGN_EVENT_TIME_SQL = ("SELECT path, line_no, ts_ms, event_time FROM ("
                         + DECODE_READINGS_SQL + ") d")

# Tumbling 2-second window of every valid line.
ASSIGN_WINDOWS_SQL = """SELECT path, line_no, source, code, ts_ms,
       epoch_ms(CAST(floor(ts_ms / 2000) AS BIGINT) * 2000) AS window_start,
       epoch_ms(CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 + 2000) AS window_end
FROM (""" + DECODE_READINGS_SQL + ") d"

# Valid readings whose payload key is not their feed's key.
FEED_KEY_MISMATCH_SQL = """SELECT d.path, d.line_no, d.source, d.code, d.key,
       c.key AS expected_key, d.value, d.ts_ms
FROM (""" + DECODE_READINGS_SQL + """) d JOIN feed_catalog c ON d.source = c.feed
WHERE d.key IS DISTINCT FROM c.key"""

# Raw lines landed more than once.
REPEATED_LINES_SQL = """
SELECT path, line_no, line, count(*) AS copies, min(modified_at) AS first_modified_at,
       max(modified_at) AS last_modified_at, count(DISTINCT modified_at) AS distinct_arrivals
FROM feed_lines GROUP BY path, line_no, line HAVING count(*) >= 2"""


def _over_decoded(sql: str) -> str:
    """``sql`` (which reads ``readings``) evaluated over the decoded feed lines."""
    body = sql.strip()
    assert body.startswith("WITH ")
    return "WITH readings AS (" + DECODE_READINGS_SQL + "\n), " + body[len("WITH "):]


# Per feed, stretches of whole minutes in which no line landed.
FEED_ARRIVAL_GAPS_SQL = """
WITH a AS (
  SELECT DISTINCT f.feed,
         CAST(floor(epoch_ms(l.modified_at) / 60000) AS BIGINT) * 60000 AS b
  FROM feed_lines l JOIN feed_catalog f ON split_part(l.path, '/', 1) = f.directory
), g AS (
  SELECT feed, b, lag(b) OVER (PARTITION BY feed ORDER BY b) AS prev FROM a
)
SELECT feed, epoch_ms(prev + 60000) AS silent_from, epoch_ms(b) AS silent_until,
       CAST((b - prev) / 60000 - 1 AS BIGINT) AS silent_buckets
FROM g WHERE (b - prev) / 60000 - 1 >= 1"""

# Stretches of minutes in which a unit's feed landed nothing while two others did.
UNIT_ARRIVAL_GAPS_SQL = """
WITH d AS (""" + DECODE_READINGS_SQL + """
), f AS (SELECT feed FROM feed_catalog WHERE position IS NOT NULL
), m AS (
  SELECT code, epoch_ms(modified_at) // 60000 AS minute, list(DISTINCT source) AS present
  FROM d JOIN f ON d.source = f.feed
  WHERE epoch_ms(modified_at) - 500 < CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 + 2000 - 1
  GROUP BY ALL
), s AS (
  SELECT code, feed AS source, minute,
         minute - row_number() OVER (PARTITION BY code, feed ORDER BY minute) AS stretch
  FROM m CROSS JOIN f WHERE len(present) >= 2 AND NOT list_contains(present, feed)
)
SELECT code, source, epoch_ms(min(minute) * 60000) AS silent_from,
       epoch_ms(max(minute) * 60000 + 60000) AS silent_until, count(*) AS minutes
FROM s GROUP BY code, source, stretch"""


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line of a known feed directory as one typed reading, tagged with its feed."""
    catalog = inputs.catalog(spark, data_dir)
    return decode.decode_lines(inputs.feed_lines(spark, data_dir), catalog, on_error="drop")


def reject_malformed(spark: SparkSession, data_dir: str, on_error: str = "fail") -> DataFrame:
    """Validated readings: ``fail`` stops on the first invalid line, ``drop`` skips invalid lines."""
    catalog = inputs.catalog(spark, data_dir)
    return decode.decode_lines(inputs.feed_lines(spark, data_dir), catalog, on_error=on_error)


def reject_malformed_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reject_malformed`` in its lenient mode: the valid survivors."""
    return reject_malformed(spark, data_dir, on_error="drop")


def ingest_feeds(spark: SparkSession, data_dir: str,
                 feeds: list[str] | None = None) -> DataFrame:
    """Decoded readings of the listed feeds (default: the seven unit feeds), feed from directory."""
    catalog = inputs.catalog(spark, data_dir)
    chosen = catalog.unit_feeds if feeds is None else list(feeds)
    return decode.decode_lines(inputs.feed_lines(spark, data_dir), catalog,
                               on_error="drop", feeds=chosen)


def first_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with several measurements: the first one kept and the keys dropped."""
    catalog = inputs.catalog(spark, data_dir)
    return decode.first_measurement(inputs.feed_lines(spark, data_dir), catalog)


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading's event-time instant from its epoch milliseconds."""
    return decode_readings(spark, data_dir).select("path", "line_no", "ts_ms", "event_time")


def assign_windows(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Each valid reading's tumbling event-time window."""
    return decode_readings(spark, data_dir).select(
        "path", "line_no", "source", "code", "ts_ms", *window_columns("ts_ms", size_ms))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines landed more than once, as exact copies or through re-read files."""
    return line_ops.repeated_lines(inputs.feed_lines(spark, data_dir))


def feed_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings whose payload key is not their feed directory's key."""
    catalog = inputs.catalog(spark, data_dir)
    return decode.key_mismatch(decode_readings(spark, data_dir), catalog)


def malformed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog feed: lines, valid and invalid lines, files, invalid share."""
    catalog = inputs.catalog(spark, data_dir)
    counts = decode.line_counts(inputs.feed_lines(spark, data_dir), catalog)
    names = ["lines", "valid_lines", "invalid_lines", "distinct_files"]
    # A row of zeros for every feed, so that feeds without lines are listed too.
    none = catalog.table.select("feed", *(F.lit(0).cast("bigint").alias(n) for n in names))
    return counts.unionByName(none).groupBy("feed").agg(*(F.sum(n).alias(n) for n in names)).withColumn(
        "invalid_share", F.try_divide(F.col("invalid_lines"), F.col("lines")))


# Window averages per feed directory, unit and window over the valid raw lines.
FEED_WINDOW_SUMMARY_SQL = _over_decoded(WINDOW_AVERAGE_SQL)


def feed_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's first stage on raw lines: one average per feed directory, unit and window."""
    return window_average(decode_readings(spark, data_dir))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into a readings table and a quarantine of invalid lines with reasons."""
    catalog = inputs.catalog(spark, data_dir)
    out_dir = new_run_dir(spark, "quarantine_lines")
    decode.write_split(inputs.feed_lines(spark, data_dir), catalog, out_dir)
    _, quarantined = decode.read_split(spark, out_dir)
    return quarantined


def feed_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, stretches of whole minutes in which nothing landed in its directory."""
    catalog = inputs.catalog(spark, data_dir)
    return line_ops.arrival_gaps(inputs.feed_lines(spark, data_dir), catalog)


def unit_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which one sensor of a unit landed nothing while its other sensors did."""
    catalog = inputs.catalog(spark, data_dir)
    arrived = ingest_feeds(spark, data_dir).withColumn("arrival_ms", F.unix_millis("modified_at"))
    return runs.sensor_silences(arrived, catalog.unit_feeds)


# Every field path and JSON type below the lines' objects, with line counts and times.
WIRE_FORMAT_PROFILE_SQL = """
WITH l AS (
  SELECT row_number() OVER () AS id, f.feed AS source, l.line, l.modified_at
  FROM feed_lines l JOIN feed_catalog f ON split_part(l.path, '/', 1) = f.directory
  WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END
), t AS (
  SELECT DISTINCT l.id, l.source, l.modified_at,
         regexp_replace(substr(t.fullkey, 3), '\\[[0-9]+\\]', '[]', 'g') AS field,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM l, json_tree(l.line) t WHERE t.fullkey <> '$'
)
SELECT source, field, type, count(*) AS lines, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM t GROUP BY source, field, type"""


def wire_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON fields and types each feed's lines carry, and since when."""
    return wire_format.wire_format(inputs.feed_lines(spark, data_dir), inputs.catalog(spark, data_dir))
