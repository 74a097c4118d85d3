"""Per-feed window jobs: averages, last arrivals, partial accumulators and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import averages
from furrow.plans import inputs

# Mean per feed, unit and 2-second window, labelled from the window's last reading.
WINDOW_AVERAGE_SQL = """
WITH r AS (SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws FROM readings)
SELECT source, code, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       first(key ORDER BY ts_ms DESC, description DESC NULLS LAST, key DESC NULLS LAST) AS key,
       first(description ORDER BY ts_ms DESC, description DESC NULLS LAST, key DESC NULLS LAST) AS description,
       avg(value) AS value, count(value) AS value_count, max(ts_ms) AS ts_ms
FROM r GROUP BY source, code, ws"""

# The same after counting re-delivered readings once.
WINDOW_AVERAGE_DEDUP_SQL = WINDOW_AVERAGE_SQL.replace(
    "SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws FROM readings",
    "SELECT DISTINCT source, code, description, key, value, ts_ms, "
    "CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws FROM readings")

# The reading that arrived last in each feed, unit and window.
LAST_ATTRIBUTES_SQL = """
WITH r AS (SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws FROM readings)
SELECT source, code, epoch_ms(ws) AS window_start,
       first(description ORDER BY arrival_ms DESC, seq DESC) AS description,
       first(key ORDER BY arrival_ms DESC, seq DESC) AS key,
       first(ts_ms ORDER BY arrival_ms DESC, seq DESC) AS ts_ms,
       max(arrival_ms) AS arrival_ms,
       first(seq ORDER BY arrival_ms DESC, seq DESC) AS seq
FROM r GROUP BY source, code, ws"""

# Partial accumulators, part = seq mod 3.
SPLIT_PARTIALS_SQL = """
WITH r AS (SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws FROM readings)
SELECT source, code, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       seq % 3 AS part_no,
       first(description ORDER BY ts_ms DESC, description DESC NULLS LAST, key DESC NULLS LAST) AS description,
       first(key ORDER BY ts_ms DESC, description DESC NULLS LAST, key DESC NULLS LAST) AS key,
       sum(value) AS value_sum, count(value) AS value_count, max(ts_ms) AS ts_ms
FROM r GROUP BY source, code, ws, seq % 3"""

# Partials merged per feed, unit and window, exact re-deliveries once.
MERGE_PARTIALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM window_partials)
SELECT source, code, "window"."start" AS window_start, max("window"."end") AS window_end,
       first(key ORDER BY part_no, ts_ms, description NULLS FIRST, key NULLS FIRST) AS key,
       first(description ORDER BY part_no, ts_ms, description NULLS FIRST, key NULLS FIRST) AS description,
       sum(value_sum) / sum(value_count) AS value,
       sum(value_count) AS value_count, min(ts_ms) AS ts_ms, count(*) AS partials
FROM p GROUP BY source, code, "window"."start\""""


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per feed, unit and 2-second window, with the last reading's labels."""
    return averages.window_average(inputs.readings(spark, data_dir))


def window_average_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window averages counting each re-delivered reading once."""
    return averages.window_average_dedup(inputs.readings(spark, data_dir))


def last_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, unit and window: labels and time of the reading that arrived last."""
    return averages.last_arrival(inputs.readings(spark, data_dir))


def split_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial window accumulators, readings split three ways by sequence number."""
    return averages.split_partials(inputs.readings(spark, data_dir))


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial accumulators merged into one mean per feed, unit and window."""
    return averages.merge_partials(inputs.window_partials(spark, data_dir))
