"""Profiling and monitoring jobs over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import lateness, peers, profiles, stuck
from furrow.operators.lateness import window_start_column
from furrow.plans import inputs

# Exact histogram of finite values per feed, bins of width ten.
VALUE_HISTOGRAM_SQL = """
SELECT source, floor(value / 10) * 10 AS bin, count(*) AS readings
FROM readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2"""

# The ten codes with the most rows.
TOP_UNITS_BY_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, code) AS INTEGER) AS rank, code,
       count(*) AS readings, count(*) / (SELECT count(*) FROM readings) AS share
FROM readings GROUP BY code ORDER BY readings DESC, code LIMIT 10"""

# Readings outside their feed's nominal range, or NaN.
OUT_OF_RANGE_READINGS_SQL = """
SELECT r.seq, r.source, r.code, r.value, c.value_min, c.value_max,
       CASE WHEN lower(CAST(r.value AS VARCHAR)) = 'nan' THEN 'nan'
            WHEN r.value < c.value_min THEN 'below' ELSE 'above' END AS reason
FROM readings r JOIN feed_catalog c ON r.source = c.feed
WHERE r.value IS NOT NULL AND (lower(CAST(r.value AS VARCHAR)) = 'nan'
                               OR r.value < c.value_min OR r.value > c.value_max)"""

# Per feed: rows, null and NaN counts, statistics of finite values, distinct units.
FEED_VALUE_STATS_SQL = """
SELECT source, count(*) AS readings,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean_value,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS stddev_value,
       count(DISTINCT code) AS units
FROM readings GROUP BY source"""

# Per code: first and last time, rows, feeds and windows.
UNIT_ACTIVITY_SQL = """
SELECT code, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS readings,
       count(DISTINCT source) AS feeds,
       count(DISTINCT CAST(floor(ts_ms / 2000) AS BIGINT)) AS windows
FROM readings GROUP BY code"""

# Per feed, unit and UTC minute: rows, values, mean and extremes.
MINUTE_ROLLUP_SQL = """
SELECT source, code, epoch_ms(CAST(floor(ts_ms / 60000) AS BIGINT) * 60000) AS minute_start,
       count(*) AS readings, count(value) AS value_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY 1, 2, 3"""

# Arrival lag per feed in bands.
LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (SELECT source, arrival_ms - ts_ms AS lag FROM readings)
SELECT source,
       CASE WHEN lag >= 600000 THEN 'over_10min' WHEN lag >= 60000 THEN '1min_10min'
            WHEN lag >= 2000 THEN '2s_1min' WHEN lag >= 500 THEN '500ms_2s'
            ELSE 'under_500ms' END AS band,
       count(*) AS readings, max(lag) AS max_lag_ms
FROM l GROUP BY 1, 2"""

_ON_TIME = "arrival_ms - 500 < CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 + 2000 - 1"

# Readings that arrived before the wall-clock watermark closed their window.
DROP_LATE_SQL = f"""
SELECT seq, source, code, ts_ms, arrival_ms,
       epoch_ms(CAST(floor(ts_ms / 2000) AS BIGINT) * 2000) AS window_start
FROM readings WHERE {_ON_TIME}"""

# Per feed and unit: readings the lateness rule discards.
LATE_READINGS_REPORT_SQL = f"""
SELECT source, code, count(*) AS readings,
       count(*) FILTER (WHERE NOT ({_ON_TIME})) AS late_readings,
       count(*) FILTER (WHERE NOT ({_ON_TIME})) / count(*) AS late_share,
       count(DISTINCT CASE WHEN NOT ({_ON_TIME}) THEN CAST(floor(ts_ms / 2000) AS BIGINT) END)
         AS windows_hit
FROM readings GROUP BY 1, 2"""

_UNIT_FEEDS = "source IN (SELECT feed FROM feed_catalog WHERE position IS NOT NULL)"

# Per unit sensor: its longest series of successive instants holding one value.
STUCK_SENSORS_SQL = f"""
WITH v AS (
  SELECT source, code, ts_ms, CASE WHEN value = 0 THEN 0 ELSE value END AS value
  FROM readings WHERE {_UNIT_FEEDS} AND value IS NOT NULL
), i AS (
  SELECT source, code, ts_ms, CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM v GROUP BY source, code, ts_ms
), n AS (
  SELECT *, row_number() OVER (PARTITION BY source, code ORDER BY ts_ms)
            - row_number() OVER (PARTITION BY source, code, value ORDER BY ts_ms) AS run
  FROM i
), s AS (
  SELECT source, code, value, count(*) AS instants, min(ts_ms) AS from_ms, max(ts_ms) AS until_ms
  FROM n WHERE value IS NOT NULL GROUP BY source, code, value, run
)
SELECT source, code, value, instants, epoch_ms(from_ms) AS started_at, epoch_ms(until_ms) AS ended_at
FROM s QUALIFY row_number() OVER (PARTITION BY source, code ORDER BY instants DESC, from_ms) = 1"""

# Per unit feed, unit and hour: the mean against the median unit, in median absolute deviations.
UNIT_PEER_COMPARISON_SQL = f"""
WITH m AS (
  SELECT source, code, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, avg(value) AS mean_value
  FROM readings WHERE {_UNIT_FEEDS} AND isfinite(value) GROUP BY ALL
), p AS (
  SELECT *, count(*) OVER w AS units, median(mean_value) OVER w AS peer_median
  FROM m WINDOW w AS (PARTITION BY source, hour_start)
), d AS (
  SELECT *, median(abs(mean_value - peer_median)) OVER (PARTITION BY source, hour_start) AS peer_spread FROM p
)
SELECT *, CASE WHEN peer_spread <> 0 THEN (mean_value - peer_median) / peer_spread END AS score FROM d"""


def approx_units_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct units and planters reporting in each UTC minute."""
    return profiles.units_per_minute(inputs.readings(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of each feed's finite values."""
    return profiles.value_quantiles(inputs.readings(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and tail of arrival delay per feed, to size watermarks."""
    return profiles.lag_quantiles(inputs.readings(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact histogram of each feed's values in bins of width ten."""
    return profiles.value_histogram(inputs.readings(spark, data_dir))


def top_units_by_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten units or planters with the most readings."""
    return profiles.top_codes(inputs.readings(spark, data_dir), 10)


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside their sensor's catalog range, or NaN."""
    catalog = inputs.catalog(spark, data_dir)
    return profiles.out_of_range(inputs.readings(spark, data_dir), catalog)


def feed_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed value profile: counts, nulls, NaNs, mean, extremes, spread, units."""
    return profiles.value_stats(inputs.readings(spark, data_dir))


def unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit or planter: when it reported, how much, over how many windows and feeds."""
    return profiles.unit_activity(inputs.readings(spark, data_dir))


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, unit and minute: count, mean, minimum and maximum."""
    return profiles.minute_rollup(inputs.readings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how far arrival lags event time, as counts in lag bands."""
    return lateness.arrival_profile(inputs.readings(spark, data_dir))


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the live job would have accepted under its wall-clock watermark."""
    kept = lateness.drop_late(inputs.readings(spark, data_dir))
    return kept.select("seq", "source", "code", "ts_ms", "arrival_ms", window_start_column())


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and unit: how many readings the wall-clock lateness rule discards."""
    return lateness.late_report(inputs.readings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit sensor's longest stretch of unchanged values, to find those that are stuck."""
    return stuck.longest_unchanged(inputs.readings(spark, data_dir), inputs.catalog(spark, data_dir).unit_feeds)


def unit_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit sensor's hourly mean against the other units working in that hour."""
    return peers.compare_with_peers(inputs.readings(spark, data_dir), inputs.catalog(spark, data_dir).unit_feeds)
