"""Alignment jobs: the seven unit feeds (or any feed list) side by side per unit and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.time import HOUR_MS, WINDOW_MS, floor_to, ms_to_timestamp, timestamp_to_ms
from furrow.operators import align, averages, dropouts, lateness, outliers, runs
from furrow.plans import inputs
from furrow.session import new_run_dir

PLANTER_FEEDS = ["planter_speed", "planter_crop"]

# Per-feed window averages over readings, in the shape used by the checks below.
_AVERAGES_SQL = """
WITH r AS (
  SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws FROM readings
), a AS (
  SELECT source, code, ws,
         avg(value) AS value, count(value) AS value_count, max(ts_ms) AS ts_ms,
         first(description ORDER BY ts_ms DESC, description DESC NULLS LAST, key DESC NULLS LAST) AS description,
         first(key ORDER BY ts_ms DESC, description DESC NULLS LAST, key DESC NULLS LAST) AS key
  FROM r GROUP BY source, code, ws
)"""

_SEVEN = ["air_pressure", "fertilizer_pressure", "planting_depth", "seed_count",
          "seed_pressure", "soil_moisture", "soil_temperature"]


def _pivot_sql(feeds: list[str], source_table: str = "a") -> str:
    means = ",\n       ".join(
        f"max(value) FILTER (WHERE source = '{f}') AS {f}" for f in feeds)
    return f"""
SELECT code, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       {means},
       max(description) FILTER (WHERE source = '{feeds[0]}') AS description,
       max(ts_ms) AS ts_ms
FROM {source_table} WHERE source IN ({", ".join(f"'{f}'" for f in feeds)})
GROUP BY code, ws
HAVING count(DISTINCT source) = {len(feeds)}"""


# The seven unit feeds' means for every unit and window where all seven reported.
SENSOR_ALIGNMENT_SQL = _AVERAGES_SQL + _pivot_sql(_SEVEN)

# The planter speed and crop feeds aligned the same way.
PLANTER_ALIGNMENT_SQL = _AVERAGES_SQL + _pivot_sql(PLANTER_FEEDS)

# Alignment over readings that arrived before the wall-clock watermark closed their window.
ARRIVAL_REPLAY_ALIGNMENT_SQL = _AVERAGES_SQL.replace(
    "FROM readings", "FROM readings WHERE arrival_ms - 500 < "
    "CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 + 2000 - 1") + _pivot_sql(_SEVEN)

# Per unit and window, every unit feed's mean with nulls for the absent ones.
SENSOR_ALIGNMENT_OUTER_SQL = _AVERAGES_SQL + """
SELECT code, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
""" + ",\n".join(f"       max(value) FILTER (WHERE source = '{f}') AS {f}" for f in _SEVEN) + """,
       max(description) FILTER (WHERE source = 'air_pressure') AS description,
       max(ts_ms) AS ts_ms,
       CAST(count(DISTINCT source) AS INTEGER) AS feeds_reporting
FROM a WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
GROUP BY code, ws"""

# Per unit and hour: complete windows and the mean of each feed's window means.
HOURLY_ALIGNMENT_ROLLUP_SQL = "WITH s AS (" + SENSOR_ALIGNMENT_SQL + """
)
SELECT code, time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
       count(*) AS complete_windows,
""" + ",\n".join(f"       avg({f}) AS {f}" for f in _SEVEN) + """,
       max(ts_ms) AS last_ts_ms
FROM s GROUP BY 1, 2"""

# Per unit and window over the unit feeds: rows, reporting feeds, completeness.
UNIT_WINDOW_COUNTS_SQL = """
SELECT code, epoch_ms(CAST(floor(ts_ms / 2000) AS BIGINT) * 2000) AS window_start,
       count(*) AS readings,
       CAST(count(DISTINCT source) AS INTEGER) AS feeds_reporting,
       count(DISTINCT source) = 7 AS complete,
       list_filter(""" + "[" + ", ".join(f"'{f}'" for f in _SEVEN) + "]" + """,
                   lambda f: NOT list_contains(list(DISTINCT source), f)) AS missing_feeds
FROM readings WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
GROUP BY 1, 2"""


# Runs of consecutive active unit-windows in which one unit feed was silent.
UNIT_FEED_DROPOUTS_SQL = """
WITH g AS (
  SELECT code, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws, list(DISTINCT source) AS present
  FROM readings WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
  GROUP BY 1, 2
), a AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY ws) AS active_no FROM g
), m AS (
  SELECT a.code, a.ws, a.active_no, f.feed
  FROM a CROSS JOIN (SELECT unnest(""" + "[" + ", ".join(f"'{f}'" for f in _SEVEN) + "]" + """) AS feed) f
  WHERE NOT list_contains(a.present, f.feed)
), n AS (
  SELECT *, active_no - row_number() OVER (PARTITION BY code, feed ORDER BY ws) AS run FROM m
)
SELECT code, feed, epoch_ms(min(ws)) AS first_window_start, epoch_ms(max(ws) + 2000) AS last_window_end,
       count(*) AS windows
FROM n GROUP BY code, feed, run"""


_ON_TIME = "arrival_ms - 500 < CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 + 2000 - 1"

# Complete unit-windows that the wall-clock lateness rule drops or changes.
LATENESS_LOSSES_SQL = """
WITH r AS (
  SELECT *, CAST(floor(ts_ms / 2000) AS BIGINT) * 2000 AS ws, """ + _ON_TIME + """ AS ok
  FROM readings WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
), f AS (
  SELECT code, ws, source, avg(value) AS all_mean, avg(value) FILTER (WHERE ok) AS kept_mean,
         count(*) FILTER (WHERE ok) AS kept, count(*) FILTER (WHERE NOT ok) AS late
  FROM r GROUP BY code, ws, source
), g AS (
  SELECT code, ws, count(*) AS feeds, count(*) FILTER (WHERE kept > 0) AS kept_feeds,
         bool_and(all_mean IS NOT DISTINCT FROM kept_mean
                  OR (isnan(all_mean) AND isnan(kept_mean))) AS same,
         sum(late) AS late_readings
  FROM f GROUP BY code, ws
)
SELECT code, epoch_ms(ws) AS window_start,
       CASE WHEN kept_feeds < 7 THEN 'dropped' ELSE 'changed' END AS status,
       CAST(late_readings AS BIGINT) AS late_readings
FROM g WHERE feeds = 7 AND (kept_feeds < 7 OR NOT same)"""


def _pairs_sql(feeds: list[str]) -> str:
    return "[" + ", ".join(
        f"{{'key': max(key) FILTER (WHERE source = '{f}'), "
        f"'value': max(value) FILTER (WHERE source = '{f}')}}" for f in feeds) + "]"


# Complete unit-windows as nested (key, mean) pairs in feed order.
ALIGNED_SUMMARY_SQL = _AVERAGES_SQL + """
SELECT code, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       """ + _pairs_sql(_SEVEN) + """ AS data,
       max(description) FILTER (WHERE source = 'air_pressure') AS description,
       max(ts_ms) AS ts_ms
FROM a WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
GROUP BY code, ws
HAVING count(DISTINCT source) = 7"""

# Air pressure and fertilizer pressure averages joined per unit and window.
WINDOW_JOIN_SQL = _AVERAGES_SQL + """
SELECT code, epoch_ms(ws) AS window_start, epoch_ms(ws + 2000) AS window_end,
       """ + _pairs_sql(["air_pressure", "fertilizer_pressure"]) + """ AS data,
       max(description) FILTER (WHERE source = 'air_pressure') AS description,
       max(ts_ms) AS ts_ms
FROM a WHERE source IN ('air_pressure', 'fertilizer_pressure')
GROUP BY code, ws
HAVING count(DISTINCT source) = 2"""

# Per unit: active and complete windows, coverage and the feed missing most often.
ALIGNMENT_COVERAGE_SQL = """
WITH g AS (
  SELECT code, CAST(floor(ts_ms / 2000) AS BIGINT) AS w, list(DISTINCT source) AS present
  FROM readings WHERE source IN (""" + ", ".join(f"'{f}'" for f in _SEVEN) + """)
  GROUP BY 1, 2
), f AS (
  SELECT unnest(""" + "[" + ", ".join(f"'{f}'" for f in _SEVEN) + "]" + """) AS feed,
         unnest(range(7)) AS position
), m AS (
  SELECT g.code, f.feed, f.position,
         count(*) FILTER (WHERE NOT list_contains(g.present, f.feed)) AS absent
  FROM g CROSS JOIN f GROUP BY 1, 2, 3
), worst AS (
  SELECT code, CASE WHEN max(absent) > 0 THEN arg_max(feed, absent * 10 - position) END
         AS most_missing_feed
  FROM m GROUP BY code
), c AS (
  SELECT code, count(*) AS active_windows,
         count(*) FILTER (WHERE len(present) = 7) AS complete_windows
  FROM g GROUP BY code
)
SELECT c.code, active_windows, complete_windows,
       complete_windows / active_windows AS coverage, most_missing_feed
FROM c JOIN worst USING (code)"""

# The seven unit feeds aligned from merged partial averages.
PARTIALS_ALIGNMENT_SQL = """
WITH p AS (SELECT DISTINCT * FROM window_partials), a AS (
  SELECT source, code, epoch_ms("window"."start") AS ws,
         first(description ORDER BY part_no, ts_ms, description NULLS FIRST, key NULLS FIRST)
           AS description,
         sum(value_sum) / sum(value_count) AS value, min(ts_ms) AS ts_ms
  FROM p GROUP BY source, code, "window"."start"
)""" + _pivot_sql(_SEVEN)

# Runs of a unit's readings, at most two seconds apart, with what each sensor did in them.
UNIT_RUN_REPORT_SQL = """
WITH r AS (
  SELECT r.*, c.position, CAST(floor(ts_ms / 2000) AS BIGINT) AS w
  FROM readings r JOIN feed_catalog c ON r.source = c.feed WHERE c.position IS NOT NULL
), p AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY code ORDER BY ts_ms) AS pause FROM r
), n AS (
  SELECT *, count(*) FILTER (WHERE pause > 2000) OVER (
    PARTITION BY code ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS run FROM p
), c AS (
  SELECT code, run, count(*) FILTER (WHERE feeds = 7) AS complete_windows
  FROM (SELECT code, run, w, count(DISTINCT source) AS feeds FROM n GROUP BY ALL) GROUP BY ALL
)
SELECT n.code, epoch_ms(min(ts_ms)) AS started_at, epoch_ms(max(ts_ms)) AS ended_at, count(*) AS readings,
       any_value(c.complete_windows) AS complete_windows,
       list_filter([""" + ", ".join(f"'{f}'" for f in _SEVEN) + """],
                   lambda f: NOT list_contains(list(DISTINCT source), f)) AS missing_feeds,
       """ + ", ".join(f"avg(value) FILTER (WHERE source = '{f}') AS {f}" for f in _SEVEN) + """
FROM n JOIN c ON n.code = c.code AND n.run = c.run GROUP BY n.code, n.run"""


def _unit_feeds(spark: SparkSession, data_dir: str) -> list[str]:
    return inputs.catalog(spark, data_dir).unit_feeds


def sensor_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per unit and 2-second window in which all seven unit feeds reported."""
    feeds = _unit_feeds(spark, data_dir)
    return align.align(inputs.readings(spark, data_dir), feeds)


def aligned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete unit-windows as nested records of seven (key, mean) pairs in feed order."""
    feeds = _unit_feeds(spark, data_dir)
    return align.aligned_summary(inputs.readings(spark, data_dir), feeds)


def window_join(spark: SparkSession, data_dir: str, left: str = "air_pressure",
                right: str = "fertilizer_pressure") -> DataFrame:
    """Two feeds' window averages joined per unit and window, measurements concatenated."""
    return align.window_join(inputs.readings(spark, data_dir), left, right)


def sensor_alignment_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit-window with any unit feed: the seven means, null where a feed was silent."""
    feeds = _unit_feeds(spark, data_dir)
    return align.align(inputs.readings(spark, data_dir), feeds, complete_only=False)


def alignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: share of active windows with all seven sensors, and the feed most often missing."""
    feeds = _unit_feeds(spark, data_dir)
    return align.unit_coverage(inputs.readings(spark, data_dir), feeds)


def planter_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planter speed and crop aligned per planter and window."""
    return align.align(inputs.readings(spark, data_dir), PLANTER_FEEDS)


def partials_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven unit feeds aligned from merged partial averages."""
    feeds = _unit_feeds(spark, data_dir)
    merged = averages.merge_partials(inputs.window_partials(spark, data_dir))
    as_readings = merged.select("source", "code", "description", "key", "value", "ts_ms")
    return align.align(as_readings, feeds)


def hourly_alignment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and UTC hour: complete windows and each feed's mean over them."""
    feeds = _unit_feeds(spark, data_dir)
    aligned = align.align(inputs.readings(spark, data_dir), feeds)
    hour = floor_to(timestamp_to_ms("window_start"), HOUR_MS)
    return aligned.groupBy("code", hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("complete_windows"),
        *[F.avg(f).alias(f) for f in feeds],
        F.max("ts_ms").alias("last_ts_ms"),
    ).select("code", ms_to_timestamp("_h").alias("hour_start"), "complete_windows",
             *feeds, "last_ts_ms")


def arrival_replay_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live job would have emitted: alignment over readings that arrived in time."""
    feeds = _unit_feeds(spark, data_dir)
    return align.align(lateness.drop_late(inputs.readings(spark, data_dir)), feeds)


def unit_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and window: readings, reporting unit feeds, completeness, missing feeds."""
    feeds = _unit_feeds(spark, data_dir)
    return align.window_coverage(inputs.readings(spark, data_dir), feeds)


def unit_feed_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and unit feed, each run of active windows in which that feed was silent."""
    feeds = _unit_feeds(spark, data_dir)
    return dropouts.feed_dropouts(inputs.readings(spark, data_dir), feeds)


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete unit-windows the live job's wall-clock lateness would drop or change."""
    feeds = _unit_feeds(spark, data_dir)
    return lateness.lateness_losses(inputs.readings(spark, data_dir), feeds)


def unit_run_report(spark: SparkSession, data_dir: str, gap_ms: int = WINDOW_MS) -> DataFrame:
    """Each working run of a unit: its span, complete windows, silent sensors and means."""
    return runs.unit_runs(inputs.readings(spark, data_dir), _unit_feeds(spark, data_dir), gap_ms)


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the seven values of each aligned record lie from the usual, taken together."""
    stored = f"{new_run_dir(spark, 'sensor_outliers')}/aligned"
    sensor_alignment(spark, data_dir).write.parquet(stored)
    scored = outliers.with_distance(spark.read.parquet(stored), _unit_feeds(spark, data_dir))
    return scored.select("code", "window_start", "distance")
