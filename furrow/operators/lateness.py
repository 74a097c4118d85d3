"""Replaying the live job's wall-clock lateness over landed readings.

The live job's watermark is the wall clock minus 500 ms; a reading whose
window the watermark has already passed is dropped. With each reading's
arrival time on record, that decision can be replayed exactly in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.time import LATENESS_MS, WINDOW_MS, floor_to, ms_to_timestamp, on_time


def flag_on_time(readings: DataFrame, size_ms: int = WINDOW_MS,
                 lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Add ``window_start_ms`` and ``on_time``."""
    return readings.withColumn("window_start_ms", floor_to("ts_ms", size_ms)) \
        .withColumn("on_time", on_time("ts_ms", "arrival_ms", size_ms, lateness_ms))


def drop_late(readings: DataFrame, size_ms: int = WINDOW_MS,
              lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Readings that arrived in time for their window; no shuffle."""
    return readings.where(on_time("ts_ms", "arrival_ms", size_ms, lateness_ms))


def late_report(readings: DataFrame, size_ms: int = WINDOW_MS,
                lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Per (source, code): readings, late readings, late share, windows with a late reading.

    Counted per window first, then per unit, so the distinct window count
    needs no second pass over the readings.
    """
    flagged = flag_on_time(readings, size_ms, lateness_ms)
    per_window = flagged.groupBy("source", "code", "window_start_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~F.col("on_time"), 1)).alias("late_readings"))
    return per_window.groupBy("source", "code").agg(
        F.sum("readings").alias("readings"),
        F.sum("late_readings").alias("late_readings"),
        F.count(F.when(F.col("late_readings") > 0, 1)).alias("windows_hit"),
    ).select("source", "code", "readings", "late_readings",
             (F.col("late_readings") / F.col("readings")).alias("late_share"), "windows_hit")


# Arrival lag bands: (name, lower bound in ms inclusive); the first band also
# takes negative lags.
LAG_BANDS = [
    ("under_500ms", None),
    ("500ms_2s", 500),
    ("2s_1min", 2_000),
    ("1min_10min", 60_000),
    ("over_10min", 600_000),
]


def lag_band(lag_ms: Column) -> Column:
    """Name of the lag band holding ``lag_ms``."""
    expr = F.when(lag_ms >= LAG_BANDS[-1][1], F.lit(LAG_BANDS[-1][0]))
    for name, lower in reversed(LAG_BANDS[1:-1]):
        expr = expr.when(lag_ms >= lower, F.lit(name))
    return expr.otherwise(F.lit(LAG_BANDS[0][0]))


def arrival_profile(readings: DataFrame) -> DataFrame:
    """Per (source, band): readings whose arrival lag falls in the band, and the largest lag."""
    lag = F.col("arrival_ms") - F.col("ts_ms")
    return readings.select("source", lag.alias("lag_ms")) \
        .groupBy("source", lag_band(F.col("lag_ms")).alias("band")).agg(
            F.count(F.lit(1)).alias("readings"), F.max("lag_ms").alias("max_lag_ms"))


def window_start_column(size_ms: int = WINDOW_MS) -> Column:
    """``window_start`` timestamp of the tumbling window of ``ts_ms``."""
    return ms_to_timestamp(floor_to("ts_ms", size_ms)).alias("window_start")


def lateness_losses(readings: DataFrame, feeds: list[str], size_ms: int = WINDOW_MS,
                    lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Complete unit-windows that the live job's lateness rule drops or changes.

    One aggregate over (code, window) computes, for every feed, presence and
    mean over all readings and over on-time readings only; a window complete
    over all readings is ``dropped`` when the on-time readings no longer
    cover every feed, and ``changed`` when they do but a feed's mean differs.
    """
    src, value = F.col("source"), F.col("value")
    flagged = flag_on_time(readings.where(src.isin(list(feeds))), size_ms, lateness_ms)
    ok = F.col("on_time")
    aggs = [F.count(F.when(~ok, 1)).alias("late_readings")]
    for i, f in enumerate(feeds):
        aggs += [F.count(F.when(src == f, 1)).alias(f"_n_{i}"),
                 F.count(F.when((src == f) & ok, 1)).alias(f"_k_{i}"),
                 F.avg(F.when(src == f, value)).alias(f"_all_{i}"),
                 F.avg(F.when((src == f) & ok, value)).alias(f"_kept_{i}")]
    grid = flagged.groupBy("code", "window_start_ms").agg(*aggs)
    complete = F.lit(True)
    kept_complete = F.lit(True)
    same = F.lit(True)
    for i in range(len(feeds)):
        complete = complete & (F.col(f"_n_{i}") > 0)
        kept_complete = kept_complete & (F.col(f"_k_{i}") > 0)
        same = same & F.col(f"_all_{i}").eqNullSafe(F.col(f"_kept_{i}"))
    status = F.when(~kept_complete, F.lit("dropped")).when(~same, F.lit("changed"))
    return grid.where(complete).select(
        "code", ms_to_timestamp("window_start_ms").alias("window_start"),
        status.alias("status"), "late_readings").where(F.col("status").isNotNull())
