"""Feed dropouts: runs of windows in which a unit reported but one of its feeds did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.time import WINDOW_MS, ms_to_timestamp
from furrow.operators.align import feed_grid, missing as is_missing


def feed_dropouts(readings: DataFrame, feeds: list[str], size_ms: int = WINDOW_MS,
                  min_windows: int = 1) -> DataFrame:
    """Per unit and feed, each run of consecutive active windows without that feed.

    A window is active when the unit reported on any of ``feeds``. Runs are
    found on the per-window grid (one row per unit and window, after the
    readings are aggregated), numbering each unit's active windows and each
    feed's missing windows; a run is a stretch where the two numbers keep the
    same difference. Only the grid is ordered per unit, never the readings.
    """
    grid = feed_grid(readings, feeds, feeds[0], size_ms, with_label=False).select(
        "code", "window_start_ms", *[f"_has_{i}" for i in range(len(feeds))])
    active = grid.withColumn(
        "_active_no", F.row_number().over(Window.partitionBy("code").orderBy("window_start_ms")))
    missing = active.select(
        "code", "window_start_ms", "_active_no",
        F.explode(F.filter(
            F.array(*[F.when(is_missing(i),
                             F.struct(F.lit(i).alias("position"), F.lit(f).alias("feed")))
                      for i, f in enumerate(feeds)]),
            lambda m: m.isNotNull())).alias("_missing"))
    numbered = missing.select(
        "code", "window_start_ms", F.col("_missing.feed").alias("feed"),
        (F.col("_active_no") - F.row_number().over(
            Window.partitionBy("code", "_missing.feed").orderBy("window_start_ms"))).alias("_run"))
    runs = numbered.groupBy("code", "feed", "_run").agg(
        F.min("window_start_ms").alias("_first"), F.max("window_start_ms").alias("_last"),
        F.count(F.lit(1)).alias("windows"))
    return runs.where(F.col("windows") >= min_windows).select(
        "code", "feed",
        ms_to_timestamp("_first").alias("first_window_start"),
        ms_to_timestamp(F.col("_last") + size_ms).alias("last_window_end"),
        "windows")
