"""Window averages per feed, unit and window, and their partial accumulators.

A window average is the mean of a feed's values for one unit in one tumbling
window, labelled with the description and key of the window's last reading.
"Last" is event-time order: greatest ``ts_ms``, ties to the greatest
description and then key, null lowest. This is the order a live feed delivers
when readings arrive in time order, and it does not depend on how rows were
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.time import WINDOW_MS, floor_to, ms_to_timestamp

AVERAGE_COLUMNS = ["source", "code", "window_start", "window_end", "key", "description",
                   "value", "value_count", "ts_ms"]


def last_by_time() -> Column:
    """Aggregate picking (ts_ms, description, key) of the last reading of a group."""
    return F.max(F.struct("ts_ms", "description", "key"))


def with_window(df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``window_start_ms``, the start of the tumbling window of ``ts_ms``."""
    return df.withColumn("window_start_ms", floor_to("ts_ms", size_ms))


def _window_bounds(size_ms: int) -> list[Column]:
    return [ms_to_timestamp("window_start_ms").alias("window_start"),
            ms_to_timestamp(F.col("window_start_ms") + size_ms).alias("window_end")]


def window_average(readings: DataFrame, size_ms: int = WINDOW_MS,
                   event_time: str | None = None) -> DataFrame:
    """Mean value per (source, code, window), with the last reading's labels.

    Every row counts; nulls are skipped and a NaN makes the mean NaN. The feed
    is ``source``, never the payload key, so mixed keys average together.
    Partial aggregation runs before the shuffle on (source, code, window). A
    ``window_start_ms`` column already present is used as the window.
    On a stream, pass the watermarked ``event_time`` column: windows are then
    Spark's ``window()`` and each is emitted once the watermark closes it.
    """
    aggs = [F.avg("value").alias("value"), F.count("value").alias("value_count"),
            last_by_time().alias("_last")]
    if event_time is not None:
        grouped = readings.groupBy(
            "source", "code", F.window(event_time, f"{size_ms} milliseconds")).agg(*aggs) \
            .withColumn("window_start_ms", F.unix_millis(F.col("window.start"))).drop("window")
    else:
        keyed = readings if "window_start_ms" in readings.columns else with_window(readings, size_ms)
        grouped = keyed.groupBy("source", "code", "window_start_ms").agg(*aggs)
    return grouped.select(
        "source", "code", *_window_bounds(size_ms),
        F.col("_last.key").alias("key"),
        F.col("_last.description").alias("description"),
        "value", "value_count",
        F.col("_last.ts_ms").alias("ts_ms"),
    )


def distinct_readings(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Readings with re-deliveries removed: equal source, code, labels, value and time.

    Copies are removed on the whole reading (partially before the shuffle),
    so even a window holding a large share of all rows is spread over tasks;
    the average that follows aggregates partially again before its own
    shuffle.
    """
    return with_window(readings, size_ms).dropDuplicates(
        ["source", "code", "window_start_ms", "description", "key", "value", "ts_ms"])


def window_average_dedup(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """``window_average`` after counting each re-delivered reading once."""
    return window_average(distinct_readings(readings, size_ms), size_ms)


def last_arrival(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per (source, code, window), the reading that arrived last (ties to greatest seq)."""
    grouped = with_window(readings, size_ms).groupBy("source", "code", "window_start_ms").agg(
        F.max(F.struct("arrival_ms", "seq", "description", "key", "ts_ms")).alias("_last"))
    return grouped.select(
        "source", "code",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        F.col("_last.description").alias("description"),
        F.col("_last.key").alias("key"),
        F.col("_last.ts_ms").alias("ts_ms"),
        F.col("_last.arrival_ms").alias("arrival_ms"),
        F.col("_last.seq").alias("seq"),
    )


def accumulate(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """What a window average needs of its readings, so that later readings can be added.

    Per (source, code, window): sum and count of the non-null values, and the last reading's
    time and labels. ``align.align_accumulators`` pools them into aligned records.
    """
    return with_window(readings, size_ms).groupBy("source", "code", "window_start_ms").agg(
        F.sum("value").alias("value_sum"), F.count("value").alias("value_count"), last_by_time().alias("last"))


def split_partials(readings: DataFrame, parts: int = 3,
                   size_ms: int = WINDOW_MS) -> DataFrame:
    """Partial accumulators as split tasks would build them: part = seq mod ``parts``.

    Each row holds the sum and count of its part's non-null values and the
    labels of the part's last reading; merging the parts gives the window mean.
    """
    part = F.pmod(F.col("seq"), F.lit(parts)).cast("bigint")
    grouped = with_window(readings, size_ms).groupBy(
        "source", "code", "window_start_ms", part.alias("part_no")).agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        last_by_time().alias("_last"),
    )
    return grouped.select(
        "source", "code", *_window_bounds(size_ms), "part_no",
        F.col("_last.description").alias("description"),
        F.col("_last.key").alias("key"),
        "value_sum", "value_count",
        F.col("_last.ts_ms").alias("ts_ms"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """One mean per (source, code, window) from partial accumulators.

    Exact re-deliveries count once. The mean is the pooled sum over the pooled
    count; the time is the smallest partial time; labels come from the lowest
    ``part_no`` (ties to the smallest time, then description and key, null
    first), as a left-to-right merge keeps its left operand's labels.
    Re-deliveries are removed on the whole row and the merge aggregates
    partially before its shuffle, so no task holds a whole hot group.
    """
    keyed = partials.withColumn("window_start_ms", F.unix_millis(F.col("window.start"))) \
        .withColumn("window_end_ms", F.unix_millis(F.col("window.end")))
    distinct = keyed.dropDuplicates(
        ["source", "code", "window_start_ms", "window_end_ms", "part_no", "description", "key",
         "value_sum", "value_count", "ts_ms"])
    merged = distinct.groupBy("source", "code", "window_start_ms").agg(
        F.max("window_end_ms").alias("window_end_ms"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_count").alias("value_count"),
        F.min("ts_ms").alias("ts_ms"),
        F.min(F.struct("part_no", "ts_ms", "description", "key")).alias("_first"),
        F.count(F.lit(1)).alias("partials"),
    )
    return merged.select(
        "source", "code",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp("window_end_ms").alias("window_end"),
        F.col("_first.key").alias("key"),
        F.col("_first.description").alias("description"),
        F.try_divide(F.col("value_sum"), F.col("value_count")).alias("value"),
        "value_count", "ts_ms", "partials",
    )
