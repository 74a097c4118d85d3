"""Comparing each unit's sensors with those of the other units at work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.time import HOUR_MS, floor_to, ms_to_timestamp, timestamp_to_ms


def compare_with_peers(readings: DataFrame, feeds: list[str], size_ms: int = HOUR_MS) -> DataFrame:
    """How far each unit's hourly mean lies from the median unit, in median absolute deviations.

    One row per feed, unit and UTC hour over finite values. ``score`` keeps its value when a
    sensor is measured in another unit, and is null if over half of the units agree exactly.
    Medians resist a few faulty units. Readings are reduced to one row per unit and hour
    first, so that a feed's hour in one task holds as many rows as there are units.
    """
    finite = F.abs("value") < float("inf")  # null and NaN don't pass either
    means = readings.where(F.col("source").isin(list(feeds)) & finite).groupBy(
        "source", "code", floor_to(timestamp_to_ms("event_time"), size_ms).alias("_hour")).agg(
        F.avg("value").alias("mean_value"))
    peers = Window.partitionBy("source", "_hour")
    centred = means.withColumn("units", F.count(F.lit(1)).over(peers)).withColumn(
        "peer_median", F.median("mean_value").over(peers))
    off = F.col("mean_value") - F.col("peer_median")
    return centred.withColumn("peer_spread", F.median(F.abs(off)).over(peers)).select(
        "source", "code", ms_to_timestamp("_hour").alias("hour_start"), "mean_value", "units", "peer_median",
        "peer_spread", F.try_divide(off, F.col("peer_spread")).alias("score"))
