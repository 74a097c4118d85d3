"""Sensors that keep reporting the same value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.time import HOUR_MS, floor_to, ms_to_timestamp

_STRETCH = ["value", "instants", "from_ms", "until_ms"]


def longest_unchanged(readings: DataFrame, feeds: list[str], chunk_ms: int = HOUR_MS) -> DataFrame:
    """Each sensor's longest stretch of successive instants that hold one value.

    A sensor is a feed of a unit. Readings of one instant that differ hold no value and end
    a stretch; pauses don't. Null values are skipped, NaN equals NaN, ties go to the earliest.

    Readings are put in order one hour at a time, so a busy sensor spreads over many tasks.
    Only an hour's first and last stretch can go on in its neighbours; with the longest of
    the hour, at most three rows an hour are left to join at the edges.
    """
    sensor = ["source", "code"]
    value = F.when(F.col("value") == 0, 0.0).otherwise(F.col("value"))  # -0 equals 0
    instants = readings.where(F.col("source").isin(list(feeds)) & F.col("value").isNotNull()).select(
        *sensor, "ts_ms", value.alias("value")).groupBy(*sensor, "ts_ms").agg(
        F.min("value").alias("_least"), F.max("value").alias("_most")).select(
        *sensor, "ts_ms", floor_to("ts_ms", chunk_ms).alias("_chunk"),
        F.when(F.col("_least") == F.col("_most"), F.col("_least")).alias("value"))

    in_chunk = Window.partitionBy(*sensor, "_chunk").orderBy("ts_ms")
    whole = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(in_chunk)
    # A stretch ends where the next one starts, so only the starts are kept, in the order they have.
    starts = instants.select(
        *sensor, "_chunk", "value", "ts_ms", place.alias("_place"), F.lag("ts_ms").over(in_chunk).alias("_before"),
        F.max("ts_ms").over(whole).alias("_end"), F.count(F.lit(1)).over(whole).alias("_size"),
        (~F.col("value").eqNullSafe(F.lag("value").over(in_chunk))).alias("_changed")).where(
        (F.col("_place") == 1) | F.col("_changed"))
    following = F.lead("_place").over(in_chunk)
    stretches = starts.select(
        *sensor, "_chunk", "value", "_place", following.isNull().alias("_closes"), F.col("ts_ms").alias("from_ms"),
        (F.coalesce(following, F.col("_size") + 1) - F.col("_place")).alias("instants"),
        F.coalesce(F.lead("_before").over(in_chunk), "_end").alias("until_ms"))

    stretch, size = F.struct(*_STRETCH), F.struct("instants", -F.col("from_ms"))
    of_value = F.when(F.col("value").isNotNull(), size)
    longest = F.max(of_value).over(Window.partitionBy(*sensor, "_chunk"))
    opens = F.col("_place") == 1
    kept = stretches.withColumn("_longest", of_value == longest).where(
        opens | F.col("_closes") | F.col("_longest")).select(*sensor, opens.alias("_opens"), *_STRETCH)

    over_time = Window.partitionBy(*sensor).orderBy("from_ms")
    goes_on = F.col("_opens") & F.col("value").eqNullSafe(F.lag("value").over(over_time))
    joined = kept.withColumn("_starts", (~goes_on).cast("int")).withColumn(
        "_run", F.sum("_starts").over(over_time)).where("value IS NOT NULL").groupBy(*sensor, "_run").agg(
        F.first("value").alias("value"), F.sum("instants").alias("instants"),
        F.min("from_ms").alias("from_ms"), F.max("until_ms").alias("until_ms"))
    return joined.groupBy(*sensor).agg(F.max_by(stretch, size).alias("s")).select(
        *sensor, "s.value", "s.instants", ms_to_timestamp("s.from_ms").alias("started_at"),
        ms_to_timestamp("s.until_ms").alias("ended_at"))
