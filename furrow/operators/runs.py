"""Runs: stretches of time in which a unit, or a silence, goes on without a longer pause.

Finding where a run ends needs its rows in time order. They are put in order one hour at a
time, so a unit that holds a third of all rows spreads over as many tasks as it has hours.
What is left per unit, one row for each hour and each run, is then joined at the edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.time import HOUR_MS, LATENESS_MS, WINDOW_MS, floor_to, ms_to_timestamp, on_time

MINUTE_MS = 60_000


def join_spans(spans: DataFrame, keys: list[str], gap_ms: int,
               merges: dict[str, Callable[[str], Column]], chunk_ms: int = HOUR_MS) -> DataFrame:
    """Join time spans of the same ``keys`` that lie at most ``gap_ms`` apart.

    ``spans`` holds the keys, ``from_ms`` and ``until_ms`` (first and last instant, both
    included; spans of a key don't overlap) and columns that ``merges`` combines, each by an
    aggregate such as ``F.sum``. Returns the same columns, one row per joined stretch.
    """
    chunked = spans.withColumn("_chunk", floor_to("from_ms", chunk_ms))
    for within in ([*keys, "_chunk"], keys):
        ordered = Window.partitionBy(*within).orderBy("from_ms")
        pause = F.col("from_ms") - F.lag("until_ms").over(ordered)
        marked = chunked.withColumn("_starts", F.when(pause > gap_ms, 1).otherwise(0))
        numbered = marked.withColumn("_run", F.sum("_starts").over(ordered))
        chunked = numbered.groupBy(*within, "_run").agg(
            F.min("from_ms").alias("from_ms"), F.max("until_ms").alias("until_ms"),
            *[merge(name).alias(name) for name, merge in merges.items()]).drop("_run")
    return chunked


def unit_runs(readings: DataFrame, feeds: list[str], gap_ms: int = WINDOW_MS,
              size_ms: int = WINDOW_MS) -> DataFrame:
    """Each unit's runs: readings of ``feeds`` with no pause over ``gap_ms`` between them.

    Per run: first and last instant, readings, windows in which every feed has a reading of
    the run, feeds without any reading, and each feed's mean. Readings are first reduced to
    one row per window (two runs can share a window only if ``gap_ms`` is shorter, and then
    the window is cut into slots of that length). Every reading lies in exactly one run.
    """
    src = F.col("source")
    numbers = range(len(feeds))
    slot = [] if gap_ms >= size_ms else [floor_to("ts_ms", gap_ms + 1).alias("_slot")]
    aggs = [F.min("ts_ms").alias("from_ms"), F.max("ts_ms").alias("until_ms"), F.count(F.lit(1)).alias("readings")]
    for i, f in enumerate(feeds):
        aggs += [F.max(src == f).alias(f"_has_{i}"), F.sum(F.when(src == f, F.col("value"))).alias(f"_sum_{i}"),
                 F.count(F.when(src == f, F.col("value"))).alias(f"_count_{i}")]
    merges = {"readings": F.sum, **{f"_has_{i}": F.max for i in numbers},
              **{f"_{part}_{i}": F.sum for i in numbers for part in ("sum", "count")}}
    spans = readings.where(src.isin(list(feeds))).groupBy(
        "code", floor_to("ts_ms", size_ms).alias("_window"), *slot).agg(*aggs)
    if slot:
        spans = join_spans(spans, ["code", "_window"], gap_ms, merges)
    whole = reduce(lambda a, b: a & b, (F.col(f"_has_{i}") for i in numbers))
    runs = join_spans(spans.withColumn("complete_windows", whole.cast("bigint")), ["code"], gap_ms,
                      {**merges, "complete_windows": F.sum})
    silent = F.filter(F.array(*[F.when(~F.col(f"_has_{i}"), F.lit(f)) for i, f in enumerate(feeds)]),
                      lambda f: f.isNotNull())
    return runs.select(
        "code", ms_to_timestamp("from_ms").alias("started_at"), ms_to_timestamp("until_ms").alias("ended_at"),
        "readings", "complete_windows", silent.alias("missing_feeds"),
        *[F.try_divide(f"_sum_{i}", f"_count_{i}").alias(f) for i, f in enumerate(feeds)])


def sensor_silences(arrivals: DataFrame, feeds: list[str], others: int = 2, size_ms: int = WINDOW_MS,
                    lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Stretches of minutes in which one feed of a unit landed nothing while others did.

    ``arrivals`` holds source, code, ts_ms and arrival_ms. A feed is silent in a UTC minute in
    which at least ``others`` other feeds of its unit landed readings; a minute with fewer
    ends the stretch, as the unit itself stopped. Only readings on time for their window
    count, so that stragglers don't make a stopped unit look alive.
    """
    src = F.col("source")
    landed = arrivals.where(src.isin(list(feeds)) & on_time("ts_ms", "arrival_ms", size_ms, lateness_ms))
    minutes = landed.groupBy("code", floor_to("arrival_ms", MINUTE_MS).alias("from_ms")).agg(
        *[F.max(src == f).alias(f"_has_{i}") for i, f in enumerate(feeds)])
    reporting = reduce(lambda a, b: a + b, (F.col(f"_has_{i}").cast("int") for i in range(len(feeds))))
    silent = F.array_compact(F.array(*[F.when(~F.col(f"_has_{i}"), F.lit(f)) for i, f in enumerate(feeds)]))
    spans = minutes.where(reporting >= others).select(
        "code", "from_ms", F.col("from_ms").alias("until_ms"), F.lit(1).cast("bigint").alias("minutes"),
        F.explode(silent).alias("source"))
    return join_spans(spans, ["code", "source"], MINUTE_MS, {"minutes": F.sum}).select(
        "code", "source", ms_to_timestamp("from_ms").alias("silent_from"),
        ms_to_timestamp(F.col("until_ms") + MINUTE_MS).alias("silent_until"), "minutes")
