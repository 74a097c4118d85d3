"""Aligning feeds into one record per unit and window.

The live job joins seven per-feed averages pairwise, six window joins deep.
Each side has at most one row per unit and window, so the chain equals one
aggregate grouped by (code, window) with a conditional mean per feed and a
presence flag, partially aggregated before its shuffle, instead of seven
aggregations and six joins. The labels of the last reading are a maximum over
strings, which Spark aggregates by sorting, so they are taken from the label
feed's rows alone and joined back on (code, window). ``join_summaries``
keeps the binary join for callers that hold two summary tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.time import WINDOW_MS, floor_to, ms_to_timestamp

PAIR = "struct<key:string,value:double>"


def _numeric_aggregates(feeds: list[str]) -> list[Column]:
    src = F.col("source")
    aggs = [F.avg(F.when(src == f, F.col("value"))).alias(f"_mean_{i}")
            for i, f in enumerate(feeds)]
    aggs += [F.max(src == f).alias(f"_has_{i}") for i, f in enumerate(feeds)]
    aggs.append(F.max("ts_ms").alias("ts_ms"))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    return aggs


def _last(condition: Column) -> Column:
    return F.max(F.when(condition, F.struct("ts_ms", "description", "key")))


def _label_aggregates(feeds: list[str], label_feed: str, with_keys: bool) -> list[Column]:
    src = F.col("source")
    aggs = [_last(src == label_feed).alias("_label")]
    if with_keys:
        aggs += [_last(src == f).alias(f"_last_{i}") for i, f in enumerate(feeds)
                 if f != label_feed]
    return aggs


def feed_grid(readings: DataFrame, feeds: list[str], label_feed: str | None = None,
              size_ms: int = WINDOW_MS, with_keys: bool = False,
              event_time: str | None = None, keep_other_rows: bool = False,
              with_label: bool = True) -> DataFrame:
    """Per (code, window) with a reading of ``feeds``: each feed's mean and presence.

    Columns: code, window_start_ms, ``_mean_<i>`` per feed position,
    ``_has_<i>`` (whether feed i reported), ts_ms (greatest over the feeds),
    ``_rows``, and unless ``with_label`` is off, ``_label`` (last reading of
    ``label_feed``) and, with ``with_keys``, ``_last_<i>`` per other feed.

    On a table, the numeric part is a hash aggregate over all feeds; the label,
    a maximum over (ts_ms, description, key) that needs a sort-based
    aggregate, is computed over the label feed's rows only and joined on
    (code, window), both sides already partitioned on those columns. With
    ``event_time`` (a watermarked timestamp column of a stream), everything is
    one aggregate on Spark's ``window()``, so the state store can close and
    evict windows as the watermark passes them. ``keep_other_rows`` lets rows
    of other sources (such as clock heartbeats) reach the aggregate so they
    move the watermark; they never complete a window.
    """
    label_feed = label_feed or feeds[0]
    scoped = readings if keep_other_rows else readings.where(F.col("source").isin(list(feeds)))
    numeric = _numeric_aggregates(list(feeds))
    labels = _label_aggregates(list(feeds), label_feed, with_keys) if with_label else []
    if event_time is not None:
        grid = scoped.groupBy("code", F.window(event_time, f"{size_ms} milliseconds")) \
            .agg(*numeric, *labels)
        return grid.withColumn("window_start_ms", F.unix_millis(F.col("window.start"))) \
            .drop("window")
    keyed = scoped.withColumn("window_start_ms", floor_to("ts_ms", size_ms))
    if with_keys:
        return keyed.groupBy("code", "window_start_ms").agg(*numeric, *labels)
    grid = keyed.groupBy("code", "window_start_ms").agg(*numeric)
    if not with_label:
        return grid
    label_rows = keyed.where(F.col("source") == label_feed) \
        .groupBy("code", "window_start_ms").agg(*labels)
    return grid.join(label_rows, ["code", "window_start_ms"], "left")


def missing(i: int) -> Column:
    """Whether feed ``i`` did not report in a row of ``feed_grid``."""
    return ~F.coalesce(f"_has_{i}", F.lit(False))


def _complete(feeds: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (~missing(i) for i in range(len(feeds))))


def _reporting(feeds: list[str]) -> Column:
    return reduce(lambda a, b: a + b, ((~missing(i)).cast("int") for i in range(len(feeds))))


def _data_pairs(feeds: list[str], label_feed: str) -> Column:
    pairs = []
    for i, f in enumerate(feeds):
        last = F.col("_label") if f == label_feed else F.col(f"_last_{i}")
        pairs.append(F.struct(last["key"].alias("key"), F.col(f"_mean_{i}").alias("value")))
    return F.array(*pairs)


def align(readings: DataFrame, feeds: list[str], label_feed: str | None = None,
          size_ms: int = WINDOW_MS, complete_only: bool = True,
          with_data: bool = False, event_time: str | None = None,
          keep_other_rows: bool = False) -> DataFrame:
    """One row per unit and window with every feed's mean side by side.

    ``complete_only`` keeps the windows in which all ``feeds`` reported (the
    job's inner joins); otherwise absent feeds are null and
    ``feeds_reporting`` counts the present ones. ``description`` is the label
    feed's last description; ``ts_ms`` the greatest time over the feeds.
    ``with_data`` adds the nested ``data`` array of (key, mean) pairs.
    """
    label_feed = label_feed or feeds[0]
    grid = feed_grid(readings, feeds, label_feed, size_ms, with_keys=with_data,
                     event_time=event_time, keep_other_rows=keep_other_rows)
    return _aligned_rows(grid, feeds, label_feed, size_ms, complete_only, with_data)


def _aligned_rows(grid: DataFrame, feeds: list[str], label_feed: str, size_ms: int,
                  complete_only: bool, with_data: bool, extra: Sequence[Column] = ()) -> DataFrame:
    """The columns of ``align`` from a ``feed_grid``, and ``extra`` ones."""
    if complete_only:
        grid = grid.where(_complete(feeds))
    cols = [
        "code",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + size_ms).alias("window_end"),
        *[F.col(f"_mean_{i}").alias(f) for i, f in enumerate(feeds)],
        F.col("_label.description").alias("description"),
        "ts_ms",
    ]
    if not complete_only:
        cols.append(_reporting(feeds).alias("feeds_reporting"))
    if with_data:
        cols.append(_data_pairs(feeds, label_feed).alias("data"))
    return grid.select(*cols, *extra)


def align_accumulators(accumulators: DataFrame, feeds: list[str], size_ms: int = WINDOW_MS,
                       earlier: Column | None = None) -> DataFrame:
    """Complete unit-windows from ``averages.accumulate`` rows, as ``align`` gives them.

    A feed may have any number of accumulators in a window, such as one per load: their sums
    and counts are pooled, and the latest reading of all gives the labels. With ``earlier``, a
    condition on accumulators, ``was_complete`` tells whether those alone cover every feed.
    """
    src = F.col("source")
    aggs = [F.max("last.ts_ms").alias("ts_ms")]
    for i, f in enumerate(feeds):
        aggs += [F.try_divide(F.sum(F.when(src == f, F.col("value_sum"))),
                              F.sum(F.when(src == f, F.col("value_count")))).alias(f"_mean_{i}"),
                 F.max(src == f).alias(f"_has_{i}"),
                 F.max(F.when(src == f, F.col("last"))).alias(f"_last_{i}")]
        if earlier is not None:
            aggs.append(F.max((src == f) & earlier).alias(f"_had_{i}"))
    grid = accumulators.groupBy("code", "window_start_ms").agg(*aggs).withColumn("_label", F.col("_last_0"))
    extra = [] if earlier is None else [
        reduce(lambda a, b: a & b, (F.col(f"_had_{i}") for i in range(len(feeds)))).alias("was_complete")]
    return _aligned_rows(grid, feeds, feeds[0], size_ms, True, True, extra)


def aligned_summary(readings: DataFrame, feeds: list[str], label_feed: str | None = None,
                    size_ms: int = WINDOW_MS) -> DataFrame:
    """Complete unit-windows as nested records: ``data`` holds (key, mean) per feed.

    Each key is that feed's last reading's key, so a feed that received
    another feed's key shows it, as the job's record does.
    """
    rows = align(readings, feeds, label_feed, size_ms, with_data=True)
    return rows.select("code", "window_start", "window_end", "data", "description", "ts_ms")


def window_join(readings: DataFrame, left: str, right: str,
                size_ms: int = WINDOW_MS) -> DataFrame:
    """Two feeds' window averages joined per unit and window.

    ``data`` is the left (key, mean) then the right one, kept even when the keys
    are equal; labels come from the left; ``ts_ms`` is the later of the two.
    """
    feeds = [left] if left == right else [left, right]
    grid = feed_grid(readings, feeds, left, size_ms, with_keys=True) \
        .where(_complete(feeds))
    right_last = F.col("_label") if left == right else F.col("_last_1")
    right_mean = F.col("_mean_0") if left == right else F.col("_mean_1")
    return grid.select(
        "code",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + size_ms).alias("window_end"),
        F.array(F.struct(F.col("_label.key").alias("key"), F.col("_mean_0").alias("value")),
                F.struct(right_last["key"].alias("key"), right_mean.alias("value"))).alias("data"),
        F.col("_label.description").alias("description"),
        "ts_ms",
    )


def as_summary(averages: DataFrame) -> DataFrame:
    """Window averages as summaries: (code, window, data=[(key, value)], description, ts_ms)."""
    return averages.select(
        "code", "window_start", "window_end",
        F.array(F.struct("key", "value")).alias("data"),
        "description", "ts_ms")


def join_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Binary window join of two summary tables on (code, window_start).

    Keeps the left code, window and description, concatenates ``data`` left
    then right, and takes the later ``ts_ms``. Each side has one row per unit
    and window, so the join is one-to-one; Spark picks the join strategy.
    """
    l, r = left.alias("l"), right.alias("r")
    return l.join(r, (F.col("l.code") == F.col("r.code"))
                  & (F.col("l.window_start") == F.col("r.window_start")), "inner").select(
        F.col("l.code").alias("code"),
        F.col("l.window_start").alias("window_start"),
        F.col("l.window_end").alias("window_end"),
        F.concat(F.col("l.data"), F.col("r.data")).alias("data"),
        F.col("l.description").alias("description"),
        F.greatest(F.col("l.ts_ms"), F.col("r.ts_ms")).alias("ts_ms"),
    )


def window_coverage(readings: DataFrame, feeds: list[str],
                    size_ms: int = WINDOW_MS) -> DataFrame:
    """Per (code, window) with a reading of ``feeds``: rows, reporting feeds, missing feeds."""
    grid = feed_grid(readings, feeds, feeds[0], size_ms, with_label=False)
    silent = F.filter(
        F.array(*[F.when(missing(i), F.lit(f))
                  for i, f in enumerate(feeds)]),
        lambda name: name.isNotNull())
    return grid.select(
        "code",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        F.col("_rows").alias("readings"),
        _reporting(feeds).alias("feeds_reporting"),
        (_complete(feeds)).alias("complete"),
        silent.alias("missing_feeds"),
    )


def unit_coverage(readings: DataFrame, feeds: list[str],
                  size_ms: int = WINDOW_MS) -> DataFrame:
    """Per unit: active windows, complete windows, and the feed missing most often."""
    grid = feed_grid(readings, feeds, feeds[0], size_ms, with_label=False)
    absent = [F.count(F.when(missing(i), 1)).alias(f"_absent_{i}")
              for i in range(len(feeds))]
    per_unit = grid.groupBy("code").agg(
        F.count(F.lit(1)).alias("active_windows"),
        F.count(F.when(_complete(feeds), 1)).alias("complete_windows"),
        *absent)
    worst = F.greatest(*[F.struct(F.col(f"_absent_{i}").alias("n"), F.lit(-i).alias("p"),
                                  F.lit(f).alias("feed")) for i, f in enumerate(feeds)]) \
        if len(feeds) > 1 else F.struct(F.col("_absent_0").alias("n"), F.lit(0).alias("p"),
                                        F.lit(feeds[0]).alias("feed"))
    return per_unit.select(
        "code", "active_windows", "complete_windows",
        (F.col("complete_windows") / F.col("active_windows")).alias("coverage"),
        F.when(worst["n"] > 0, worst["feed"]).alias("most_missing_feed"),
    )
