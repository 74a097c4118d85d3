"""Profiles of the readings: value statistics, quantiles, histograms and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.time import MINUTE_MS, WINDOW_MS, floor_to, ms_to_timestamp
from furrow.sources.catalog import FeedCatalog


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def value_stats(readings: DataFrame) -> DataFrame:
    """Per source: rows, null and NaN counts, mean, extremes, sample stddev and units.

    Statistics are over finite values. One aggregate: the distinct unit count
    is partially aggregated on (source, code) before the shuffle, together with
    the other measures.
    """
    v = F.col("value")
    finite = F.when(_finite(v), v)
    return readings.groupBy("source").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(F.isnan(v), 1)).alias("nan_values"),
        F.avg(finite).alias("mean_value"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.stddev_samp(finite).alias("stddev_value"),
        F.count_distinct("code").alias("units"),
    )


def value_quantiles(readings: DataFrame, quantiles=(0.5, 0.9, 0.99),
                    names=("p50", "p90", "p99"), accuracy: int = 10_000) -> DataFrame:
    """Per source: finite value count and approximate quantiles (rank error <= n / accuracy)."""
    v = F.col("value")
    agg = readings.where(_finite(v)).groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, list(quantiles), accuracy).alias("_q"))
    return agg.select("source", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def lag_quantiles(readings: DataFrame, quantiles=(0.5, 0.99, 0.999),
                  names=("p50", "p99", "p999"), accuracy: int = 10_000) -> DataFrame:
    """Per source: readings and approximate quantiles of arrival lag in ms."""
    lag = (F.col("arrival_ms") - F.col("ts_ms")).alias("lag_ms")
    agg = readings.select("source", lag).groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_ms", list(quantiles), accuracy).alias("_q"))
    return agg.select("source", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def value_histogram(readings: DataFrame, width: float = 10.0) -> DataFrame:
    """Per (source, bin): finite values in [bin, bin + width)."""
    v = F.col("value")
    scaled = v / width
    bin_ = F.when(F.abs(scaled) < 9e18, F.floor(scaled).cast("double") * width).otherwise(v)
    return readings.where(_finite(v)).groupBy("source", bin_.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("readings"))


def units_per_minute(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC minute: estimated distinct codes and exact row count.

    The estimate is a HyperLogLog sketch (``hll_sketch_agg``) merged across
    tasks, so memory per minute is fixed however many rows or units report.
    With ``lg_config_k = 14`` the relative standard error is about 0.8 %.
    """
    minute = floor_to("ts_ms", MINUTE_MS)
    return readings.groupBy(minute.alias("_m")).agg(
        F.hll_sketch_agg("code", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("readings"),
    ).select(ms_to_timestamp("_m").alias("minute_start"),
             F.hll_sketch_estimate("_sketch").alias("active_codes"), "readings")


def top_codes(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with the most rows (ties by code), with their share of all rows.

    Only the top ``n`` rows leave the per-partition top-k; the total is a
    scalar subquery, not a join.
    """
    counts = readings.groupBy("code").agg(F.count(F.lit(1)).alias("readings"))
    total = readings.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("readings").desc(), F.col("code").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("code").asc()))
    return top.select(rank.cast("int").alias("rank"), "code", "readings",
                      (F.col("readings") / total).alias("share"))


def unit_activity(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per code: first and last time, rows, distinct feeds and distinct windows."""
    per_window = readings.groupBy("code", "source", floor_to("ts_ms", size_ms).alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi"))
    return per_window.groupBy("code").agg(
        F.min("lo").alias("first_ts_ms"),
        F.max("hi").alias("last_ts_ms"),
        F.sum("n").alias("readings"),
        F.count_distinct("source").alias("feeds"),
        F.count_distinct("_w").alias("windows"),
    )


def minute_rollup(readings: DataFrame) -> DataFrame:
    """Per (source, code, UTC minute): rows, values, mean, minimum and maximum."""
    return readings.groupBy("source", "code", floor_to("ts_ms", MINUTE_MS).alias("_m")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select("source", "code", ms_to_timestamp("_m").alias("minute_start"),
             "readings", "value_count", "mean_value", "min_value", "max_value")


def out_of_range(readings: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Readings of known feeds whose value is NaN or outside the feed's nominal range."""
    v = F.col("value")
    bounds = catalog.table.select(F.col("feed").alias("source"), "value_min", "value_max")
    flagged = readings.join(bounds, "source").select("seq", "source", "code", "value", "value_min", "value_max")
    reason = (F.when(F.isnan(v), F.lit("nan"))
              .when(v < F.col("value_min"), F.lit("below"))
              .when(v > F.col("value_max"), F.lit("above")))
    return flagged.where(F.col("value_min").isNotNull() & v.isNotNull()) \
        .withColumn("reason", reason).where(F.col("reason").isNotNull())
