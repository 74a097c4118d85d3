"""Raw-line bookkeeping: re-deliveries of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.time import floor_to, ms_to_timestamp
from furrow.operators.decode import tag_feed
from furrow.sources.catalog import FeedCatalog


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Each (path, line_no, line) landed two or more times, with its arrivals.

    One shuffle on the line's identity; the distinct arrival count is
    partially aggregated before it.
    """
    return lines.groupBy("path", "line_no", "line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
        F.count_distinct("modified_at").alias("distinct_arrivals"),
    ).where(F.col("copies") >= 2)


def arrival_gaps(lines: DataFrame, catalog: FeedCatalog, bucket_ms: int = 60_000,
                 min_buckets: int = 1) -> DataFrame:
    """Per feed, each stretch of at least ``min_buckets`` whole buckets with no landed line.

    Lines are reduced to the buckets (default: minutes of ``modified_at``) in
    which each feed landed anything, then consecutive active buckets are
    compared per feed; the ordering runs over buckets, bounded by the time
    span, never over lines. A silent feed holds every aligned window open, so
    these are the stretches to explain.
    """
    active = tag_feed(lines, catalog).select(
        F.col("source").alias("feed"),
        floor_to(F.unix_millis("modified_at"), bucket_ms).alias("_b")).distinct()
    previous = F.lag("_b").over(Window.partitionBy("feed").orderBy("_b"))
    gaps = active.select("feed", "_b", previous.alias("_prev")).where(
        (F.col("_b") - F.col("_prev")) / bucket_ms - 1 >= min_buckets)
    return gaps.select(
        "feed",
        ms_to_timestamp(F.col("_prev") + bucket_ms).alias("silent_from"),
        ms_to_timestamp("_b").alias("silent_until"),
        ((F.col("_b") - F.col("_prev")) / bucket_ms - 1).cast("bigint").alias("silent_buckets"))
