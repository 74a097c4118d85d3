"""Loading a data folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.sources.catalog import FeedCatalog, load_catalog
from furrow.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of a data folder."""
    return read_table(spark, data_dir, "readings")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines of a data folder.

    Decoding them is the costly step. A table stored in fewer row groups than there are
    cores can be dealt out first by setting ``furrow.lines.partitions`` in the session.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    partitions = spark.conf.get("furrow.lines.partitions", None)
    return lines.repartition(int(partitions)) if partitions else lines


def window_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial window accumulators of a data folder."""
    return read_table(spark, data_dir, "window_partials")


def catalog(spark: SparkSession, data_dir: str) -> FeedCatalog:
    """The feed catalog of a data folder."""
    return load_catalog(read_table(spark, data_dir, "feed_catalog"))
