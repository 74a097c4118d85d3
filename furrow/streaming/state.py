"""A live table of the newest value of every sensor, kept up to date as lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators import decode
from furrow.sinks.published import PublishedTable
from furrow.sources.catalog import FeedCatalog
from furrow.streaming.jobs import _begin

_STATE = "source string, code string, value double, ts_ms bigint, shard string"


def newest_values(readings: DataFrame) -> DataFrame:
    """Per (source, code), the value with the greatest event time, ties to the greatest value.

    NaN counts as above every number. On a stream the groups have no watermark, so they never
    expire: there is one small row of state per sensor, however long it has been silent.
    """
    return readings.groupBy("source", "code").agg(F.max(F.struct("ts_ms", "value")).alias("_newest")).select(
        "source", "code", F.col("_newest.value").alias("value"), F.col("_newest.ts_ms").alias("ts_ms"))


def state_table(root: str) -> PublishedTable:
    """The live table under ``root``, one row per source and code."""
    return PublishedTable(root, _STATE, ("source", "code"), "shard")


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The live table as of its last complete update."""
    return state_table(root).read(spark).drop("shard")


def start_live_state(lines: DataFrame, catalog: FeedCatalog, root: str, checkpoint: str, shards: int = 16,
                     available_now: bool = False, processing_time: str | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Keep the live table under ``root`` current with a stream of landed lines.

    Each batch merges the sensors it changed. Sensors are dealt over ``shards`` folders by a
    hash, and only folders with a change are written again. The running state lies in the
    checkpoint, so a restarted job goes on where it stopped; a batch that runs again after a
    failure publishes the same rows. Keep ``shards`` the same over a table's life.
    """
    newest = newest_values(decode.decode_lines(lines, catalog, on_error="drop"))
    shard = F.pmod(F.xxhash64("source", "code"), F.lit(shards)).cast("string")
    table = state_table(root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("shard", shard), batch_id)

    writer = newest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return _begin(lines.sparkSession, state_partitions, writer.start)
