"""Keeping a published summary current as late files land.

Every load of landed lines is decoded once and reduced to accumulators: one row per feed,
unit and window. A later load needs only the accumulators of the unit-windows it touches,
never the earlier lines, and replaces just those records in the published table.

Under the summary's folder:

    decoded/load=<n>        typed readings and quarantined lines of a load
    accumulators/load=<n>   its accumulators, in hourly folders
    changes/load=<n>        the records it added or revised
    summary                 the published table (``furrow.sinks.published``)
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.time import hour_bucket
from furrow.operators import align, averages, decode
from furrow.plans import inputs
from furrow.plans.backfill import ALIGNED_COLUMNS, UNIT_SUMMARY_BACKFILL_SQL
from furrow.plans.ingest import DECODE_READINGS_SQL
from furrow.session import new_run_dir
from furrow.sinks import files
from furrow.sinks.published import PublishedTable
from furrow.sources.catalog import FeedCatalog

# Landing time that separates the first load from the late files, unless told otherwise.
CUT = datetime.datetime(2026, 4, 20, 10, tzinfo=datetime.timezone.utc)

_EARLIER_SQL = UNIT_SUMMARY_BACKFILL_SQL.replace(
    "FROM feed_lines l", "FROM (SELECT * FROM feed_lines WHERE modified_at < '2026-04-20 10:00:00') l")

# Records of unit-windows that lines landed from the cut on touch, told apart by whether the
# lines before the cut already completed them.
LATE_FILE_REFRESH_SQL = """
WITH touched AS (
  SELECT DISTINCT code, epoch_ms(CAST(floor(ts_ms / 2000) AS BIGINT) * 2000) AS window_start
  FROM (""" + DECODE_READINGS_SQL + """) d
  WHERE modified_at >= '2026-04-20 10:00:00'
    AND source IN (SELECT feed FROM feed_catalog WHERE position IS NOT NULL)
), published AS (SELECT code, window_start FROM (""" + _EARLIER_SQL + """) e)
SELECT s.*, CASE WHEN p.code IS NULL THEN 'added' ELSE 'revised' END AS change
FROM (""" + UNIT_SUMMARY_BACKFILL_SQL + """) s JOIN touched USING (code, window_start)
LEFT JOIN published p ON p.code = s.code AND p.window_start = s.window_start"""


def summary_table(root: str, feeds: list[str]) -> PublishedTable:
    """The published summary under ``root``: one record per complete unit-window."""
    return PublishedTable(f"{root}/summary", files.record_schema(feeds), ("code", "window_start"), "bucket")


def publish(spark: SparkSession, lines: DataFrame, catalog: FeedCatalog, root: str, load: int) -> DataFrame:
    """Take newly landed ``lines`` into the summary under ``root`` as load number ``load``.

    Returns the records that changed, with ``change``: ``revised`` for a unit-window that the
    earlier loads had completed, else ``added``. Unit-windows without a valid new line keep
    their records as they are. Loads are numbered upwards; repeating the newest one with the
    same lines changes nothing. Invalid lines go to the load's quarantine.
    """
    feeds = catalog.unit_feeds
    table = summary_table(root, feeds)
    earlier = [n for n in table.versions(spark) if n < load]
    decode.write_split(lines, catalog, f"{root}/decoded/load={load}", feeds, mode="overwrite")
    readings, _ = decode.read_split(spark, f"{root}/decoded/load={load}")
    new = averages.accumulate(readings).withColumn("bucket", hour_bucket("window_start_ms"))
    files.replacing(files.gathered(new, ["bucket"]), "overwrite", ["bucket"]) \
        .parquet(f"{root}/accumulators/load={load}")

    def stored(loads: list[int]) -> DataFrame:
        return spark.read.schema(new.schema).option("basePath", f"{root}/accumulators").parquet(
            *(f"{root}/accumulators/load={n}" for n in loads))

    accumulators = stored([load]).withColumn("_earlier", F.lit(False))
    if earlier:
        window = ["bucket", "code", "window_start_ms"]
        touched = accumulators.select(*window).distinct()
        accumulators = accumulators.unionByName(
            stored(earlier).withColumn("_earlier", F.lit(True)).join(touched, window, "left_semi"))
    rows = align.align_accumulators(accumulators, feeds, earlier=F.col("_earlier"))
    rows = files.with_hour_bucket(files.render_summaries(rows)).select(
        *table.columns, F.when(F.col("was_complete"), "revised").otherwise("added").alias("change"))
    files.replacing(rows, "overwrite").parquet(f"{root}/changes/load={load}")
    changes = spark.read.schema(rows.schema).parquet(f"{root}/changes/load={load}")
    table.merge(changes.drop("change"), load)
    return changes


def late_file_refresh(spark: SparkSession, data_dir: str, cut: datetime.datetime = CUT) -> DataFrame:
    """Records added or revised by the lines that landed from ``cut`` on.

    Publishes the summary of the lines that landed before, then takes the later ones in.
    """
    catalog = inputs.catalog(spark, data_dir)
    lines = inputs.feed_lines(spark, data_dir)
    root = new_run_dir(spark, "late_file_refresh")
    publish(spark, lines.where(F.col("modified_at") < F.lit(cut)), catalog, root, load=0)
    changes = publish(spark, lines.where(F.col("modified_at") >= F.lit(cut)), catalog, root, load=1)
    return changes.select(*ALIGNED_COLUMNS, "change")
