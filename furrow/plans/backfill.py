"""The batch job: raw feed lines to aligned seven-sensor records written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import align, decode
from furrow.plans import inputs
from furrow.plans.alignment import SENSOR_ALIGNMENT_SQL
from furrow.plans.ingest import _over_decoded
from furrow.session import OPEN_FOLDERS, new_run_dir, session_settings
from furrow.sinks import files
from furrow.sources.catalog import FeedCatalog

ALIGNED_COLUMNS = ["code", "window_start", "window_end", "air_pressure", "fertilizer_pressure",
                   "planting_depth", "seed_count", "seed_pressure", "soil_moisture",
                   "soil_temperature", "description", "ts_ms"]

# Complete unit-windows of the seven unit feeds over the valid raw lines.
UNIT_SUMMARY_BACKFILL_SQL = _over_decoded(SENSOR_ALIGNMENT_SQL)


def run_backfill(spark: SparkSession, lines: DataFrame, catalog: FeedCatalog,
                 out_dir: str, replace: bool = False) -> DataFrame:
    """Decode, quarantine, align and write; returns the aligned rows as written.

    Writes under ``out_dir``: ``decoded`` (the unit feeds' lines parsed once:
    ``outcome=reading`` typed readings, ``outcome=quarantine`` invalid lines
    with their reason), ``records`` (aligned rows with their text line, one
    folder per UTC hour of the window start) and ``lines`` (the text records
    alone, one ``bucket=<yyyy-MM-dd--HH>`` folder per hour). With ``replace``
    a rerun on the same folder replaces each output; without it a rerun
    fails rather than mixing runs. The aligned rows are computed once; the text
    is written from the stored records.
    """
    feeds = catalog.unit_feeds
    mode = "overwrite" if replace else "errorifexists"
    decode.write_split(lines, catalog, f"{out_dir}/decoded", feeds, mode=mode)
    readings, _ = decode.read_split(spark, f"{out_dir}/decoded")
    aligned = align.align(readings, feeds, with_data=True)
    records = files.with_hour_bucket(files.render_summaries(aligned)).drop("data")
    with session_settings(spark, OPEN_FOLDERS):
        files.replacing(files.gathered(records, ["bucket"]), mode, ["bucket"]).parquet(f"{out_dir}/records")
    stored = spark.read.parquet(f"{out_dir}/records")
    files.write_lines(stored, f"{out_dir}/lines", mode=mode, partition_by=["bucket"])
    return stored


def unit_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to one aligned record per complete unit-window, written as hourly text."""
    catalog = inputs.catalog(spark, data_dir)
    out_dir = new_run_dir(spark, "unit_summary_backfill")
    stored = run_backfill(spark, inputs.feed_lines(spark, data_dir), catalog, out_dir,
                          replace=True)
    return stored.select(*ALIGNED_COLUMNS)
