"""Packing many tiny landed files into one large file per feed directory and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.time import hour_bucket
from furrow.operators import decode
from furrow.plans import inputs
from furrow.plans.ingest import DECODE_READINGS_SQL
from furrow.session import new_run_dir
from furrow.sinks import files
from furrow.sources.catalog import FeedCatalog
from furrow.sources.feeds import numbered_lines

# Valid lines with their place in the archive of their directory and landing hour.
FEED_ARCHIVE_SQL = """
SELECT source, split_part(path, '/', 2) AS bucket, line_no, code, description, key, value, ts_ms
FROM (""" + DECODE_READINGS_SQL.replace("FROM feed_lines l", """FROM (
  SELECT directory || '/' || hour AS path, line, modified_at, row_number() OVER (
    PARTITION BY directory, hour ORDER BY modified_at, path, line_no, line) AS line_no
  FROM (SELECT *, split_part(path, '/', 1) AS directory, strftime(modified_at, '%Y-%m-%d--%H') AS hour
        FROM feed_lines)) l""") + ") d"


def write_archives(lines: DataFrame, catalog: FeedCatalog, root: str, mode: str = "errorifexists") -> None:
    """Write one text file per feed directory and UTC hour of landing, every line unchanged.

    Files lie in ``directory=<name>/bucket=<yyyy-MM-dd--HH>``, their lines ordered by landing
    time, path, line number and text, so a second run writes the same archives. A file is
    sorted and written by one task, which spills to disk; it need not fit in memory. Lines
    must not hold line breaks.
    """
    # Columns that can't be null keep the writer from sorting again by the folders alone.
    folder = [F.coalesce(decode.directory_of(), F.lit("")).alias("directory"),
              F.coalesce(hour_bucket(F.unix_millis("modified_at")), F.lit("")).alias("bucket")]
    rows = decode.tag_feed(lines, catalog).select(*folder, "modified_at", "path", "line_no", "line")
    ordered = rows.repartition("directory", "bucket").sortWithinPartitions(*rows.columns)
    files.replacing(ordered.select("directory", "bucket", "line"), mode, ["directory", "bucket"]) \
        .option("lineSep", "\n").text(root)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the archives with ``path`` (``<directory>/<hour>``) and their line number there.

    Large archives are read by many tasks.
    """
    names = r"directory=([^/]+)/bucket=([^/]+)/[^/]+$"
    lines = numbered_lines(spark, root, [f"{root}/directory=*/bucket=*"])
    return lines.withColumn("path", F.concat(
        F.regexp_extract("path", names, 1), F.lit("/"), F.regexp_extract("path", names, 2)))


def feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings decoded from hourly archives of the feeds, each traceable to its line.

    Invalid lines go to a quarantine that names their archive and line.
    """
    catalog = inputs.catalog(spark, data_dir)
    out = new_run_dir(spark, "feed_archive")
    write_archives(inputs.feed_lines(spark, data_dir), catalog, f"{out}/archives")
    decode.write_split(read_archives(spark, f"{out}/archives"), catalog, f"{out}/decoded")
    readings, _ = decode.read_split(spark, f"{out}/decoded")
    return readings.select("source", F.substring_index("path", "/", -1).alias("bucket"), "line_no",
                           "code", "description", "key", "value", "ts_ms")
