"""Reading raw feed directories: one row per line of every landed file.

Producers land one file per record (sometimes several lines). Rows carry the same
(path, line_no, line, modified_at) as the landed-lines table. ``path`` is relative to the
root: ``<directory>/<file>``. Small files are read whole; larger ones are read line by line
and cut into splits, so many tasks share a large file and none holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Largest file that is read whole. Cutting a text into lines takes many times its size in memory.
WHOLE_FILE_BYTES = 1 << 20


def _relative(full: Column, root: str) -> Column:
    prefix = root.rstrip("/") + "/"
    return F.when(F.instr(full, prefix) > 0, F.substring_index(full, prefix, -1)) \
        .otherwise(F.regexp_replace(full, r"^.*?/([^/]+/[^/]+)$", "$1"))


def _lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Numbered lines of files read whole."""
    per_file = files.select(
        _relative(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n").alias("_lines"),
    )
    return per_file.select(
        "path",
        F.posexplode("_lines").alias("_pos", "line"),
        "modified_at",
    ).select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line", "modified_at")


def _lines_of_splits(files: DataFrame, root: str) -> DataFrame | None:
    """Numbered lines of files read in splits; None if there are no such files.

    A first pass counts the lines of each split. A line's number is then its place in its
    split plus the lines of the file's earlier splits. The counts, one row per split, pass
    through the driver, which holds the same list of splits to schedule the scan.
    """
    rows = files.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", r"\r$", "").alias("line"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
    splits = rows.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")) \
        .orderBy("_file", "_block").collect()
    if not splits:
        return None
    offsets, file, before = [], None, 0
    for s in splits:
        before = before if s["_file"] == file else 0
        offsets.append((s["_file"], s["_block"], s["_first"], s["_lines"], before))
        file, before = s["_file"], before + s["_lines"]
    known = files.sparkSession.createDataFrame(
        offsets, "_file string, _block bigint, _first bigint, _lines bigint, _before bigint")
    place = F.col("_id") - F.col("_first")
    return rows.join(F.broadcast(known), ["_file", "_block"], "left").select(
        _relative(F.col("_file"), root).alias("path"),
        F.when((place >= 0) & (place < F.col("_lines")), F.col("_before") + place + 1).otherwise(
            F.raise_error(F.concat(F.lit("changed while it was read: "), "_file")).cast("bigint")).alias("line_no"),
        "line", "modified_at")


def numbered_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Lines of all files under ``paths``, numbered from 1 in each file.

    Files over ``spark.sql.files.maxPartitionBytes`` are read by several tasks.
    """
    whole = min(WHOLE_FILE_BYTES, int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()))
    size = F.col("_metadata.file_size")
    small = _lines_of_files(spark.read.text(paths, wholetext=True).where(size <= whole), root)
    large = _lines_of_splits(spark.read.text(paths, lineSep="\n").where(size > whole), root)
    return small if large is None else small.unionByName(large)


def read_feed_files(spark: SparkSession, root: str, directories: list[str] | None = None,
                    stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the feed files under ``root`` (optionally only some directories).

    With ``stream=True`` new files are picked up as they land; each file is
    read once, so producers should move finished files into place. A stream reads every
    file whole; land very large files through a batch run.
    """
    paths = [f"{root.rstrip('/')}/{d}" for d in directories] if directories \
        else [f"{root.rstrip('/')}/*"]
    if stream:
        reader = spark.readStream.format("text").option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = _lines_of_files(reduce(DataFrame.unionByName, (reader.load(p) for p in paths)), root)
    else:
        lines = numbered_lines(spark, root, paths)
    return lines.withColumn("line_no", F.col("line_no").cast("int"))
