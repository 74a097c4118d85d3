"""Decoding landed feed lines into typed readings.

A line's feed is the directory it landed in (the first segment of ``path``),
looked up in the feed catalog; lines of unknown directories are ignored. The
payload's own key never decides the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import wire
from furrow.functions.time import ms_to_timestamp
from furrow.session import OPEN_FOLDERS, session_settings
from furrow.sources.catalog import FeedCatalog

READING_COLUMNS = ["path", "line_no", "modified_at", "source", "code", "description",
                   "key", "value", "ts_ms", "event_time"]
QUARANTINE_COLUMNS = ["path", "line_no", "modified_at", "line", "reason"]

ON_ERROR = ("fail", "drop")


def directory_of(path: Column | str = "path") -> Column:
    """First segment of a landed file's path: the feed directory."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", 1)


def tag_feed(lines: DataFrame, catalog: FeedCatalog,
             feeds: list[str] | None = None) -> DataFrame:
    """Add ``source`` (the feed of the line's directory), keeping known feeds only.

    With ``feeds`` given, only lines of those feeds' directories are kept.
    """
    known = catalog.table.where(F.col("feed").isin(list(feeds))) if feeds is not None else catalog.table
    directories = known.select(F.col("directory").alias("_directory"), F.col("feed").alias("source"))
    return lines.join(directories, directory_of("path") == F.col("_directory")).drop("_directory")


def evaluate_once(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Add ``column`` as ``name``, computed exactly once per row.

    The value is produced by a generator (exploding a one-element array), so
    the optimizer cannot copy the expression into filters pushed below it: a
    JSON parse stays one parse per line however many conditions read it.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def _decode(df: DataFrame, line: str) -> DataFrame:
    # Repeated fields are allowed, as in the producers' own parser: the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cut = evaluate_once(df, wire.plain_parts(line), "_parts")
    usual = F.col("_parts").isNotNull()
    # Usual records hold one measurement and need no parser, so their _json stays null.
    parsed = evaluate_once(cut, wire.parse(F.when(~usual, F.col(line))), "_json")
    raw = evaluate_once(parsed, F.when(usual, wire.plain_fields(F.col("_parts"))).otherwise(
        wire.raw_fields(F.col("_json"), line)), "_raw")
    return evaluate_once(raw, wire.typed_fields(F.col("_raw")), "_typed")


def classify(lines: DataFrame, catalog: FeedCatalog,
             feeds: list[str] | None = None) -> DataFrame:
    """Lines of known feeds with their decoded fields and ``reason`` (null if valid)."""
    tagged = _decode(tag_feed(lines, catalog, feeds), "line")
    fields = wire.decoded_fields(F.col("_typed"))
    return tagged.select(
        "path", "line_no", "modified_at", "line", "source", "_json",
        *[c.alias(name) for name, c in fields.items()],
    ).withColumn("event_time", F.when(F.col("reason").isNull(), ms_to_timestamp("ts_ms")))


def decode_records(records: DataFrame, line: str = "line") -> DataFrame:
    """Decode a column of wire lines in place of a feed directory lookup.

    Adds code, description, key, value, ts_ms and reason; the caller keeps
    whatever identifies the record (its feed included).
    """
    parsed = _decode(records, line)
    fields = wire.decoded_fields(F.col("_typed"))
    return parsed.select(*records.columns, *[c.alias(f"decoded_{n}") for n, c in fields.items()])


def _fail_on_invalid(classified: DataFrame) -> DataFrame:
    message = F.concat(F.lit("invalid feed line "), F.col("path"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                       F.lit("): "), F.substring(F.col("line"), 1, 200))
    return classified.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def decode_lines(lines: DataFrame, catalog: FeedCatalog, on_error: str = "fail",
                 feeds: list[str] | None = None) -> DataFrame:
    """Typed readings of every valid line, repeats kept.

    ``on_error="fail"`` stops the job at the first invalid line, naming it, so
    nothing downstream is written; ``"drop"`` leaves invalid lines out
    (``quarantine`` returns them).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    classified = classify(lines, catalog, feeds)
    if on_error == "fail":
        kept = _fail_on_invalid(classified)
    else:
        kept = classified.where(F.col("reason").isNull())
    return kept.select(*READING_COLUMNS)


def quarantine(lines: DataFrame, catalog: FeedCatalog,
               feeds: list[str] | None = None) -> DataFrame:
    """Invalid lines of known feeds, unchanged, with the first failing check."""
    return classify(lines, catalog, feeds).where(F.col("reason").isNotNull()) \
        .select(*QUARANTINE_COLUMNS)


def write_split(lines: DataFrame, catalog: FeedCatalog, out_dir: str,
                feeds: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Decode lines once and write valid readings and quarantined lines as two tables.

    One pass parses every line and writes one dataset partitioned by
    ``outcome``: ``outcome=reading`` holds the typed readings,
    ``outcome=quarantine`` the invalid lines with their reason. Later steps
    read the decoded readings instead of parsing again, and the written table
    cuts the lineage back to the raw lines.
    """
    with session_settings(lines.sparkSession, OPEN_FOLDERS):
        split(lines, catalog, feeds).write.mode(mode).option("partitionOverwriteMode", "static") \
            .partitionBy("outcome").parquet(out_dir)


def split(lines: DataFrame, catalog: FeedCatalog,
          feeds: list[str] | None = None) -> DataFrame:
    """Every line of a known feed once, as a typed reading or as a quarantined line.

    ``outcome`` is ``reading`` or ``quarantine``; reading rows carry the
    decoded columns, quarantine rows the unchanged line and its reason.
    Works on batch and streaming input alike.
    """
    classified = classify(lines, catalog, feeds)
    valid = F.col("reason").isNull()
    kept = {"path", "line_no", "modified_at", "source"}
    return classified.select(
        *[F.col(c) if c in kept else F.when(valid, F.col(c)).alias(c) for c in READING_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        F.when(valid, F.lit("reading")).otherwise(F.lit("quarantine")).alias("outcome"))


def read_split(spark, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readings and the quarantine written by ``write_split``."""
    split = spark.read.parquet(out_dir)
    readings = split.where(F.col("outcome") == "reading").select(*READING_COLUMNS)
    quarantined = split.where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return readings, quarantined


def first_measurement(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Valid lines carrying several measurements: the kept first one and the dropped keys."""
    classified = classify(lines, catalog).where(F.col("reason").isNull())
    keys = wire.measurement_keys(F.col("_json"))
    return classified.select(
        "path", "line_no", "source", "code",
        F.size(keys).cast("int").alias("measurements"),
        "key", "value",
        F.slice(keys, 2, F.greatest(F.size(keys) - 1, F.lit(1))).alias("dropped_keys"),
    ).where(F.col("measurements") >= 2)


def key_mismatch(readings: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Readings whose payload key is not exactly the key of their feed."""
    expected = catalog.table.select(F.col("feed").alias("source"), F.col("key").alias("expected_key"))
    return readings.join(expected, "source", "left").select(
        "path", "line_no", "source", "code", "key", "expected_key", "value", "ts_ms",
    ).where(~F.col("key").eqNullSafe(F.col("expected_key")))


def line_counts(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Per feed: lines, valid lines, invalid lines, distinct files; known feeds only.

    Counted per file first, so the per-feed step merges one row per file
    rather than one per line, and no task holds a whole feed.
    """
    classified = classify(lines, catalog).select(
        "source", "path", F.col("reason").isNull().alias("valid"))
    per_file = classified.groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"))
    return per_file.groupBy(F.col("source").alias("feed")).agg(
        F.sum("lines").alias("lines"),
        F.sum("valid_lines").alias("valid_lines"),
        F.count(F.lit(1)).alias("distinct_files"),
    ).withColumn("invalid_lines", F.col("lines") - F.col("valid_lines"))
