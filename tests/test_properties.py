"""Properties over the small data folders: round trips, merges, invariance, estimates."""

import math

import pytest
from pyspark.sql import functions as F

from furrow.operators import averages, decode, profiles
from furrow.plans import inputs, output
from furrow.sinks import files
from furrow.sources.feeds import read_feed_files
from tests.helpers import catalog_of, norm, rows_of


def _key(r):
    return tuple(norm(x) for x in r)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merged_split_partials_equal_window_average(spark, request, which):
    readings = inputs.readings(spark, request.getfixturevalue(which))
    split = averages.split_partials(readings).withColumn(
        "window", F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")))
    merged = split.groupBy("source", "code", "window_start").agg(
        (F.sum("value_sum") / F.sum("value_count")).alias("value"))
    direct = averages.window_average(readings).select("source", "code", "window_start", "value")
    assert rows_of(merged) == rows_of(direct)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_encode_decode_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    back = output.encode_decode_roundtrip(spark, data_dir)
    original = inputs.readings(spark, data_dir).where(F.col("value").isNotNull()).select(
        "seq", "source", "code", "description", "key", "value", "ts_ms")
    assert rows_of(back) == rows_of(original)


def test_encoded_numbers_are_strings(spark, small_dir):
    line = files.encode_readings(spark.createDataFrame(
        [("u", None, "k", 42.0, 5), ("u", "d", "k", float("nan"), 5), ("u", "d", "k", 87.5, 5)],
        "code string, description string, key string, value double, ts_ms long")) \
        .select("line").collect()
    assert line[0].line == '{"id":"u","desc":null,"data":[{"key":"k","value":"42"}],"timestamp":"5"}'
    assert '"value":"NaN"' in line[1].line and '"value":"87.5"' in line[2].line


def test_export_reads_back_as_feeds(spark, small_dir, scratch):
    readings = inputs.readings(spark, small_dir)
    files.export_feeds(readings, scratch)
    names = [r[0] for r in readings.select("source").distinct().collect()]
    catalog = catalog_of(spark, *((n, f"source={n}", n, None) for n in names))
    lines = read_feed_files(spark, scratch)
    back = decode.decode_lines(lines, catalog, on_error="fail").select(
        "source", "code", "description", "key", "value", "ts_ms")
    want = readings.where(F.col("value").isNotNull()).select(
        "source", "code", "description", "key", "value", "ts_ms")
    assert rows_of(back) == rows_of(want)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    readings = inputs.readings(spark, small_dir)
    a = rows_of(averages.window_average(readings))
    b = rows_of(averages.window_average(readings.repartition(7, "seq").sortWithinPartitions(
        F.rand(3))))
    assert a == b


def _exact_rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n for r in ranks)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_value_quantiles_within_rank_error(spark, request, which):
    readings = inputs.readings(spark, request.getfixturevalue(which))
    got = {r.source: r for r in profiles.value_quantiles(readings).collect()}
    for src, row in got.items():
        vals = [r.value for r in readings.where((F.col("source") == src)
                                                & F.col("value").isNotNull()
                                                & ~F.isnan("value")).select("value").collect()]
        assert row.n == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _exact_rank_ok(vals, q, row[name], 0.01)


def test_lag_quantiles_within_rank_error(spark, small_dir):
    readings = inputs.readings(spark, small_dir)
    for row in profiles.lag_quantiles(readings).collect():
        lags = [r[0] for r in readings.where(F.col("source") == row.source)
                .select(F.col("arrival_ms") - F.col("ts_ms")).collect()]
        assert row.n == len(lags)
        for q, name in [(0.5, "p50"), (0.99, "p99"), (0.999, "p999")]:
            assert _exact_rank_ok(lags, q, row[name], 0.001)


def test_units_per_minute_close_to_exact(spark, small_dir):
    readings = inputs.readings(spark, small_dir)
    exact = {r[0]: r[1] for r in readings.groupBy(
        (F.col("ts_ms") - F.pmod("ts_ms", F.lit(60000)))).agg(F.countDistinct("code")).collect()}
    for r in profiles.units_per_minute(readings).collect():
        want = exact[int(r.minute_start.timestamp() * 1000)]
        assert r.active_codes == want if want < 10 else abs(r.active_codes - want) <= 0.05 * want


def test_text_sink_round_trip(spark, small_dir):
    got = sorted(r.line for r in output.text_sink(spark, small_dir).collect())
    want = sorted(r.line for r in output.render_lines(spark, small_dir).collect())
    assert got == want and got


def test_bucketed_sink_hours(spark, small_dir):
    got = output.bucketed_sink(spark, small_dir).collect()
    assert got and all(len(r.bucket) == len("2026-04-20--06") and "--" in r.bucket for r in got)


def test_replace_output_keeps_only_second_write(spark, small_dir):
    got = sorted(r.line for r in output.replace_output(spark, small_dir).collect())
    want = sorted(r.line for r in output.render_lines(spark, small_dir)
                  .where(F.col("code") == "unit_0").collect())
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_split_covers_every_line_of_known_feeds(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    catalog = inputs.catalog(spark, data_dir)
    lines = inputs.feed_lines(spark, data_dir)
    decode.write_split(lines, catalog, scratch)
    readings, quarantined = decode.read_split(spark, scratch)
    known = decode.tag_feed(lines, catalog).count()
    assert readings.count() + quarantined.count() == known
    assert rows_of(readings) == rows_of(decode.decode_lines(lines, catalog, on_error="drop"))


def test_assign_windows_other_sizes(spark, small_dir):
    from furrow.plans import ingest

    rows = ingest.assign_windows(spark, small_dir, size_ms=5000).collect()
    assert rows
    for r in rows:
        start = round(r.window_start.timestamp() * 1000)
        end = round(r.window_end.timestamp() * 1000)
        assert start <= r.ts_ms < end and end - start == 5000 and start % 5000 == 0


def test_ingest_feeds_includes_listed_planter_feeds(spark, small_dir):
    from furrow.plans import ingest

    default = ingest.ingest_feeds(spark, small_dir)
    listed = ingest.ingest_feeds(spark, small_dir, feeds=["planter_speed"])
    assert default.where(F.col("source").startswith("planter")).count() == 0
    assert {r.source for r in listed.select("source").distinct().collect()} == {"planter_speed"}
    assert listed.where(~F.col("path").startswith("raw_planter_speed_data/")).count() == 0


def test_strict_run_fails_and_writes_nothing(spark, small_dir, scratch):
    import os

    from furrow.plans import ingest

    with pytest.raises(Exception, match="invalid feed line"):
        ingest.reject_malformed(spark, small_dir).write.parquet(scratch)
    assert not os.path.exists(os.path.join(scratch, "_SUCCESS"))
    leftovers = [f for f in os.listdir(scratch) if f.endswith(".parquet")] \
        if os.path.isdir(scratch) else []
    assert leftovers == []


def test_text_sink_keeps_carriage_returns_and_replaces_old_folders(spark, scratch):
    rows = spark.range(4000).selectExpr("concat('a', id, char(13), 'b') line", "cast(id % 8 as string) bucket")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        files.write_lines(rows.repartition(16), scratch, partition_by=["bucket"])
        assert len(files.read_lines(spark, scratch, ["bucket"]).inputFiles()) == 8
        assert rows_of(files.read_lines(spark, scratch, ["bucket"])) == rows_of(rows)
        one = rows.where("bucket = '3'")
        files.write_lines(one, scratch, mode="overwrite", partition_by=["bucket"])
        assert rows_of(files.read_lines(spark, scratch, ["bucket"])) == rows_of(one)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
