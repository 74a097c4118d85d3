"""Hand-derived cases: the golden record, window edges, labels, decoding rules."""

import pytest
from pyspark.sql import functions as F
from furrow.operators import align, averages, decode
from furrow.sinks import files
from furrow.sources.tables import READINGS_SCHEMA

SEVEN = ["air_pressure", "fertilizer_pressure", "planting_depth", "seed_count",
         "seed_pressure", "soil_moisture", "soil_temperature"]
BASE = 1704067200000

# feed, id, desc, value, offset (ms after BASE); key equals the feed name.
GOLDEN = [
    ("air_pressure", "unit_0", "first", 10.0, 0),
    ("air_pressure", "unit_0", "last", 21.0, 1500),
    ("air_pressure", "unit_0", "next", 99.0, 2000),
    ("fertilizer_pressure", "unit_0", "other", 20.0, 100),
    ("planting_depth", "unit_0", "other", 30.0, 100),
    ("seed_count", "unit_0", "other", 40.0, 100),
    ("seed_pressure", "unit_0", "other", 50.0, 100),
    ("soil_moisture", "unit_0", "other", 60.0, 100),
    ("soil_temperature", "unit_0", "other", 70.0, 1999),
    ("air_pressure", "unit_1", "other", 1.0, 100),
    ("fertilizer_pressure", "unit_1", "other", 1.0, 100),
    ("planting_depth", "unit_1", "other", 1.0, 100),
    ("seed_count", "unit_1", "other", 1.0, 100),
    ("seed_pressure", "unit_1", "other", 1.0, 100),
    ("soil_moisture", "unit_1", "other", 1.0, 100),
]

GOLDEN_LINE = (
    "DeviceMsg{code='unit_0', data=[(air_pressure,15.5), (fertilizer_pressure,20.0), "
    "(planting_depth,30.0), (seed_count,40.0), (seed_pressure,50.0), (soil_moisture,60.0), "
    "(soil_temperature,70.0)], desc='last', timestamp=1704067201999}")
from tests.helpers import catalog_of


def readings_df(spark, rows):
    """rows: (source, code, description, key, value, ts_ms[, arrival_ms, seq])."""
    full = []
    for i, r in enumerate(rows):
        source, code, desc, key, value, ts = r[:6]
        arrival = r[6] if len(r) > 6 else ts
        seq = r[7] if len(r) > 7 else i
        full.append((seq, source, code, desc, key, value, ts, None, arrival))
    df = spark.createDataFrame(full, READINGS_SCHEMA)
    return df.withColumn("event_time", F.timestamp_millis("ts_ms"))


def golden(spark):
    return readings_df(spark, [(f, i, d, f, v, BASE + o) for f, i, d, v, o in GOLDEN])


def test_golden_line(spark):
    summary = align.aligned_summary(golden(spark), SEVEN)
    lines = [r.line for r in files.render_summaries(summary).collect()]
    assert lines == [GOLDEN_LINE]


def test_golden_flat_alignment(spark):
    rows = align.align(golden(spark), SEVEN).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.code, r.air_pressure, r.soil_temperature, r.description, r.ts_ms) == \
        ("unit_0", 15.5, 70.0, "last", BASE + 1999)


def test_chained_binary_joins_equal_alignment(spark):
    readings = golden(spark)
    avgs = averages.window_average(readings)
    summaries = [align.as_summary(avgs.where(F.col("source") == f)) for f in SEVEN]
    chained = summaries[0]
    for s in summaries[1:]:
        chained = align.join_summaries(chained, s)
    fused = align.aligned_summary(readings, SEVEN)
    assert sorted(map(tuple, chained.collect())) == sorted(map(tuple, fused.collect()))


def test_mixed_keys_average_under_last_key(spark):
    df = readings_df(spark, [("air_pressure", "u", "d", "a", 10.0, 0),
                             ("air_pressure", "u", "d", "b", 30.0, 5)])
    r = averages.window_average(df).collect()[0]
    assert (r.key, r.value, r.value_count) == ("b", 20.0, 2)


def test_duplicates_count_and_dedup(spark):
    df = readings_df(spark, [("s", "u", "d", "k", 10.0, 0, 10, 1),
                             ("s", "u", "d", "k", 10.0, 0, 20, 2),
                             ("s", "u", "d", "k", 40.0, 1, 30, 3)])
    assert averages.window_average(df).collect()[0].value == 20.0
    assert averages.window_average_dedup(df).collect()[0].value == 25.0


def test_last_label_ties_and_nulls(spark):
    df = readings_df(spark, [("s", "u", None, "k", 1.0, 900),
                             ("s", "u", "b", "k", 2.0, 900),
                             ("s", "u", "a", "z", 3.0, 900),
                             ("s", "u", "zz", "k", None, 100)])
    r = averages.window_average(df).collect()[0]
    assert (r.description, r.key, r.ts_ms, r.value_count) == ("b", "k", 900, 3)


def test_nan_propagates_and_all_null_is_null(spark):
    df = readings_df(spark, [("s", "u", "d", "k", float("nan"), 0),
                             ("s", "u", "d", "k", 1.0, 1),
                             ("t", "u", "d", "k", None, 1)])
    got = {r.source: r.value for r in averages.window_average(df).collect()}
    assert got["s"] != got["s"]
    assert got["t"] is None


def test_negative_times_floor(spark):
    df = readings_df(spark, [("s", "u", "d", "k", 1.0, -1), ("s", "u", "d", "k", 3.0, -2000)])
    rows = averages.window_average(df).collect()
    assert [(r.window_start.timestamp(), r.value) for r in rows] == [(-2.0, 2.0)]


def test_merge_rule_keeps_lowest_part_labels(spark):
    from pyspark.sql import Row
    w = Row(start=None, end=None)
    parts = spark.createDataFrame(
        [("s", "u", 1, "a", "ka", 30.0, 2, 900), ("s", "u", 2, "b", "kb", 60.0, 1, 100),
         ("s", "u", 2, "b", "kb", 60.0, 1, 100)],
        "source string, code string, part_no long, description string, key string, "
        "value_sum double, value_count long, ts_ms long")
    parts = parts.withColumn("window", F.struct(F.timestamp_millis(F.lit(0)).alias("start"),
                                                F.timestamp_millis(F.lit(2000)).alias("end")))
    r = averages.merge_partials(parts).collect()[0]
    assert (r.description, r.key, r.value, r.value_count, r.ts_ms, r.partials) == \
        ("a", "ka", 30.0, 3, 100, 2)
    assert w is not None


def test_window_join_keeps_equal_keys(spark):
    df = readings_df(spark, [("l", "u", "d", "k", 1.0, 0), ("r", "u", "e", "k", 2.0, 5)])
    r = align.window_join(df, "l", "r").collect()[0]
    assert [(p.key, p.value) for p in r.data] == [("k", 1.0), ("k", 2.0)]
    assert (r.description, r.ts_ms) == ("d", 5)


@pytest.fixture()
def known(spark):
    return catalog_of(spark, ("air_pressure", "raw_unit_air_pressure", "air_pressure", 0),
                      ("planter_speed", "raw_planter_speed_data", "m/s", None))


# Lines made up for the test: one per decoding rule.
LINES = [
    ('{"id":"u","desc":"d","data":[{"key":"air_pressure","value":"42"}],"timestamp":"5"}', None),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"1"},{"key":"b","value":"2"}],'
     '"timestamp":"5"}', None),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":1.5}],"timestamp":"5","x":1}', None),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"NaN"}],"timestamp":"5"}', None),
    ('{"id":"u","desc":null,"data":[{"key":"a","value":"1"}],"timestamp":"5"}', None),
    ('{"id":"u","data":[{"key":"a","value":"1"}],"timestamp":" 5 "}', None),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"1"}],"timestamp":5}', None),
    ('', "not_json"),
    ('{"id":"u","desc":"d","data":[{"key":"a","val', "not_json"),
    ('{"desc":"d","data":[{"key":"a","value":"1"}],"timestamp":"5"}', "no_id"),
    ('{"id":{"a":1},"desc":"d","data":[{"key":"a","value":"1"}],"timestamp":"5"}', "no_id"),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"1"}],"timestamp":"5.0"}', "bad_timestamp"),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"1"}]}', "bad_timestamp"),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"1"}],"timestamp":"1776664975410000000"}',
     "bad_timestamp"),
    ('{"id":"u","desc":"d","data":[],"timestamp":"5"}', "no_data"),
    ('{"id":"u","desc":"d","data":{"key":"a","value":"1"},"timestamp":"5"}', "no_data"),
    ('{"id":"u","desc":"d","data":[{"key":"a"},{"key":"a","value":"1"}],"timestamp":"5"}',
     "bad_value"),
    ('{"id":"u","x":1,"x":2,"data":[{"key":"a","value":"1"}],"timestamp":"5"}', None),
    (' {"id":"u","data":[{"key":"a","value":"1"}],"timestamp":"5"} ', None),
    ('{"id":"u","data":[{"key":"a","value":"1"}],"timestamp":"5"} xyz', "not_json"),
    ('{"id":"u","data":[{"key":"a","value":"1"}],"timestamp":"5"}{"id":"u"}', "not_json"),
    ('{"id":"u","data":[{"key":"a","value":"1"}],"timestamp":"5"},0', "not_json"),
    ('{"id":"u","data":[{"key":"a","value":"1"}],"timestamp":"5"}]', "not_json"),
    ('[{"id":"u"}]', "not_json"),
    ('{"id":"u","data":[{"key":"a","value":"1"}],"timestamp":1704067200000.0}', "bad_timestamp"),
    ('{"id":"u","desc":"d","data":[{"key":"a","value":"x12"}],"timestamp":"5"}', "bad_value"),
]


def lines_df(spark, lines, directory="raw_unit_air_pressure"):
    rows = [(f"{directory}/f{i}.json", 1, line, None) for i, (line, _) in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string, "
                                       "modified_at timestamp")


def test_decode_reasons(spark, known):
    got = {r.path: r.reason for r in decode.classify(lines_df(spark, LINES), known).collect()}
    want = {f"raw_unit_air_pressure/f{i}.json": reason for i, (_, reason) in enumerate(LINES)}
    assert got == want


def test_decode_values(spark, known):
    rows = {int(r.path.split("/f")[1].split(".")[0]): r for r in
            decode.decode_lines(lines_df(spark, LINES), known, on_error="drop").collect()}
    assert rows[0].value == 42.0 and rows[0].source == "air_pressure"
    assert (rows[1].key, rows[1].value) == ("a", 1.0)
    assert rows[2].value == 1.5
    assert rows[3].value != rows[3].value
    assert rows[4].description is None and rows[5].description is None
    assert rows[5].ts_ms == 5 and rows[6].ts_ms == 5
    assert rows[0].event_time.timestamp() == 0.005


def test_unknown_directories_are_ignored(spark, known):
    df = lines_df(spark, LINES[:1], directory="elsewhere")
    assert decode.classify(df, known).count() == 0


def test_strict_decoding_fails_naming_the_line(spark, known):
    import pytest
    with pytest.raises(Exception, match=r"invalid feed line raw_unit_air_pressure/f\d+\.json"):
        decode.decode_lines(lines_df(spark, LINES), known, on_error="fail").collect()


def test_first_measurement(spark, known):
    rows = decode.first_measurement(lines_df(spark, LINES), known).collect()
    assert [(r.measurements, r.key, r.dropped_keys) for r in rows] == [(2, "a", ["b"])]


def test_last_arrival_follows_arrival_not_event_time(spark):
    df = readings_df(spark, [("s", "u", "early", "k", 1.0, 900, 10, 1),
                             ("s", "u", "late", "k", 2.0, 100, 20, 2),
                             ("s", "u", "tie", "k", 3.0, 50, 20, 0)])
    r = averages.last_arrival(df).collect()[0]
    assert (r.description, r.ts_ms, r.arrival_ms, r.seq) == ("late", 100, 20, 2)
    assert averages.window_average(df).collect()[0].description == "early"


def test_dropout_runs(spark):
    from furrow.operators.dropouts import feed_dropouts

    # Unit u reports in windows 0..5 on feed a; feed b is silent in windows 1, 2 and 4.
    rows = [("a", "u", "d", "a", 1.0, w * 2000) for w in range(6)]
    rows += [("b", "u", "d", "b", 1.0, w * 2000) for w in (0, 3, 5)]
    got = sorted((r.feed, int(r.first_window_start.timestamp()), int(r.last_window_end.timestamp()),
                  r.windows) for r in feed_dropouts(readings_df(spark, rows), ["a", "b"]).collect())
    assert got == [("b", 2, 6, 2), ("b", 8, 10, 1)]


def test_lateness_losses(spark):
    from furrow.operators.lateness import lateness_losses

    feeds = ["a", "b"]
    # (source, code, desc, key, value, ts, arrival, seq): window [0, 2000) closes
    # for arrivals from 2499 on.
    rows = [("a", "u1", "d", "a", 1.0, 100, 200, 1), ("b", "u1", "d", "b", 2.0, 100, 3000, 2),
            ("a", "u2", "d", "a", 1.0, 100, 200, 3), ("a", "u2", "d", "a", 3.0, 150, 2600, 4),
            ("b", "u2", "d", "b", 2.0, 100, 200, 5),
            ("a", "u3", "d", "a", 1.0, 100, 200, 6), ("b", "u3", "d", "b", 2.0, 100, 200, 7)]
    got = sorted((r.code, r.status, r.late_readings)
                 for r in lateness_losses(readings_df(spark, rows), feeds).collect())
    assert got == [("u1", "dropped", 1), ("u2", "changed", 1)]


def test_arrival_gaps(spark, known):
    from furrow.operators.lines import arrival_gaps

    minute = 60_000
    base = 1_776_000_000_000 - 1_776_000_000_000 % minute
    # Lines made up for the test: the air pressure directory lands in minutes
    # 0, 1 and 5 (silent 2-4); an unknown directory is ignored.
    rows = [(f"raw_unit_air_pressure/f{m}.json", 1, "{}", base + m * minute + 7) for m in (0, 1, 5)]
    rows.append(("elsewhere/x.json", 1, "{}", base + 3 * minute))
    lines = spark.createDataFrame(rows, "path string, line_no int, line string, ms long") \
        .select("path", "line_no", "line", F.timestamp_millis("ms").alias("modified_at"))
    got = [(r.feed, round(r.silent_from.timestamp() * 1000) - base,
            round(r.silent_until.timestamp() * 1000) - base, r.silent_buckets)
           for r in arrival_gaps(lines, known).collect()]
    assert got == [("air_pressure", 2 * minute, 5 * minute, 3)]


def test_top_codes_break_ties_by_code(spark):
    from furrow.operators.profiles import top_codes

    rows = [("s", c, "d", "k", 1.0, i) for i, c in enumerate(["b", "a", "c", "a", "b", "z"])]
    got = [(r.rank, r.code, r.readings, round(r.share, 4))
           for r in top_codes(readings_df(spark, rows), 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2, 0.3333), (2, "b", 2, 0.3333), (3, "c", 1, 0.1667)]


def test_window_join_of_a_feed_with_itself(spark):
    df = readings_df(spark, [("l", "u", "d", "k", 1.0, 0), ("l", "u", "e", "k", 3.0, 5)])
    r = align.window_join(df, "l", "l").collect()[0]
    assert [(p.key, p.value) for p in r.data] == [("k", 2.0), ("k", 2.0)]
    assert (r.description, r.ts_ms) == ("e", 5)


def test_text_records_read_back(spark, scratch):
    # Made-up texts with the marks that separate the parts of a record.
    rows = [("unit_0", [("a", 1.5), ("b", float("inf"))], "x', timestamp=5}, desc='y", -5),
            (" u\t", [("a", None)], None, 1999), ("ü", [], "", 2000), ("u", [("k", 1e-300)], "a]b, (c,d)\r", 0)]
    summaries = spark.createDataFrame(
        rows, "code string, data array<struct<key:string,value:double>>, description string, ts_ms bigint")
    lines = files.render_summaries(summaries).withColumn("bucket", F.lit("h"))
    files.write_lines(lines, f"{scratch}/lines", partition_by=["bucket"])
    got = files.load_summaries(spark, f"{scratch}/lines", f"{scratch}/records")
    assert sorted(map(repr, got.select(*summaries.columns).collect())) == sorted(map(repr, summaries.collect()))
    assert {r.ts_ms: int(r.window_start.timestamp()) for r in got.collect()} == {-5: -2, 1999: 0, 2000: 2, 0: 0}
    spark.createDataFrame([("DeviceMsg{code=1}", "h")], "line string, bucket string") \
        .write.partitionBy("bucket").text(f"{scratch}/broken")
    with pytest.raises(Exception, match="not a summary record"):
        files.load_summaries(spark, f"{scratch}/broken", f"{scratch}/none")


@pytest.mark.parametrize("tail", [",0]//", ",0]", "//", "{}", " x"])
def test_text_after_the_object_makes_a_line_invalid(spark, tail):
    line = '{"id":"u","desc":"d","data":[{"key":"k","value":"1"}],"timestamp":"1776000000000"}'
    lines = spark.createDataFrame([("da/x", 1, line + tail, None), ("da/x", 2, line + " ", None)],
                                  "path string, line_no int, line string, modified_at timestamp")
    rows = decode.classify(lines, catalog_of(spark, ("a", "da", "k", 0))).collect()
    assert {r.line_no: r.reason for r in rows} == {1: "not_json", 2: None}


@pytest.mark.parametrize("split_bytes", ["128m", "100", "7"])
def test_lines_are_numbered_over_file_splits(spark, tmp_path, split_bytes):
    from furrow.sources import read_feed_files
    texts = {"a/1.json": "".join(f"line {i}\n" for i in range(300)), "a/2.json": "one\r\n\n three", "b/3.json": "x\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = {(r.path, r.line_no): r.line for r in read_feed_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a/1.json", i + 1): f"line {i}" for i in range(300)}
    assert got == want | {("a/2.json", 1): "one", ("a/2.json", 2): "", ("a/2.json", 3): " three", ("b/3.json", 1): "x"}
