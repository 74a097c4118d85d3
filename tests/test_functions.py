"""Column expressions: time arithmetic, lateness edges, number and record text."""

from pyspark.sql import functions as F

from furrow.functions import time, wire


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first().x


def test_floor_and_hour_bucket(spark):
    df = spark.createDataFrame([(-1,), (0,), (1999,), (2000,), (1776665690660,)], "ms long")
    got = df.select(time.floor_to("ms", 2000).alias("w"),
                    time.hour_bucket(F.col("ms")).alias("b")).collect()
    assert [r.w for r in got] == [-2000, 0, 0, 2000, 1776665690000]
    assert [r.b for r in got] == ["1969-12-31--23", "1970-01-01--00", "1970-01-01--00",
                                  "1970-01-01--00", "2026-04-20--06"]


def test_on_time_boundary(spark):
    # Window [0, 2000): on time while arrival - 500 < 1999.
    df = spark.createDataFrame([(100, 2498), (100, 2499), (100, 2500)], "ts long, arrival long")
    got = [r.x for r in df.select(time.on_time("ts", "arrival").alias("x")).collect()]
    assert got == [True, False, False]


def test_number_text_reads_back(spark):
    values = [42.0, -3.0, 87.5, 1e-4, 1e20, float("nan"), float("inf"), -0.0, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(wire.number_text(F.col("v")).alias("t")).collect()]
    assert got[:5] == ["42", "-3", "87.5", "1.0E-4", "100000000000000000000"]
    assert got[5:8] == ["NaN", "Infinity", "-0.0"]
    assert float(got[8]) == 0.1 + 0.2
