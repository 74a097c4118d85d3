"""Stuck sensors, peer comparison and wire format on rows the tests build."""

import datetime
import math
import random

import pytest

from furrow.operators import peers, stuck, wire_format
from tests.helpers import catalog_of, rows_of

NAN = float("nan")


def _longest_by_hand(rows):
    best = {}
    for sensor in {r[:2] for r in rows if r[0] == "a" and r[3] is not None}:
        held = {}
        for r in rows:
            if r[:2] == sensor and r[3] is not None:
                held.setdefault(r[2], set()).add("NaN" if math.isnan(r[3]) else r[3] + 0.0)
        runs = []
        for at in sorted(held):
            value = next(iter(held[at])) if len(held[at]) == 1 else None
            if value is not None and runs and runs[-1][0] == value:
                runs[-1][1].append(at)
            else:
                runs.append((value, [at]))
        runs = [r for r in runs if r[0] is not None]
        if runs:
            value, at = max(runs, key=lambda r: (len(r[1]), -r[1][0]))
            best[sensor] = (value, len(at), at[0], at[-1])
    return best


@pytest.mark.parametrize("seed,chunk", [(1, 3), (2, 10), (3, 40), (4, 10_000)])
def test_longest_stretch_equals_a_walk_over_instants(spark, seed, chunk):
    rnd = random.Random(seed)
    rows = [(rnd.choice("aab"), rnd.choice("uvwx"), rnd.randrange(-300, 300),
             rnd.choice([1.0, 1.0, 1.0, 1.0, 1.0, 0.0, -0.0, NAN, None])) for _ in range(1500)]
    rows += [("a", "still", t, 7.0) for t in range(-50, 50)] + [("a", "torn", 1, 1.0), ("a", "torn", 1, 2.0)]
    df = spark.createDataFrame(rows, "source string, code string, ts_ms long, value double")
    got = {(r.source, r.code): ("NaN" if math.isnan(r.value) else r.value, r.instants,
                                *[round(t.timestamp() * 1000) for t in (r.started_at, r.ended_at)])
           for r in stuck.longest_unchanged(df, ["a"], chunk).collect()}
    assert got == _longest_by_hand(rows)


def test_scores_follow_the_median_unit_in_any_measure(spark):
    at = datetime.datetime(2026, 4, 20, 6, 30)
    means = {"u": 1.0, "v": 2.0, "w": 4.0, "x": 50.0}

    def scores(factor, offset):
        rows = [("a", c, at, factor * (m + d) + offset) for c, m in means.items() for d in (-0.5, 0.5)]
        rows += [("a", "u", at, v) for v in (None, NAN, float("inf"))] + [("a", "y", at, None), ("b", "z", at, 1.0)]
        df = spark.createDataFrame(rows, "source string, code string, event_time timestamp, value double")
        return {r.code: (r.units, round(r.score, 9)) for r in peers.compare_with_peers(df, ["a"]).collect()}

    # The median is 3; the units lie 2, 1, 1 and 47 away from it.
    assert scores(1, 0) == {c: (4, round((m - 3) / 1.5, 9)) for c, m in means.items()}
    assert scores(8, 0.5) == scores(1, 0)


def test_units_that_agree_have_no_score(spark):
    at = datetime.datetime(2026, 4, 20, 6)
    df = spark.createDataFrame([("a", c, at, 5.0) for c in "uv"] + [("a", "w", at, 6.0)],
                               "source string, code string, event_time timestamp, value double")
    assert {r.score for r in peers.compare_with_peers(df, ["a"]).collect()} == {None}


def test_fields_of_odd_lines():
    assert wire_format.fields_of(' {"a": [1, {"b": null}, [true]], "a.b": "", "\\u0063": 1, "c": {}} ') == {
        ("a", "array"), ("a[]", "number"), ("a[]", "object"), ("a[].b", "null"), ("a[]", "array"),
        ("a[][]", "boolean"), ("a.b", "string"), ("c", "object")}
    assert wire_format.fields_of('{"n": ' + "9" * 9000 + "}") == {("n", "number")}
    for other in ["", "[1]", "7", '{"a": NaN}', '{"a": 1} x', "{'a': 1}", '{"a": 1,}', '{"a": 01}', '{"a": ' + "[" * 10**6]:
        assert wire_format.fields_of(other) == set()


def test_wire_format_counts_lines_of_known_feeds(spark):
    day = [datetime.datetime(2026, 4, d) for d in range(1, 5)]
    lines = spark.createDataFrame(
        [("dir_a/1", '{"v": [1, 2]}', day[1]), ("dir_a/1", '{"v": [1, 2]}', day[1]), ("dir_a/2", '{"v": "\\ud800"}', day[0]),
         ("dir_a/3", '{"\\ud800": 1}', day[3]), ("dir_a/3", None, day[3]), ("other/1", '{"v": 1}', day[2])],
        "path string, line string, modified_at timestamp")
    got = rows_of(wire_format.wire_format(lines, catalog_of(spark, ("a", "dir_a", "k", 0))))
    assert [(r[1:4], r[4].day, r[5].day) for r in got] == [
        (("?", "number", 1), 4, 4), (("v", "array", 2), 2, 2), (("v", "string", 1), 1, 1), (("v[]", "number", 2), 2, 2)]


def test_stretches_are_found_in_one_sort_of_the_readings(spark):
    # Structs are aggregated by sorting; only the few stretches left of each hour may be.
    readings = spark.range(10).selectExpr("'a' source", "'u' code", "id ts_ms", "double(id) value")
    plan = stuck.longest_unchanged(readings, ["a"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") <= 2
