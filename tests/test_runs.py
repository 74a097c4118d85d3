"""Working runs, silent sensors and unusual records on rows the tests build."""

import random

import numpy as np
import pytest

from furrow.functions.time import HOUR_MS
from furrow.operators import outliers, runs
from tests.helpers import rows_of

BASE = 1_776_002_400_000
FEEDS = ["a", "b", "c"]


def _ms(t):
    return int(t.timestamp() * 1000 + 0.5)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "source string, code string, value double, ts_ms bigint, arrival_ms bigint")


def _runs_by_hand(rows, gap):
    found = []
    for code in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == code and r[0] in FEEDS), key=lambda r: r[3])
        current = []
        for r in mine:
            if current and r[3] - current[-1][3] > gap:
                found.append((code, current))
                current = []
            current.append(r)
        if current:
            found.append((code, current))
    result = []
    for code, run in found:
        windows = {}
        for r in run:
            windows.setdefault(r[3] // 2000, set()).add(r[0])
        values = [[r[2] for r in run if r[0] == f and r[2] is not None] for f in FEEDS]
        result.append((code, run[0][3], run[-1][3], len(run), sum(len(w) == 3 for w in windows.values()),
                       tuple(f for f in FEEDS if f not in {r[0] for r in run}),
                       *[round(sum(v) / len(v), 9) if v else None for v in values]))
    return sorted(result, key=repr)


@pytest.mark.parametrize("gap", [300, 2000, 5000])
def test_runs_equal_a_walk_over_sorted_readings(spark, gap):
    rnd = random.Random(gap)
    rows, now = [], BASE - 3 * HOUR_MS
    for _ in range(900):
        now += rnd.choice([0, 1, 100, 299, 300, 301, 1999, 2000, 2001, 5000, 5001] + [50] * 20 + [HOUR_MS // 4] * (rnd.random() < 0.1))
        rows.append((rnd.choice([*FEEDS, "other"]), rnd.choice("uuuuv"), rnd.choice([None, 1.0, 2.5]), now, now))
    # A run that goes on over the hour.
    rows += [("a", "w", 1.0, BASE + t, 0) for t in range(-6000, 6001, 300)]
    got = [(r.code, _ms(r.started_at), _ms(r.ended_at), *r[3:5], tuple(r.missing_feeds),
            *[None if v is None else round(v, 9) for v in r[6:]])
           for r in runs.unit_runs(_readings(spark, rows), FEEDS, gap).collect()]
    assert sorted(got, key=repr) == _runs_by_hand(rows, gap)


def test_a_silent_sensor_is_told_from_a_stopped_unit(spark):
    def landed(feed, minute, late=0):
        at = BASE + minute * 60_000
        return (feed, "u", 1.0, at - late, at)
    rows = [landed(f, m) for m in (0, 1, 2, 6, 7) for f in ("a", "b")]  # c never reports
    rows += [landed("a", 3), landed("b", 3, late=600_000)]  # a lone sensor: the unit stopped
    rows += [landed("a", 59), landed("b", 59), landed("a", 60), landed("b", 60)]  # over the hour
    got = [(r.source, (_ms(r.silent_from) - BASE) // 60_000, (_ms(r.silent_until) - BASE) // 60_000, r.minutes)
           for r in runs.sensor_silences(_readings(spark, rows * 2), FEEDS).collect()]
    assert sorted(got) == [("c", 0, 3, 3), ("c", 6, 8, 2), ("c", 59, 61, 2)]


def _records(spark, values):
    return spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)],
                                 "id int, a double, b double, c double")


def test_distances_equal_numpy_and_follow_their_laws(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)) + [5, 0, -3]
    odd = [[np.nan, 1, 1], [np.inf, 0, 0]]
    got = {r.id: r.distance for r in outliers.with_distance(_records(spark, [*x, *odd]), FEEDS).collect()}
    centred = x - x.mean(0)
    want = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x.T)), centred)
    assert got[60] is None and got[61] is None
    assert np.allclose([got[i] for i in range(60)], want) and np.isclose(want.sum(), 3 * 59)
    scaled = outliers.with_distance(_records(spark, x * [1000, 1, 0.01] + [0, 7, 0]), ["c", "a", "b"])
    assert np.allclose([r.distance for r in scaled.orderBy("id").collect()], want)


@pytest.mark.parametrize("values", [[], [[1, 2, 3]] * 3, [[i, 2, i * i] for i in range(9)],
                                    [[i, 3 * i + 1, i * i] for i in range(9)]])
def test_no_distance_without_an_inverse(spark, values):
    assert {r[-1] for r in rows_of(outliers.with_distance(_records(spark, values), FEEDS))} <= {None}
