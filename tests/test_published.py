"""Tables updated in place: repeated updates, refreshed summaries, live state, feed progress."""

import datetime

import pytest
from pyspark.sql import functions as F

from furrow.operators import decode
from furrow.plans import backfill, inputs, refresh
from furrow.streaming import  state
from tests.helpers import rows_of

SCHEMA = "k string, v bigint, p string"
BASE = 1_776_000_000_000


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refreshed_summary_equals_a_backfill_of_all_lines(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    catalog, lines = inputs.catalog(spark, data_dir), inputs.feed_lines(spark, data_dir)
    cut = F.lit(refresh.CUT)
    refresh.publish(spark, lines.where(F.col("modified_at") < cut), catalog, scratch, 0)
    late = lines.where(F.col("modified_at") >= cut)
    table = refresh.summary_table(scratch, catalog.unit_feeds)
    changes = rows_of(refresh.publish(spark, late, catalog, scratch, 1))
    published = rows_of(table.read(spark))
    want = backfill.run_backfill(spark, lines, catalog, f"{scratch}/backfill").select(*table.columns)
    assert published == rows_of(want) and published
    assert {c[-1] for c in changes} == {"added", "revised"}
    assert rows_of(refresh.publish(spark, late, catalog, scratch, 1)) == changes
    assert rows_of(table.read(spark)) == published


def _lines(spark, rows):
    """Landed lines of readings (directory, unit, value, time), made up for the test."""
    text = '{"id":"%s","desc":"d","data":[{"key":"k","value":"%s"}],"timestamp":"%d"}'
    when = datetime.datetime(2026, 4, 20)
    return spark.createDataFrame(
        [(f"{d}/{i}.json", 1, text % (u, v, BASE + t), when) for i, (d, u, v, t) in enumerate(rows)],
        "path string, line_no int, line string, modified_at timestamp")
