"""Writing partition folders without sorting all rows of a task first."""

import pytest
from pyspark.sql import DataFrameWriter

from furrow.operators import decode
from furrow.plans import backfill
from furrow.sinks import files
from tests.helpers import catalog_of

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _lines(spark):
    line = '{"id":"u","desc":"d","data":[{"key":"k","value":"1"}],"timestamp":"1776000000000"}'
    return spark.createDataFrame([("da/x", 1, line, None), ("da/x", 2, "", None)],
                                 "path string, line_no int, line string, modified_at timestamp")


def _split(spark, out):
    decode.write_split(_lines(spark), catalog_of(spark, ("a", "da", "k", 0)), out)


def _export(spark, out):
    files.export_feeds(spark.sql("SELECT 'a' source, 'u' code, 'd' description, 'k' key, 1D value, 5L ts_ms"), out)


def _backfill(spark, out):
    backfill.run_backfill(spark, _lines(spark), catalog_of(spark, ("a", "da", "k", 0)), out)


@pytest.mark.parametrize("write", [_split, _export, _backfill])
def test_folders_are_written_side_by_side(spark, scratch, monkeypatch, write):
    seen = []
    for name in ("parquet", "text"):
        def noted(self, *args, _write=getattr(DataFrameWriter, name), **kwargs):
            seen.append(int(spark.conf.get(SETTING)))
            return _write(self, *args, **kwargs)
        monkeypatch.setattr(DataFrameWriter, name, noted)
    before = spark.conf.get(SETTING)
    write(spark, scratch)
    assert seen and min(seen) > 1
    assert spark.conf.get(SETTING) == before
