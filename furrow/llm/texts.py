"""Small helpers shared by the corpus operators: table readers, words, fresh folders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Rows that Python gets at once. Texts can be long, and a worker holds a whole batch.
BATCH_ROWS = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand texts to Python in batches of ``BATCH_ROWS``."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs


def encoded(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and the text as UTF-8 bytes (null: empty), with further named columns.

    Python then gets the bytes as they are stored, without decoding them.
    """
    return in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *more)


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs without space, tab or line-break characters.

    ``bytes.split`` cuts at exactly the code points 0x20 and 0x09 to 0x0D, so other
    Unicode spaces stay inside words.
    """
    return text.split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """An Arrow batch with the schema's columns, in its order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, type=f.type) for f in schema],
        schema=schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 12 << 20) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes from rows ordered by ``key``, never parting the rows of one key."""
    held = None
    for rows in batches:
        own = pa.Table.from_batches([rows])
        held = own if held is None else pa.concat_tables([held, own])
        if held.nbytes >= size:
            keys = held.column(key).to_numpy()
            last = int(np.flatnonzero(keys != keys[-1]).max(initial=-1)) + 1
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
    if held is not None and held.num_rows:
        yield held


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh shared folder and read back.

    Later steps then start from stored rows: they are not computed again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
