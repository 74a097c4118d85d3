"""Which JSON fields and types the landed lines really carry."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.decode import tag_feed
from furrow.sources.catalog import FeedCatalog

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

_FOUND = pa.schema([("source", pa.string()), ("field", pa.string()), ("type", pa.string()), ("lines", pa.int64()),
                    ("first_us", pa.int64()), ("last_us", pa.int64())])


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def fields_of(line: str) -> set[tuple[str, str]]:
    """(path, type) of every value inside a line's object; none if the line isn't one JSON object."""
    try:
        # Only types matter; as floats, numbers of any length can be read.
        record = json.loads(line, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(record, dict):
        return set()
    found, open_values = set(), [(name, value) for name, value in record.items()]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        found = {}
        for source, line, at in zip(*(c.to_pylist() for c in rows.columns)):
            for field in fields_of(line):
                lines, first, last = found.get((source, *field), (0, at, at))
                found[source, *field] = lines + 1, min(first, at), max(last, at)
        # Half of a surrogate pair is no text; it is written as a question mark.
        out = [(s, f.encode("utf-8", "replace").decode(), t, *counts) for (s, f, t), counts in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], c.type) for i, c in enumerate(_FOUND)], schema=_FOUND)


def wire_format(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Per feed, every field and type found in its lines, in how many, and first and last when.

    A field is its path: names joined by dots, ``[]`` for the elements of an array. Lines
    that aren't one JSON object are left out, also those nested too deeply for the parser
    (thousands of levels). Each batch of lines is reduced to its fields before the shuffle.
    """
    tagged = tag_feed(lines, catalog).where("line IS NOT NULL").select("source", "line", F.unix_micros("modified_at"))
    found = tagged.mapInArrow(_profile, "source string, field string, type string, lines long, first_us long, last_us long")
    return found.groupBy("source", "field", "type").agg(
        F.sum("lines").alias("lines"), F.timestamp_micros(F.min("first_us")).alias("first_seen"),
        F.timestamp_micros(F.max("last_us")).alias("last_seen"))
