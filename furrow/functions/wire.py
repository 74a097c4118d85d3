"""The JSON wire format of the feeds.

A record is one line::

    {"id": "unit_0", "desc": "...", "data": [{"key": "air_pressure", "value": "42"}],
     "timestamp": "1704067200000"}

Producers write every scalar as a JSON string, but numbers are accepted too.
Lines are parsed once into a VARIANT (``try_parse_json``), so JSON types can be
checked exactly while all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line is rejected, in the order they are checked.
NOT_JSON = "not_json"
NO_ID = "no_id"
BAD_TIMESTAMP = "bad_timestamp"
NO_DATA = "no_data"
BAD_VALUE = "bad_value"
REASONS = (NOT_JSON, NO_ID, BAD_TIMESTAMP, NO_DATA, BAD_VALUE)

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a timestamp must fall in.
MIN_TS_MS = -62_135_596_800_000
MAX_TS_MS = 253_402_300_799_999

# Variant type names of JSON numbers (DECIMAL carries its precision).
_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_INTEGRAL_AND_FLOAT = [*_INTEGRAL, "DOUBLE", "FLOAT"]
# White space that JSON allows before a value.
_JSON_SPACE = " \t\n\r"
# White space trimmed from numeric text: space, tab, newline, vertical tab,
# form feed, carriage return.
_WHITE_SPACE = " \t\n\u000b\f\r"
# A record as producers usually write it: these fields in this order, all text, no escapes.
_PLAIN_RECORD = (r'^\{"id":T,"desc":T,"data":\[\{"key":T,"value":T\}\],"timestamp":T\}\z'
                 .replace("T", r'"[^"\\\x00-\x1f]*+"'))
# Where its texts stand when it is cut at the quotes.
_PLAIN_TEXTS = {"id": 3, "desc": 7, "ts": 21, "key": 13, "value": 17}


def _is_scalar_kind(kind: Column) -> Column:
    """True for a JSON string or number."""
    return kind.isin("STRING", *_INTEGRAL_AND_FLOAT) | kind.startswith("DECIMAL")


def _trim_ws(c: Column) -> Column:
    return F.trim(c, F.lit(_WHITE_SPACE))


def _at(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(_at(v, path))


def plain_parts(line: Column | str) -> Column:
    """A usual record cut at its quotes, which costs far less than parsing; null for other lines."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.rlike(_PLAIN_RECORD), F.split(c, '"'))


def plain_fields(parts: Column) -> Column:
    """What ``raw_fields`` gives for a usual record, from its ``plain_parts``."""
    def kind_and_text(name: str) -> list[Column]:
        return [F.lit("STRING").alias(f"{name}_kind"), parts[_PLAIN_TEXTS[name]].alias(f"{name}_text")]

    return F.struct(F.lit(True).alias("parsed"), *kind_and_text("id"), *kind_and_text("desc"), *kind_and_text("ts"),
                    F.lit(True).alias("has_first"), *kind_and_text("key"), *kind_and_text("value"))


def parse(line: Column | str) -> Column:
    """Parse a line into a VARIANT: an array of the line's value and the line's hash.

    The parser ignores what follows a complete value; inside an array, text after the
    line's object breaks the array or displaces the hash. Null when that is not JSON.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c).cast("string"), F.lit("]")))


def raw_fields(v: Column, line: Column | str) -> Column:
    """The JSON type and text of each field the decoder looks at, as one struct.

    ``v`` is the parsed ``line``, which must be one JSON object and nothing else. Each
    field is looked up once; ``decoded_fields`` turns these into typed values and a reason.
    """
    one_object = (F.startswith(F.ltrim(line, F.lit(_JSON_SPACE)), F.lit("{"))
                  & F.try_variant_get(v, "$[1]", "bigint").eqNullSafe(F.xxhash64(line)) & _at(v, "$[2]").isNull())

    def kind_and_text(path: str, name: str) -> list[Column]:
        return [_type_of(v, path).alias(f"{name}_kind"),
                F.variant_get(v, path, "string").alias(f"{name}_text")]

    return F.struct(
        F.coalesce(one_object, F.lit(False)).alias("parsed"),
        *kind_and_text("$[0].id", "id"),
        *kind_and_text("$[0].desc", "desc"),
        *kind_and_text("$[0].timestamp", "ts"),
        _at(v, "$[0].data[0]").isNotNull().alias("has_first"),
        *kind_and_text("$[0].data[0].key", "key"),
        *kind_and_text("$[0].data[0].value", "value"),
    )


def _scalar(raw: Column, name: str) -> Column:
    return F.when(_is_scalar_kind(raw[f"{name}_kind"]), raw[f"{name}_text"])


def typed_fields(raw: Column) -> Column:
    """Typed values of a line from its ``raw_fields``, as one struct.

    Text fields are kept exactly; the timestamp and value are parsed from
    their trimmed text. A field that is not a JSON string or number is null.
    """
    # A number such as 5.0 loses its fraction when parsed, so its type tells whether it is whole.
    ts_text = _trim_ws(F.when(raw["ts_kind"].isin("STRING", *_INTEGRAL), raw["ts_text"]))
    return F.struct(
        raw["parsed"].alias("parsed"),
        raw["has_first"].alias("has_first"),
        _scalar(raw, "id").alias("code"),
        _scalar(raw, "desc").alias("description"),
        _scalar(raw, "key").alias("key"),
        _trim_ws(_scalar(raw, "value")).try_cast("double").alias("value"),
        F.when(ts_text.rlike(r"^[+-]?[0-9]+$"), ts_text.try_cast("bigint")).alias("ts_ms"),
    )


def decoded_fields(typed: Column) -> dict[str, Column]:
    """Decoded columns of a line from its ``typed_fields``, and why it is invalid.

    Rules: the line is one JSON object; ``id`` and ``timestamp`` are strings or
    numbers; the timestamp's trimmed text is a whole number of epoch
    milliseconds within years 1 to 9999; ``data`` is a non-empty array whose
    first element has a key and a value, the value's trimmed text parsing as a
    double (NaN and Infinity included). Only the first measurement is kept;
    ``reason`` is null for a valid line, else the first failing check.
    """
    ts_ms = typed["ts_ms"]
    reason = (F.when(~typed["parsed"], F.lit(NOT_JSON))
              .when(typed["code"].isNull(), F.lit(NO_ID))
              .when(ts_ms.isNull() | (ts_ms < MIN_TS_MS) | (ts_ms > MAX_TS_MS),
                    F.lit(BAD_TIMESTAMP))
              .when(~typed["has_first"], F.lit(NO_DATA))
              .when(typed["key"].isNull() | typed["value"].isNull(), F.lit(BAD_VALUE)))
    return {
        "code": typed["code"],
        "description": typed["description"],
        "key": typed["key"],
        "value": typed["value"],
        "ts_ms": ts_ms,
        "reason": reason,
    }


def measurements(v: Column) -> Column:
    """All measurements of ``data`` as an array of VARIANT (null if not an array)."""
    return F.try_variant_get(v, "$[0].data", "array<variant>")


def measurement_keys(v: Column) -> Column:
    """Keys of every measurement, null where an element has no key."""
    return F.transform(measurements(v),
                       lambda e: F.when(
                           _is_scalar_kind(_type_of(e, "$.key")),
                           F.variant_get(e, "$.key", "string")))


def number_text(value: Column) -> Column:
    """Wire text of a double that reads back as the same double.

    Whole numbers print all their digits and no fraction (``42``); other values use the
    shortest round-trip form Spark prints (``87.5``, ``1.0E-4``, ``NaN``, ``-0.0``).
    """
    plain = value.cast("string")
    short = F.regexp_extract(plain, r"^(-?[0-9]+)\.0$", 1)
    # From 10^7 on Spark prints an exponent; whole numbers are written out instead.
    long = (F.abs(value) >= 1e7) & (F.abs(value) < float("inf")) & (value == F.rint(value))
    return (F.when(long, F.format_string("%.0f", value))
            .when((short != "") & (plain != "-0.0"), short).otherwise(plain))


def encode(code: Column, description: Column, key: Column, value: Column,
           ts_ms: Column) -> Column:
    """One wire line; every scalar a JSON string, a null field a JSON null."""
    record = F.struct(
        code.alias("id"),
        description.alias("desc"),
        F.array(F.struct(key.alias("key"), number_text(value).alias("value"))).alias("data"),
        ts_ms.cast("string").alias("timestamp"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
