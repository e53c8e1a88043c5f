"""Decode CDC messages, either from a stream or from a stored copy of the feed.

A payload is the JSON object `{"op", "before", "after", "ts_ms"}`. `op` is `c` for an insert, `u`
for an update or `d` for a hard delete, and `ts_ms` is the commit time. The row image is taken
from `before` for a delete and from `after` otherwise.

Payloads are parsed as variants because `from_json` is too permissive here: it accepts numbers in
string fields, and can't distinguish a malformed message from a single invalid field.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
)

from tidelog.functions.rows import quoted
from tidelog.spec import TableSpec

INSERT, UPDATE, DELETE = "c", "u", "d"

# Sort order of a key's events. Arrival order is unreliable: messages can be late or duplicated.
EVENT_ORDER = ("ts_ms", "feed_offset")

# Spark's parser ignores trailing content after the first JSON value. To detect it, parse the
# payload as an array's first element and require its own hash, which it can't contain, to follow.
_FRAMED_PAYLOAD_EXPR = "concat('[', payload, ',', xxhash64(payload), ']')"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ENVELOPE_KEYS = ("op", "ts_ms", "before", "after")
_IS_SINGLE_JSON_OBJECT = (
    "try_variant_get(_frame, '$[1]', 'bigint') = xxhash64(payload)"
    r" AND payload RLIKE '\\A[ \\t\\r\\n]*[{]'"
)


def decode(messages_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `status`, `op`, `ts_ms` and the row image columns, without failing on bad messages.

    `status` is the first of these that applies; unless it is `ok`, the decoded columns are null.

    - `tombstone`: the payload is null.
    - `bad_json`: it isn't exactly one JSON object, or the envelope or image duplicates a known key.
    - `bad_envelope`: `op` is unknown or `ts_ms` isn't an integer.
    - `bad_image`: the image isn't an object, lacks its primary key or has a type mismatch.
    - `ok`: missing fields are null; unknown fields are ignored, even with duplicate keys.
    """
    columns = ["op", "ts_ms", *map(quoted, spec.columns)]
    value_exprs = (f"if(status = 'ok', {name}, NULL) AS {name}" for name in columns)
    return _parse_and_validate(messages_df, spec).selectExpr(
        *messages_df.columns, "status", *value_exprs
    )


def decode_valid_changes(
    messages_df: DataFrame, spec: TableSpec, before: str | None = None
) -> DataFrame:
    """Decode messages as `decode` does, keeping only those with status `ok`.

    `before` names an integer field of the `before` image to add as `before_<name>`; it is null
    where that field is missing or not an integer.
    """
    valid_df = _parse_and_validate(messages_df, spec).where("status = 'ok'")
    columns = [*messages_df.columns, "op", "ts_ms", *map(quoted, spec.columns)]
    if before:
        before_expr = _build_integer_cast_expr(
            f"variant_get(_frame, '$[0].before.{before}')"
        )
        columns.append(f"{before_expr} AS before_{before}")
    return valid_df.selectExpr(*columns)


def payload_digest() -> Column:
    """Return the payload's SHA-256 hash, a compact key for deduplicating redelivered messages."""
    return unhex(sha2("payload", 256))


def _parse_and_validate(messages_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each message's validation `status` and any values that can be parsed from it."""
    fields_ddl = _build_variant_fields_ddl(spec)
    image_expr = f"""if(op = '{DELETE}', try_variant_get(_frame, '$[0].before', 'struct<{fields_ddl}>'),
                                     try_variant_get(_frame, '$[0].after', 'struct<{fields_ddl}>'))"""
    error_expr = f"""
        CASE WHEN payload IS NULL THEN 'tombstone'
             WHEN ({_IS_SINGLE_JSON_OBJECT}) IS NOT TRUE THEN 'bad_json'
             WHEN (op IN ('{INSERT}', '{UPDATE}', '{DELETE}')) IS NOT TRUE OR ts_ms IS NULL
                 THEN 'bad_envelope' END"""
    status_expr = (
        f"coalesce(_flaw, if({_build_validation_expr(spec)}, 'ok', 'bad_image'))"
    )
    value_exprs = (
        f"{_build_column_cast_expr(column)} AS {quoted(column.name)}"
        for column in spec.schema
    )
    # The two generators yield one row each. They act as optimizer barriers that stop Spark from
    # inlining the expensive parsing into every filter and column that depends on it.
    return (
        messages_df.selectExpr("*", f"explode_outer(array({_frame(spec)})) AS _frame")
        .selectExpr(
            "*",
            "try_variant_get(_frame, '$[0].op', 'string') AS op",
            _build_integer_cast_expr("variant_get(_frame, '$[0].ts_ms')") + " AS ts_ms",
        )
        .selectExpr("*", f"{error_expr} AS _flaw")
        .selectExpr("*", f"inline_outer(array({image_expr}))")
        .selectExpr(
            *messages_df.columns,
            "_frame",
            f"{status_expr} AS status",
            "op",
            "ts_ms",
            *value_exprs,
        )
    )


def _frame(spec: TableSpec) -> str:
    """Build SQL that parses the payload and its hash into a variant, or null for invalid JSON.

    Variants don't allow duplicate keys, so the few payloads that fail are parsed again for their
    known fields only, provided that none of those fields is duplicated.
    """

    def build_unique_keys_check(json_expr: str, names: Iterable[str]) -> str:
        known_keys = f"array({', '.join(map(repr, names))})"
        actual_keys = f"coalesce(json_object_keys({json_expr}), array())"
        matched_keys = (
            f"filter({actual_keys}, name -> array_contains({known_keys}, name))"
        )
        return f"size({matched_keys}) = size(array_distinct({matched_keys}))"

    def build_parse_expr(schema: str) -> str:
        return f"to_variant_object(from_json(payload, {schema!r}))"

    fields_ddl = _build_variant_fields_ddl(spec)
    envelope_ddl = "op variant, ts_ms variant"
    image_expr = f"""get_json_object(payload,
        if(get_json_object(payload, '$.op') = '{DELETE}', '$.before', '$.after'))"""
    image_schema = f"struct<{fields_ddl}, _corrupt_record: string>"
    corrupt_record_expr = f"from_json({image_expr}, {image_schema!r}, {_STRICT_JSON_OPTIONS})._corrupt_record"
    full_envelope_expr = build_parse_expr(
        f"{envelope_ddl}, before struct<{fields_ddl}>, after struct<{fields_ddl}>"
    )
    return f"""coalesce(
        try_parse_json({_FRAMED_PAYLOAD_EXPR}),
        CASE WHEN get(from_json({_FRAMED_PAYLOAD_EXPR}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1)
                      = string(xxhash64(payload))
                  AND {build_unique_keys_check("payload", _ENVELOPE_KEYS)} AND {build_unique_keys_check(image_expr, spec.columns)}
             THEN to_variant_object(array(if({corrupt_record_expr} IS NULL, {full_envelope_expr}, {build_parse_expr(envelope_ddl)}),
                                          CAST(xxhash64(payload) AS variant))) END)"""


def _build_variant_fields_ddl(spec: TableSpec) -> str:
    return ", ".join(f"{quoted(name)}: variant" for name in spec.columns)


def _build_validation_expr(spec: TableSpec) -> str:
    """Build a SQL check that the key is set and other fields are missing, null or well typed."""
    type_exprs_by_pattern = defaultdict(list)
    for column in spec.schema:
        type_exprs_by_pattern[_get_json_type_pattern(column)].append(
            f"schema_of_variant({quoted(column.name)})"
        )
    type_checks = (
        f"concat_ws('', {', '.join(type_exprs)}) RLIKE '^(VOID|{pattern})*$'"
        for pattern, type_exprs in type_exprs_by_pattern.items()
    )
    range_checks = (
        f"(is_variant_null({quoted(column.name)}) OR {quoted(column.name)} IS NULL"
        f" OR {_build_column_cast_expr(column)} IS NOT NULL)"
        for column in spec.schema
        if not isinstance(column.dataType, StringType | LongType | DoubleType)
    )
    key_checks = (
        f"{_build_column_cast_expr(spec.schema[name])} IS NOT NULL" for name in spec.key
    )
    return " AND ".join([*key_checks, *type_checks, *range_checks])


def _get_json_type_pattern(column: StructField) -> str:
    """Return a regex matching Spark's names for the JSON types that a column accepts."""
    if isinstance(column.dataType, FractionalType):
        return "BIGINT|DOUBLE|DECIMAL[(0-9,)]+"
    if isinstance(column.dataType, IntegralType):
        return "BIGINT"
    return "BOOLEAN" if isinstance(column.dataType, BooleanType) else "STRING"


def _build_integer_cast_expr(variant: str) -> str:
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def _build_column_cast_expr(column: StructField) -> str:
    return f"try_cast({quoted(column.name)} AS {column.dataType.simpleString()})"
