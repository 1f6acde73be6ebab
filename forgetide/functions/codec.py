"""Strict UTF-8 and JSON conversions that return null on malformed input instead of raising an error."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Generated randomly per process so that it does not collide with stored data.
_END_SENTINEL = uuid.uuid4().hex[:12]


def decode_utf8(col_name: str) -> Column:
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def encode_json(*fields: str) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def may_contain_any(col_name: str, *keywords: str) -> Column:
    """Cheaply prefilter unparsed JSON: false only if it cannot contain any of the ASCII ``keywords``, even escaped."""
    text = F.col(col_name).cast("string")
    return F.greatest(*[text.contains(keyword) for keyword in (*keywords, "\\u00")])


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType | ArrayType
) -> DataFrame:
    """Parse ``text`` into ``output_col``, giving null unless it is exactly one JSON value of the schema's shape.

    A field of the wrong type becomes null without affecting other fields. The schema must have a string field.

    By itself, ``from_json`` ignores trailing content, accepts an object as a single-element array, and cannot
    distinguish ``{}`` from malformed input. To enforce strict parsing, the text is wrapped in an array whose second
    element must be a sentinel. The single-row ``explode`` stops predicate pushdown from duplicating the parse.
    """
    is_array = isinstance(schema, ArrayType)
    sentinel_field = next(
        f.name
        for f in (schema.elementType if is_array else schema)
        if f.dataType == StringType()
    )
    sentinel_json = f'{{"{sentinel_field}":"{_END_SENTINEL}"}}'
    parsed_sentinel = F.get(output_col, 1)
    if is_array:
        sentinel_json = f"[{sentinel_json}]"
        parsed_sentinel = F.get(parsed_sentinel, 0)
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]")),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )
    is_valid = parsed_sentinel[sentinel_field] == _END_SENTINEL
    return df.withColumn(output_col, F.explode(F.array(parsed))).withColumn(
        output_col, F.when(is_valid, F.get(output_col, 0))
    )


def with_json_variant(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Like :func:`with_parsed_json`, but parse any JSON value into a variant column."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    is_valid = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    value = F.when(is_valid, F.try_variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(output_col, F.explode(F.array(parsed))).withColumn(
        output_col, value
    )
