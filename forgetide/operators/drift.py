"""Schema drift detection: compares actual message fields with the six the decoder expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.functions.codec import decode_utf8, with_json_variant
from forgetide.schemas import EVENT_SCHEMA, LONG
from forgetide.session import materialize, session_settings

_EXPECTED_JSON_TYPES = {
    field.name: "integer" if field.dataType == LONG else "string"
    for field in EVENT_SCHEMA
}
# Maps variant types to JSON type names. Any other type is a number that is fractional or exceeds 64 bits.
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per date, top-level field and JSON type, with a ``status`` indicating schema conformance.

    Only messages that are a single JSON object are counted. For duplicate keys the last value is used, as it is in
    decoding. A declared field that is absent from an object has ``kind`` set to ``missing``.
    """
    field_name = F.col("field_name")
    json_type = F.col("kind")
    fields = F.col("fields")
    missing_fields = F.array_except(
        F.lit(list(_EXPECTED_JSON_TYPES)), F.map_keys(fields)
    )
    entries = F.concat(
        F.map_entries(
            F.transform_values(fields, lambda _, value: _infer_json_type(value))
        ),
        F.transform(
            missing_fields,
            lambda key: F.struct(key.alias("key"), F.lit("missing").alias("value")),
        ),
    )
    with session_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        counts = materialize(
            with_json_variant(messages, "parsed", decode_utf8("value"))
            .withColumn(
                "fields",
                F.explode(
                    F.array(F.try_variant_get("parsed", "$", "map<string, variant>"))
                ),
            )
            .select(
                F.to_date("appended_at").alias("appended_date"),
                F.inline(entries).alias("field_name", "kind"),
            )
            .groupBy("appended_date", field_name, json_type)
            .agg(F.count("*").alias("messages"))
        )
    expected_type = _map_lookup(_EXPECTED_JSON_TYPES, field_name)
    return counts.withColumn(
        "status",
        F.when(expected_type.isNull(), "undeclared")
        .when(json_type.isin("null", "missing"), "absent")
        .when(json_type == expected_type, "as_declared")
        .otherwise("wrong_kind"),
    )


def _infer_json_type(value: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(_map_lookup(_JSON_TYPE_NAMES, type_name), F.lit("number"))


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(text) for entry in mapping.items() for text in entry])[
        key
    ]
