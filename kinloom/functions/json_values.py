"""Expressions that inspect individual JSON records in the JVM using the variant type."""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Maps the three-letter prefix of a Spark variant type name to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}

# In compact JSON, captures either a key or a string value's opening quote, trimmed content and closing quote.
_KEY_OR_STRING = r"""("(?:[^"\\]++|\\.)*+":)|(") *+((?: *+(?:[^"\\ ]++|\\.))*+) *+(")"""


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of the given type from a list or dictionary, in a single call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: "string", "number", "boolean", "object", "array" or "null"."""
    return typed_literal(_JSON_TYPES, "map<string,string>")[
        F.substring(F.schema_of_variant(value), 1, 3)
    ]


def json_kind(value: Column) -> Column:
    """Return the JSON type name, classifying whole numbers such as 1.0 as "integer"."""
    type_name = json_type(value)
    return F.when(
        (type_name == "number") & (value.try_cast("double") % 1 == 0), "integer"
    ).otherwise(type_name)


def variant_to_map(value: Column) -> Column:
    """Cast a variant object to a map, keeping JSON nulls distinct from missing keys. Return null for non-objects."""
    return value.try_cast("map<string,variant>")


def json_to_string_map(record: Column | str) -> Column:
    """Parse a JSON object into a string map, decoding strings and keeping other values as JSON text."""
    return F.from_json(record, "map<string,string>")


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def get_string_field(record: Column | str, key: str) -> Column:
    """Extract a top-level string field. Return null if it has another type or the JSON is malformed."""
    return string_value(
        F.try_variant_get(F.try_parse_json(record), f"$.{key}", "variant")
    )


def trim_nested_strings(value: Column) -> Column:
    """Trim a variant's string values at any depth, leaving keys unchanged."""
    return F.parse_json(F.regexp_replace(F.to_json(value), _KEY_OR_STRING, "$1$2$3$4"))


def replace_variants_with_strings(data_type: DataType) -> DataType:
    """Recursively replace ``VariantType`` with ``StringType`` in a data type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, replace_variants_with_strings(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(replace_variants_with_strings(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            data_type.keyType, replace_variants_with_strings(data_type.valueType)
        )
    return StringType() if isinstance(data_type, VariantType) else data_type


def can_cast_losslessly(value: Column, data_type: DataType) -> Column:
    """Check whether a variant casts to ``data_type`` without data loss. Strings accept any value, as JSON if needed."""
    if isinstance(data_type, StructType):
        no_extra_fields = F.forall(
            F.map_keys(variant_to_map(value)), lambda key: key.isin(data_type.names)
        )
        is_lossless = reduce(
            and_,
            (
                can_cast_losslessly(variant_to_map(value)[field.name], field.dataType)
                for field in data_type
            ),
            no_extra_fields,
        )
    elif isinstance(data_type, ArrayType):
        is_lossless = F.forall(
            value.try_cast("array<variant>"),
            lambda element: can_cast_losslessly(element, data_type.elementType),
        )
    elif isinstance(data_type, IntegralType):
        is_lossless = (json_kind(value) == "integer") & value.try_cast(
            data_type
        ).isNotNull()
    elif isinstance(data_type, (NumericType, BooleanType)):
        is_lossless = json_type(value) == (
            "number" if isinstance(data_type, NumericType) else "boolean"
        )
    else:
        return F.lit(True)
    return value.isNull() | F.is_variant_null(value) | is_lossless.eqNullSafe(True)


def cast_fields_leniently(
    variant_map: Column, string_map: Column, schema: StructType
) -> list[Column]:
    """Cast an object's fields to ``schema`` independently, so one invalid value does not affect the others.

    The input maps come from ``variant_to_map`` and ``json_to_string_map``.
    """
    columns = []
    for field in schema:
        value = variant_map[field.name]
        text = string_map[field.name]
        if isinstance(field.dataType, StringType):
            column = text
        elif isinstance(field.dataType, StructType):
            nested_columns = cast_fields_leniently(
                variant_to_map(value), json_to_string_map(text), field.dataType
            )
            column = F.when(json_type(value) == "object", F.struct(*nested_columns))
        else:
            column = value.try_cast(field.dataType)
        columns.append(column.alias(field.name))
    return columns
