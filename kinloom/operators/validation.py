"""Schema validation of raw JSON records, built from column expressions that work in batch and streaming queries.

Records have the columns ``source_name``, ``source_version`` and ``payload``. They are validated before
conversion to typed columns, which coerces values and hides missing and undeclared keys. Each ``check_``
function returns an array of (path, rule, message) violations.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kinloom.functions.json_values import (
    typed_literal,
    json_kind,
    json_type,
    variant_to_map,
    string_value,
)
from kinloom.functions.times import parse_timestamp
from kinloom.operators.schemas import REGISTRY, Registry, Schema

VIOLATIONS_TYPE = "array<struct<path:string,rule:string,message:string>>"

# The validation predicate for each supported string format.
FORMAT_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "uuid": lambda text: text.rlike(
        r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
    ),
    "email": lambda text: text.rlike(r"\A[^@\s]++@(?=[^@\s]++\z)[^@\s][^.]*+\.[^@\s]"),
    "date-time": lambda text: parse_timestamp(text).isNotNull(),
}


class JsonObject(NamedTuple):
    """A JSON object being validated: its path, its field values and each field's JSON type."""

    path: Column
    values: Column
    kinds: Column

    def path_of(self, key: Column | str) -> Column:
        return F.concat_ws(".", self.path, F.lit(key))


def _member_types(values: Column, schemas: Iterable[Schema]) -> Column:
    """Return each field's JSON type, distinguishing integers from numbers only if a schema declares an integer field."""
    has_integer_field = any(
        "integer" in field.types
        for schema in schemas
        for field in schema.properties.values()
    )
    return F.transform_values(
        values,
        lambda _, value: json_kind(value) if has_integer_field else json_type(value),
    )


def _allowed_types(schema: Schema) -> list[str]:
    return (
        [*schema.types, "integer"] if "number" in schema.types else list(schema.types)
    )


def _violation(path: Column, rule: str, message: Column | str) -> Column:
    return F.struct(
        path.alias("path"), F.lit(rule).alias("rule"), F.lit(message).alias("message")
    )


def _empty_violations() -> Column:
    return F.expr(f"CAST(array() AS {VIOLATIONS_TYPE})")


def _concat_violations(checks: Iterable[Column]) -> Column:
    first, *rest = list(checks) or [_empty_violations()]
    return F.concat(first, *rest) if rest else first


def _let(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that references it several times."""
    return F.transform(F.array(value), build_expr)[0]


def _violations_if(condition: Column, violations: Column) -> Column:
    return F.when(condition, violations).otherwise(_empty_violations())


def check_required(record: JsonObject, schema: Schema) -> Column:
    """Check that all required keys are present. A JSON null counts as present."""
    missing_keys = F.array_except(
        typed_literal(schema.required, "array<string>"), F.map_keys(record.values)
    )
    return F.transform(
        missing_keys,
        lambda key: _violation(
            record.path_of(key), "required", "required key is absent"
        ),
    )


def check_types(record: JsonObject, schema: Schema) -> Column:
    """Check that declared fields have an allowed JSON type, without type coercion."""
    allowed_types = typed_literal(
        {
            key: " ".join(_allowed_types(field))
            for key, field in schema.properties.items()
        },
        "map<string,string>",
    )
    mismatches = F.map_filter(
        record.kinds, lambda key, actual_type: ~allowed_types[key].contains(actual_type)
    )
    return F.transform(
        F.map_entries(mismatches),
        lambda entry: _violation(
            record.path_of(entry.key),
            "type",
            F.format_string("%s is not allowed", entry.value),
        ),
    )


def _constants(schema: Schema) -> tuple[str, ...]:
    return () if schema.const is None else (schema.const,)


def _check_allowed_values(
    value: Column, path: Column, rule: str, allowed_values: tuple[str, ...]
) -> Column:
    is_invalid = (F.schema_of_variant(value) != "STRING") | ~value.try_cast(
        "string"
    ).isin(*allowed_values)
    return _violations_if(
        is_invalid,
        F.array(_violation(path, rule, f"expected {' or '.join(allowed_values)}")),
    )


def _check_members(
    record: JsonObject, rule: str, allowed_by_key: dict[str, tuple[str, ...]]
) -> Column:
    return _concat_violations(
        _check_allowed_values(record.values[key], record.path_of(key), rule, values)
        for key, values in allowed_by_key.items()
        if values
    )


def check_const(record: JsonObject, schema: Schema) -> Column:
    return _check_members(
        record,
        "const",
        {key: _constants(field) for key, field in schema.properties.items()},
    )


def check_enum(record: JsonObject, schema: Schema) -> Column:
    return _check_members(
        record, "enum", {key: field.enum for key, field in schema.properties.items()}
    )


def check_closed(record: JsonObject, schema: Schema) -> Column:
    """Check that an object with a closed schema has no undeclared keys."""
    if not schema.closed:
        return _empty_violations()
    extra_keys = F.array_except(
        F.map_keys(record.values),
        typed_literal(list(schema.properties), "array<string>"),
    )
    return F.transform(
        extra_keys,
        lambda key: _violation(record.path_of(key), "closed", "key is not declared"),
    )


def _check_nested(value: Column, path: Column, schema: Schema) -> Column:
    """Recursively validate the contents of an object or array. Values of other types produce no violations."""
    checks = []
    if schema.properties or schema.required or schema.closed:

        def check_fields(values: Column) -> Column:
            violations = _let(
                _member_types(values, [schema]),
                lambda types: check_object(JsonObject(path, values, types), schema),
            )
            return _violations_if(values.isNotNull(), violations)

        checks.append(_let(variant_to_map(value), check_fields))
    if schema.items:

        def check_element(element: Column, index: Column) -> Column:
            element_path = F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
            has_valid_type = F.coalesce(json_kind(element), F.lit("null")).isin(
                _allowed_types(schema.items)
            )
            type_violation = F.array(
                _violation(
                    element_path, "type", f"expected {' or '.join(schema.items.types)}"
                )
            )
            allowed_by_rule = {
                "const": _constants(schema.items),
                "enum": schema.items.enum,
            }
            value_checks = (
                _check_allowed_values(element, element_path, rule, values)
                for rule, values in allowed_by_rule.items()
                if values
            )
            return _concat_violations(
                [
                    F.when(
                        has_valid_type,
                        _check_nested(element, element_path, schema.items),
                    ).otherwise(type_violation),
                    *value_checks,
                ]
            )

        checks.append(
            F.coalesce(
                F.flatten(F.transform(value.try_cast("array<variant>"), check_element)),
                _empty_violations(),
            )
        )
    return _concat_violations(checks)


def check_nested(record: JsonObject, schema: Schema) -> Column:
    """Validate nested object fields, such as an address, against their own schemas."""
    return _concat_violations(
        _check_nested(record.values[key], record.path_of(key), field)
        for key, field in schema.properties.items()
        if (field.properties or field.required or field.closed) and not field.items
    )


def check_items(record: JsonObject, schema: Schema) -> Column:
    """Validate every element of array fields, such as an order's items."""
    return _concat_violations(
        _check_nested(record.values[key], record.path_of(key), field)
        for key, field in schema.properties.items()
        if field.items
    )


def find_format_violations(record: JsonObject, schema: Schema) -> Column:
    """Return (path, format_name, bad_value) for each top-level string that violates its declared format."""
    violations = [
        F.lit(None).cast("struct<path:string,format_name:string,bad_value:string>")
    ]
    for key, field in schema.properties.items():
        if field.format in FORMAT_VALIDATORS:
            text = string_value(record.values[key])
            violation = F.struct(
                record.path_of(key).alias("path"),
                F.lit(field.format).alias("format_name"),
                text.alias("bad_value"),
            )
            violations.append(
                F.when(
                    text.isNotNull() & ~FORMAT_VALIDATORS[field.format](text), violation
                )
            )
    return F.array_compact(F.array(*violations))


def check_formats(record: JsonObject, schema: Schema) -> Column:
    return F.transform(
        find_format_violations(record, schema),
        lambda violation: _violation(
            violation["path"],
            "format",
            F.concat(F.lit("not a valid "), violation["format_name"]),
        ),
    )


def check_object(record: JsonObject, schema: Schema, formats: bool = False) -> Column:
    checks = [
        check_required,
        check_types,
        check_const,
        check_enum,
        check_closed,
        check_nested,
        check_items,
    ]
    return _concat_violations(
        check(record, schema) for check in checks + ([check_formats] if formats else [])
    )


def dispatch_by_schema(
    registry: Registry, build_expr: Callable[[Schema], Column]
) -> Column:
    """Evaluate ``build_expr`` with the schema registered for each record's source and version; null if there is none."""
    case_expr = F.when(F.lit(False), None)
    for (source, version), schema in registry.items():
        case_expr = case_expr.when(
            (F.col("source_name") == source) & (F.col("source_version") == version),
            build_expr(schema),
        )
    return case_expr


def has_schema(registry: Registry) -> Column:
    is_registered = F.lit(False)
    for source, version in registry:
        is_registered |= (F.col("source_name") == source) & (
            F.col("source_version") == version
        )
    return is_registered


def _add_column_without_inlining(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that downstream filters reuse it instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(value)))


def add_violations(
    records: DataFrame, registry: Registry = REGISTRY, formats: bool = False
) -> DataFrame:
    """Add each record's ``violations``, sorted by path and rule, in one scan with one parse per record.

    The array is empty for a valid record and null for a record with no schema. String formats are checked only
    if ``formats`` is true.
    """
    parsed = records.withColumn("_json", F.try_parse_json("payload")).withColumn(
        "_values", variant_to_map(F.col("_json"))
    )
    parsed = parsed.withColumn(
        "_kinds", _member_types(F.col("_values"), registry.values())
    )
    root = JsonObject(F.lit("$"), F.col("_values"), F.col("_kinds"))
    violations = (
        F.when(~F.coalesce(has_schema(registry), F.lit(False)), None)
        .when(
            F.isnull("_json"),
            F.array(_violation(root.path, "parse", "payload is not JSON")),
        )
        .when(
            F.isnull("_values"),
            F.array(_violation(root.path, "type", "payload is not an object")),
        )
        .otherwise(
            F.sort_array(
                dispatch_by_schema(
                    registry, lambda schema: check_object(root, schema, formats)
                )
            )
        )
    )
    return _add_column_without_inlining(parsed, "violations", violations).select(
        *records.columns, "violations"
    )


def add_validation_outcome(
    records: DataFrame, registry: Registry = REGISTRY, formats: bool = False
) -> DataFrame:
    """Add the ``outcome`` (valid, invalid or no_schema) and an invalid record's first violation."""
    first_violation = F.get("violations", 0)
    outcome = (
        F.when(F.isnull("violations"), "no_schema")
        .when(first_violation.isNull(), "valid")
        .otherwise("invalid")
    )
    details = {
        f"first_{name}": first_violation[name] for name in ("path", "rule", "message")
    }
    return (
        add_violations(records, registry, formats)
        .withColumns({**details, "outcome": outcome})
        .drop("violations")
    )


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records by ``outcome`` into valid records and all others, which keep their first violation."""
    is_valid = F.col("outcome") == "valid"
    return validated.filter(is_valid).drop(
        "first_path", "first_rule", "first_message"
    ), validated.filter(~is_valid)


def violation_report(
    records: DataFrame, registry: Registry = REGISTRY, formats: bool = False
) -> DataFrame:
    """Return one row per violation, numbered from 1 within each record."""
    validated = add_violations(records.filter(has_schema(registry)), registry, formats)
    exploded = validated.select(
        "record_id",
        "source_name",
        F.posexplode("violations").alias("index", "violation"),
    )
    return exploded.select(
        "record_id",
        "source_name",
        (F.col("index") + 1).alias("position"),
        "violation.*",
    )


def validation_summary(
    records: DataFrame, registry: Registry = REGISTRY, formats: bool = False
) -> DataFrame:
    """Count the records that pass, fail or have no schema, by source and version."""
    outcome_by_column = {
        "passed": "valid",
        "failed": "invalid",
        "no_schema": "no_schema",
    }
    return (
        add_validation_outcome(records, registry, formats)
        .groupBy("source_name", "source_version")
        .agg(
            F.count("*").alias("total"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(name)
                for name, outcome in outcome_by_column.items()
            ),
        )
    )


def format_report(records: DataFrame, registry: Registry = REGISTRY) -> DataFrame:
    """Report each malformed UUID, email and date-time, whether or not its record is otherwise valid."""
    parsed = _add_column_without_inlining(
        records.filter(has_schema(registry)),
        "values",
        variant_to_map(F.try_parse_json("payload")),
    )
    root = JsonObject(F.lit("$"), F.col("values"), F.lit(None))
    violations = dispatch_by_schema(
        registry, lambda schema: find_format_violations(root, schema)
    )
    return parsed.select("record_id", "source_name", F.inline(violations))


def schema_drift(records: DataFrame, registry: Registry = REGISTRY) -> DataFrame:
    """Report the fields and JSON types observed in each source, and whether its schema declares each field."""
    source_cols = ["source_name", "source_version"]
    entries = F.explode(variant_to_map(F.try_parse_json("payload"))).alias(
        "field_name", "value"
    )
    return (
        records.select(*source_cols, "received_at", entries)
        .groupBy(
            *source_cols, "field_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn(
            "declared",
            dispatch_by_schema(
                registry, lambda schema: F.col("field_name").isin(*schema.properties)
            ),
        )
    )


def parse_records(
    valid_records: DataFrame,
    schema: Schema,
    passthrough_cols: tuple[str, ...] = ("record_id",),
) -> DataFrame:
    """Parse valid payloads into typed rows with all declared fields. Unparseable timestamps become null."""
    # Read integers as decimals first, because the JSON reader rejects 2.0 for a long.
    record = F.from_json("payload", schema.spark_type(integer=DecimalType(38, 0)))
    columns = []
    for key, field in schema.properties.items():
        value = F.col("_record")[key]
        typed_value = (
            parse_timestamp(value)
            if field.format == "date-time"
            else value.try_cast(field.spark_type())
        )
        columns.append(typed_value.alias(key))
    return valid_records.select(*passthrough_cols, record.alias("_record")).select(
        *passthrough_cols, *columns
    )
