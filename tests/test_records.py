"""Test raw record validation and type casting against a row-by-row reference implementation in plain Python."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import QUERIES, assert_rows_equal, digits, collect_rows, table
from tests.version_one import SCHEMAS

UNPARSEABLE = object()
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}
EVENT_SOURCES = ("web_clickstream", "mobile_events")


def find_schema_violations(value, schema, path="$"):
    if value is UNPARSEABLE:
        yield path, "parse"
        return
    json_type = JSON_TYPES.get(type(value), "null")
    if schema.const and value != schema.const:
        yield path, "const"
    if schema.enum and value not in schema.enum:
        yield path, "enum"
    if json_type not in schema.types and not (
        json_type == "number" and "integer" in schema.types and value == int(value)
    ):
        yield path, "type"
    elif json_type == "array":
        for index, element in enumerate(value):
            yield from find_schema_violations(element, schema.items, f"{path}[{index}]")
    elif json_type == "object":
        yield from (
            (f"{path}.{key}", "required") for key in schema.required if key not in value
        )
        for key, field_value in value.items():
            if key in schema.properties:
                yield from find_schema_violations(
                    field_value, schema.properties[key], f"{path}.{key}"
                )
            elif schema.closed:
                yield f"{path}.{key}", "closed"


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text or "", re.ASCII
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed
        if abs(parsed.utcoffset()) <= timedelta(hours=18) and text[11:13] != "24"
        else None
    )


def matches_format(format_name, text):
    if format_name == "uuid":
        return [len(group) for group in text.split("-")] == [8, 4, 4, 4, 12] and set(
            text.lower()
        ) <= set("0123456789abcdef-")
    if format_name == "email":
        local_part, _, domain = text.partition("@")
        return (
            local_part
            and text.count("@") == 1
            and "." in domain[1:-1]
            and not set(text) & set(" \t\n\r\f\v")
        )
    return parse_timestamp(text)


@pytest.fixture(scope="module")
def records(data_dir):
    inbound_records = table(data_dir, "inbound_records")
    for record in inbound_records:
        try:
            record["value"] = json.loads(record["payload"])
        except ValueError:
            record["value"] = UNPARSEABLE
        record["source"] = record["source_name"], record["source_version"]
        record["schema"] = SCHEMAS.get(record["source"])
        record["faults"] = (
            sorted(find_schema_violations(record["value"], record["schema"]))
            if record["schema"]
            else None
        )
    return inbound_records


def make_keyed_row(record, **columns):
    return {
        "record_id": record["record_id"],
        "source_name": record["source_name"],
        **columns,
    }


def filter_valid_records(records, *sources):
    return [
        record
        for record in records
        if record["faults"] == [] and record["source_name"] in sources
    ]


def test_violation_report(spark, data_dir, records):
    actual = collect_rows(QUERIES["violation_report"](spark, data_dir))
    assert all([row.pop("message") for row in actual])
    expected = [
        make_keyed_row(record, position=position, path=path, rule=rule)
        for record in records
        for position, (path, rule) in enumerate(record["faults"] or [], 1)
    ]
    assert_rows_equal(actual, expected)


def test_validation_summary(spark, data_dir, records, caplog):
    totals = defaultdict(lambda: Counter(total=0, passed=0, failed=0, no_schema=0))
    for record in records:
        outcome = (
            "no_schema"
            if record["faults"] is None
            else "failed" if record["faults"] else "passed"
        )
        totals[record["source"]].update(["total", outcome])
    expected = [
        {"source_name": name, "source_version": version, **counts}
        for (name, version), counts in totals.items()
    ]
    assert_rows_equal(QUERIES["validation_summary"](spark, data_dir), expected)
    assert "No schema for support_tickets v1" in caplog.text


def test_split_valid_records(spark, data_dir, records):
    expected = []
    for record in records:
        if record["schema"]:
            path, rule = (record["faults"] or [(None, None)])[0]
            expected.append(
                make_keyed_row(record, valid=not path, first_path=path, first_rule=rule)
            )
    assert_rows_equal(QUERIES["split_valid_records"](spark, data_dir), expected)


def test_check_formats(spark, data_dir, records):
    expected = [
        make_keyed_row(
            record, path=f"$.{key}", format_name=field_schema.format, bad_value=text
        )
        for record in records
        if record["schema"] and isinstance(record["value"], dict)
        for key, field_schema in record["schema"].properties.items()
        if field_schema.format
        and isinstance(text := record["value"].get(key), str)
        and not matches_format(field_schema.format, text)
    ]
    assert_rows_equal(QUERIES["check_formats"](spark, data_dir), expected)


def test_schema_drift_report(spark, data_dir, records):
    timestamps_by_field = defaultdict(list)
    for record in records:
        for key, value in (
            record["value"].items() if isinstance(record["value"], dict) else ()
        ):
            timestamps_by_field[
                record["source"], key, JSON_TYPES.get(type(value), "null")
            ].append(record["received_at"])
    result_df = QUERIES["schema_drift_report"](spark, data_dir)
    expected = [
        (
            *source,
            key,
            json_type,
            len(timestamps),
            min(timestamps),
            max(timestamps),
            SCHEMAS.get(source) and key in SCHEMAS[source].properties,
        )
        for (source, key, json_type), timestamps in timestamps_by_field.items()
    ]
    assert_rows_equal(
        result_df, [dict(zip(result_df.columns, row)) for row in expected]
    )


def cast_to_schema(value, schema):
    if value is None:
        return None
    if schema.properties:
        return {
            key: cast_to_schema(value.get(key), field_schema)
            for key, field_schema in schema.properties.items()
        }
    if schema.items:
        return [cast_to_schema(element, schema.items) for element in value]
    if schema.format == "date-time":
        return parse_timestamp(value)
    return json.dumps(value) if isinstance(value, dict) else value


@pytest.mark.parametrize(
    ("name", "sources"),
    [
        ("parse_crm_records", ["crm_profile"]),
        ("parse_order_records", ["orders"]),
        ("parse_event_records", [*EVENT_SOURCES, "marketing"]),
    ],
)
def test_parses_records_into_typed_tables(spark, data_dir, records, name, sources):
    result_df = QUERIES[name](spark, data_dir)
    expected = []
    for record in filter_valid_records(records, *sources):
        product_id = record["value"].get("properties", {}).get("product_id")
        row = make_keyed_row(
            record,
            **cast_to_schema(record["value"], record["schema"]),
            product_id=product_id if type(product_id) is str else None,
        )
        expected.append({column: row.get(column) for column in result_df.columns})
    assert_rows_equal(result_df, expected)


def test_standardize_contacts(spark, data_dir, records):
    result_df = QUERIES["standardize_contacts"](spark, data_dir)
    expected = []
    for record in records:
        if record["source_name"] == "crm_profile" and isinstance(
            profile := record["value"], dict
        ):
            address = (
                profile["address"] if isinstance(profile.get("address"), dict) else {}
            )
            row = {}
            for column in result_df.columns:
                field_value = (
                    address
                    if column in ("line1", "city", "postal_code", "country")
                    else profile
                ).get(column)
                text = (
                    field_value
                    if isinstance(field_value, str)
                    else json.dumps(field_value, separators=(",", ":"))
                )
                normalize = {"email": str.lower, "phone": digits}.get(column, str)
                row[column] = (
                    None if field_value is None else normalize(text.strip(" "))
                )
            expected.append(row)
    assert_rows_equal(result_df, expected)


def test_deliver_events(spark, data_dir, records):
    def get_partition_key(record):
        event = record["value"]
        return (
            event.get("user_id")
            or event["event_id"]
            or hashlib.sha256(record["payload"].encode()).hexdigest()
        )

    expected = [
        make_keyed_row(r, partition_key=get_partition_key(r), payload=r["payload"])
        for r in filter_valid_records(records, *EVENT_SOURCES)
    ]
    assert_rows_equal(QUERIES["deliver_events"](spark, data_dir), expected)


def test_stream_delivery_metrics(spark, data_dir, records):
    totals = defaultdict(Counter)
    for record in records:
        if record["schema"] and record["source_name"] in EVENT_SOURCES:
            delivered = int(not record["faults"])
            counts = {
                "delivered": delivered,
                "rejected": 1 - delivered,
                "delivered_bytes": delivered * len(record["payload"].encode()),
            }
            totals[record["source_name"], record["received_at"].date()].update(counts)
    expected = [
        {"source_name": name, "received_date": day, **counts}
        for (name, day), counts in totals.items()
    ]
    assert_rows_equal(QUERIES["stream_delivery_metrics"](spark, data_dir), expected)
