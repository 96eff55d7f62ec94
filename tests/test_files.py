"""Test whole-file queries against plain Python reference implementations."""

import json
from collections import defaultdict
from datetime import date

import pytest

from kinloom.plans import landed
from tests.support import (
    QUERIES,
    assert_rows_equal,
    collect_rows,
    table,
    to_title_case,
    write_files,
)
from tests.test_records import find_schema_violations, parse_timestamp
from tests.version_one import SCHEMAS

UNREADABLE = object()


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return UNREADABLE


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def extract_string_fields(record, *keys):
    return {
        key: record[key] if isinstance(record.get(key), str) else None for key in keys
    }


def files_under(data_dir, prefix):
    files = [
        file
        for file in table(data_dir, "inbound_files")
        if file["object_key"].startswith(prefix)
    ]
    return [{**file, "value": try_parse_json(file["body"])} for file in files]


def array_records(files):
    return [
        item
        for file in files
        if isinstance(file["value"], list)
        for item in file["value"]
        if isinstance(item, dict)
    ]


def group_by_folder(data_dir):
    files_by_folder = defaultdict(list)
    for file in files_under(data_dir, "batch/"):
        if file["object_key"].count("/") > 1:
            files_by_folder[file["object_key"].split("/")[1]].append(file)
    return files_by_folder


def first_key(records, *aliases):
    return next(
        (key for key in aliases if any(key in record for record in records)), None
    )


def standardized_crm(data_dir):
    records = array_records(files_under(data_dir, "batch/crm/"))
    column_aliases = [
        ("email", "Email"),
        ("first_name", "FirstName"),
        ("last_name", "LastName"),
    ]
    keys = [first_key(records, *aliases) for aliases in column_aliases]
    for record in records:
        email, first_name, last_name = (as_text(record.get(key)) for key in keys)
        yield {
            "user_id": as_text(record.get("user_id")),
            "email": as_text(record.get("email")),
            "email_normalized": email and email.strip(" ").lower(),
            "first_name_std": to_title_case(first_name),
            "last_name_std": to_title_case(last_name),
            "source_system": "crm",
            "ingest_date": date(2025, 7, 1),
        }


@pytest.mark.parametrize("name", ["gate_uploads", "watch_uploads"])
def test_uploads_are_validated_and_routed(spark, data_dir, name):
    actual = collect_rows(QUERIES[name](spark, data_dir))
    expected = []
    for row in actual:
        assert name == "watch_uploads" or bool(row.pop("reason")) != row["accepted"]
    for file in files_under(data_dir, "batch/"):
        key = file["object_key"]
        accepted = isinstance(file["value"], list)
        target_key = key.replace("batch/", "raw/" if accepted else "error/", 1)
        expected.append(
            {"object_key": key, "accepted": accepted, "target_key": target_key}
        )
    assert_rows_equal(actual, expected)


def test_land_marketing_feed(spark, data_dir):
    expected = [
        {
            "object_key": file["object_key"],
            "landed": (is_valid_json := file["value"] is not UNREADABLE),
            "target_key": (
                f"marketing/raw/events_{file['arrived_at']:%Y%m%dT%H%M%S}.json"
                if is_valid_json
                else None
            ),
            "record_count": (
                len(file["value"]) if isinstance(file["value"], (list, dict)) else None
            ),
        }
        for file in files_under(data_dir, "feed/marketing/")
    ]
    assert_rows_equal(QUERIES["land_marketing_feed"](spark, data_dir), expected)


def test_scan_json_documents(spark, data_dir):
    expected = []
    for file in files_under(data_dir, "batch/"):
        lines = [
            try_parse_json(line) for line in file["body"].split("\n") if line.strip()
        ]
        layout = "lines"
        elements = lines if all(isinstance(line, dict) for line in lines) else []
        if isinstance(file["value"], (list, dict)):
            layout, elements = (
                ("array", file["value"])
                if isinstance(file["value"], list)
                else ("object", [file["value"]])
            )
        for position, element in enumerate(elements):
            if isinstance(element, dict):
                metadata = {
                    "object_key": file["object_key"],
                    "position": position,
                    "layout": layout,
                }
                expected.append(
                    metadata | extract_string_fields(element, "schema_name", "user_id")
                )
    assert_rows_equal(QUERIES["scan_json_documents"](spark, data_dir), expected)


def test_guard_corrupt_folders(spark, data_dir):
    expected = []
    for folder, files in group_by_folder(data_dir).items():
        corrupt_keys = sorted(
            file["object_key"]
            for file in files
            if not isinstance(file["value"], (list, dict))
        )
        summary = {
            "file_count": len(files),
            "corrupt_files": len(corrupt_keys),
            "blocked": len(files) == len(corrupt_keys),
        }
        expected.append({"folder": folder, **summary, "sample_keys": corrupt_keys[:5]})
    assert_rows_equal(QUERIES["guard_corrupt_folders"](spark, data_dir), expected)


def test_resolve_column_aliases(spark, data_dir, caplog):
    expected = []
    for folder, files in group_by_folder(data_dir).items():
        records = array_records(files)
        column_mapping = {
            "user_id": "user_id",
            "email_normalized": first_key(
                records, "email_normalized", "email", "Email"
            ),
            "first_name": first_key(records, "first_name", "FirstName"),
            "last_name": first_key(records, "last_name", "LastName"),
        }
        for record in records:
            row = {
                name: as_text(record.get(key)) for name, key in column_mapping.items()
            }
            email = row["email_normalized"] or ""
            email = (
                email
                if column_mapping["email_normalized"] == "email_normalized"
                else email.strip(" ").lower()
            )
            expected.append(
                {**row, "folder": folder, "email_normalized": email or None}
            )
    assert_rows_equal(QUERIES["resolve_column_aliases"](spark, data_dir), expected)
    assert "lacks" in caplog.text


def split_concatenated_json(body):
    start = 0
    for end in (index + 1 for index, character in enumerate(body) if character == "}"):
        if isinstance(event := try_parse_json(body[start:end]), dict):
            yield event, body[start:end].lstrip()
            start = end


def test_recover_delivered_events(spark, data_dir):
    expected = [
        {"object_key": file["object_key"], "position": position, "payload": text}
        | extract_string_fields(event, "schema_name", "event_id", "user_id")
        for file in files_under(data_dir, "streaming/raw/")
        for position, (event, text) in enumerate(split_concatenated_json(file["body"]))
    ]
    assert_rows_equal(QUERIES["recover_delivered_events"](spark, data_dir), expected)


def test_repair_rejected_uploads(spark, data_dir):
    expected = []
    for file in files_under(data_dir, "batch/"):
        body = file["body"].removeprefix("\ufeff")
        lines = [try_parse_json(line) for line in body.split("\n") if line.strip()]
        parsed_body = (
            [try_parse_json(body)]
            if isinstance(try_parse_json(body), dict)
            else try_parse_json(body)
        )
        is_json_lines = lines and all(isinstance(line, dict) for line in lines)
        records = (
            parsed_body
            if isinstance(parsed_body, list)
            else lines if is_json_lines else None
        )
        expected.append(
            {
                "object_key": file["object_key"],
                "verdict_count": (
                    1 if records is None or isinstance(file["value"], list) else 2
                ),
                "accepted": records is not None,
                "target_key": file["object_key"].replace(
                    "batch/", "error/" if records is None else "raw/", 1
                ),
                "record_count": None if records is None else len(records),
            }
        )
    assert_rows_equal(QUERIES["repair_rejected_uploads"](spark, data_dir), expected)


def test_load_landed_files(spark, data_dir):
    rows_by_key = defaultdict(list)
    for file in sorted(
        files_under(data_dir, ""),
        key=lambda file: (file["arrived_at"], file["object_key"]),
    ):
        key, records = file["object_key"], []
        if key.startswith(("batch/orders/", "batch/marketing/", "feed/marketing/")):
            records = [(key.split("/")[1], record) for record in array_records([file])]
        elif key.startswith("streaming/raw/"):
            for event, _ in split_concatenated_json(file["body"]):
                is_mobile = event.get("schema_name") == "mobile_event"
                records.append(
                    ("mobile_events" if is_mobile else "web_clickstream", event)
                )
        for source, record in records:
            if not any(find_schema_violations(record, SCHEMAS[source, "v1"])):
                event_time = parse_timestamp(
                    record.get("order_date", record.get("event_timestamp"))
                )
                row = {
                    "user_id": record.get("user_id"),
                    "occurred_at": event_time,
                    "object_key": key,
                }
                rows_by_key[
                    source, record.get("order_id", record.get("event_id"))
                ].append(row)
    expected = [
        {
            "source_name": source,
            "source_id": source_id,
            **records[-1],
            "copy_count": len(records),
        }
        for (source, source_id), records in rows_by_key.items()
    ]
    assert_rows_equal(QUERIES["load_landed_files"](spark, data_dir), expected)


def test_load_landed_files_job_quarantines_invalid_input(spark, tmp_path):
    # Synthetic orders with a duplicate JSON key, plus a truncated streaming file.
    order = '{"schema_name":"order","schema_version":"v1","order_id":"o","user_id":5,"user_id":"u","order_date":"x",'
    item = (
        '"total_amount":1,"items":[{"product_id":"p","quantity":Infinity,"price":1}]}'
    )
    orders = (
        f'[{order}"total_amount":2}}, {order}"total_amount":-Infinity}}, {order}{item}]'
    )
    write_files(
        tmp_path,
        {
            "batch/orders/a": orders,
            "feed/marketing/b": "",
            "streaming/raw/c": '{}{"cut',
        },
    )
    for _ in range(2):
        landed.run_load_landed_files(spark, str(tmp_path), f"{tmp_path}/out")

    def read_output(zone, *columns):
        return sorted(
            map(
                tuple,
                spark.read.parquet(f"{tmp_path}/out/{zone}").select(*columns).collect(),
            )
        )

    assert read_output("typed/orders", "user_id", "total_amount", "copy_count") == [
        ("u", float("-inf"), 2)
    ]
    assert read_output("quarantine/records", "object_key", "position") == [
        ("batch/orders/a", 2),
        ("streaming/raw/c", 0),
    ]
    quarantined_files = read_output("quarantine/files", "object_key", "remainder")
    assert quarantined_files == [("feed/marketing/b", ""), ("streaming/raw/c", '{"cut')]


def test_standardize_crm(spark, data_dir):
    assert_rows_equal(
        QUERIES["standardize_crm"](spark, data_dir), standardized_crm(data_dir)
    )


def test_uploads_to_served_profiles(spark, data_dir):
    attributes = ["email_normalized", "first_name_std", "last_name_std"]
    profiles = [
        {**row, "email_normalized": row["email_normalized"] or None}
        for row in standardized_crm(data_dir)
    ]
    profiles.sort(
        key=lambda row: [
            (row[name] is None, row[name]) for name in ["user_id", *attributes]
        ]
    )
    profiles_by_id = {
        str(item["profile_id"]): item for item in table(data_dir, "profile_store")
    }
    profiles_by_id |= {
        str(profile_id): profile for profile_id, profile in enumerate(profiles, 1)
    }
    expected = []
    for request in table(data_dir, "lookup_requests"):
        item = profiles_by_id.get(request["path_id"], {})
        values = {
            name: item.get(name) and str(item[name])
            for name in [*attributes, "ingest_date"]
        }
        expected.append(
            {
                "request_id": request["request_id"],
                "status_code": 200 if item else 404,
                **values,
            }
        )
    assert_rows_equal(QUERIES["uploads_to_served_profiles"](spark, data_dir), expected)
