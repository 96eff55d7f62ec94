"""Helpers for comparing query results with SQL and plain Python reference implementations."""

import json
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq

from kinloom.__main__ import discover_commands

TABLES = (
    *(
        "crm_profiles",
        "shop_orders",
        "web_events",
        "mobile_events",
        "marketing_events",
        "inbound_records",
    ),
    *(
        "inbound_files",
        "db_snapshot",
        "db_changes",
        "profile_store",
        "lookup_requests",
        "match_reviews",
    ),
)
JSON_COLUMNS = {"item", "body", "properties", "shipping_address"}
QUERIES = {
    function.__name__: function
    for name, function in discover_commands().items()
    if not name.startswith("run-")
}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def sql_rows(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).to_arrow_table().to_pylist()


def _comparable(value):
    if isinstance(value, float):
        return round(value, 7)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(sorted((key, _comparable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    return value


def _count_records(records):
    def parse_json_columns(record):
        return {
            key: json.loads(value) if key in JSON_COLUMNS and value else value
            for key, value in record.items()
        }

    return Counter(_comparable(parse_json_columns(record)) for record in records)


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame or list of rows matches `expected`, ignoring row order. JSON columns are parsed first."""
    actual_counts = _count_records(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = _count_records(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra, {len(missing)} missing\nextra {extra[:2]}\nmissing {missing[:2]}"
        )


def trim_and_lower(text):
    return (text or "").strip(" ").lower() or None


def digits(text):
    return "".join(character for character in text if character in "0123456789")


def to_title_case(text):
    return (
        None
        if text is None
        else " ".join(
            word[:1].title() + word[1:] for word in text.strip(" ").lower().split(" ")
        )
    )


def write_files(root, files):
    for key, body in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body if isinstance(body, bytes) else body.encode())
