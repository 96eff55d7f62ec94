"""Edge case tests for individual operators. All names and contact details are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinloom.functions import text
from kinloom.operators import golden, identity, serving, standardize, validation
from kinloom.operators.ordering import number_rows
from kinloom.operators.schemas import Schema
from kinloom.operators.skew import salted_outer_join, salted_join, salts_per_key
from kinloom.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (text.normalize_email, " Ada+x@Example.COM\t ", "ada+x@example.com\t"),
        (text.normalize_name, " o'BRIEN  mary-jane", "O'brien  Mary-jane"),
        (text.normalize_phone, "+1-555-010-0100x12", "1555010010012"),
        (text.normalize_phone, "n/a ５", ""),
        (text.phone_key, "n/a", None),
        (text.name_block_key, " Øster", "ø"),
        (standardize.trim_value, " 1 Elm St ", "1 Elm St"),
    ],
)
def test_text_cleaning(spark, function, value, expected):
    assert spark.range(1).select(function(F.lit(value))).first()[0] == expected


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text(" \t aÉß5+-🎁", max_size=8), min_size=30, max_size=30))
def test_standardize_contacts_is_idempotent(spark, texts):
    cleaned_df = standardize.standardize_contacts(
        spark.createDataFrame(zip(texts, texts, texts), ["email", "phone", "note"])
    )
    assert_rows_equal(
        standardize.standardize_contacts(cleaned_df), collect_rows(cleaned_df)
    )


def test_trims_nested_strings_and_preserves_types(spark):
    schema = "`a.b` string, n double, items array<struct<id:string,price:double>>, tags map<string,string>"
    raw_df = spark.createDataFrame(
        [(" x ", 1.5, [(" p ", 2.0), None], {"k": " v "})], schema
    )
    cleaned_df = standardize.standardize_contacts(raw_df)
    assert cleaned_df.dtypes == raw_df.dtypes
    assert tuple(cleaned_df.first()) == ("x", 1.5, [("p", 2.0), None], {"k": "v"})


def test_alias_resolution_is_per_table_and_case_sensitive(spark, caplog):
    raw_df = spark.createDataFrame(
        [(None, "Ada", "Lo", "a@x.y")],
        "first_name string, FirstName string, LastName string, EMAIL string",
    )
    resolved_cols = standardize.resolve_aliases(
        {name: raw_df[name] for name in raw_df.columns}, standardize.CRM_ALIASES
    )
    assert tuple(raw_df.select(*resolved_cols.values()).first()) == (None, None, "Lo")
    assert "no email column" in caplog.text


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_ordered_with_skewed_keys(spark, partitions):
    keys = [*["hot"] * 500, *(f"k{n}" for n in range(300)), None, None]
    df = spark.createDataFrame([(key,) for key in keys], "key string").repartition(
        partitions
    )
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    numbered_df = number_rows(df, ["key"], "n", start=10, copies_per_task=64)
    assert_rows_equal(
        numbered_df, [{"key": key, "n": n} for n, key in enumerate(sorted_keys, 10)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 200 THEN 1 WHEN id < 500 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (250, "c"), (None, "d")], "key long, value string"
    )
    assert_rows_equal(
        salted_join(facts_df, lookup_df, ["key"], ["id"], how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        salted_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], ["id"]
        )


def test_salted_outer_join_matches_unsalted_join(spark):
    def make_skewed_df(id_col, key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return spark.createDataFrame(
            list(enumerate(keys)), f"{id_col} long, key string"
        )

    left_df = make_skewed_df(
        "a",
        {
            "hot left": 60,
            "hot right": 2,
            "both": 12,
            "only left": 120,
            "rare": 1,
            None: 3,
        },
    )
    right_df = make_skewed_df(
        "b",
        {
            "hot left": 1,
            "hot right": 50,
            "both": 12,
            "only right": 120,
            "other": 1,
            None: 2,
        },
    )
    assert_rows_equal(
        salted_outer_join(left_df, right_df, "key"),
        collect_rows(left_df.join(right_df, "key", "full")),
    )


def test_profiles_sharing_an_email_each_match_a_source_once(spark):
    customers_df = spark.createDataFrame(
        [(1, "a@x.y"), (2, "a@x.y"), (3, None)],
        "profile_id long, email_normalized string",
    )
    orders_df = spark.createDataFrame(
        [(" A@x.y",)] * 5 + [(None,), ("other@x.y",)], "email string"
    )
    matched_df = identity.match_source(
        customers_df, identity.collect_source_keys({"orders": orders_df})
    )
    assert sorted(row["profile_id"] for row in collect_rows(matched_df)) == [1, 2]


def test_profile_upsert_skips_null_ids_and_replaces_entire_item(spark, tmp_path):
    schema = "profile_id long, last_name_std string, ingest_date date"
    old_date = date(2025, 1, 1)
    new_date = date(2025, 2, 1)
    current_df = serving.build_profile_items(
        spark.createDataFrame([(1, "Old", new_date), (2, "Kept", None)], schema)
    )
    incoming_df = serving.build_profile_items(
        spark.createDataFrame(
            [(1, "First", None), (1, None, old_date), (None, "Lost", new_date)], schema
        )
    )
    expected = [
        {"item": '{"profile_id":"1","ingest_date":"2025-01-01"}'},
        {"item": '{"profile_id":"2","last_name_std":"Kept"}'},
    ]
    store = KeyedTable(spark, str(tmp_path), ["profile_id"])
    for items_df in (current_df, incoming_df):
        serving.upsert_profiles(store, items_df)
    assert_rows_equal(store.read().select("item"), expected)


def test_rows_without_contacts_stay_unresolved(spark):
    crm_df = spark.createDataFrame(
        [("u1", None, "n/a"), ("u2", " ", ""), ("u3", None, "5")],
        "user_id string, email string, phone string",
    )
    clicks_df = spark.createDataFrame([("e1",)], "event_id string")
    orders_df = spark.createDataFrame(
        [("u3", "o1")] * 3, "user_id string, order_id string"
    )
    [record] = collect_rows(
        golden.flag_high_value(
            golden.build_golden_records(crm_df, clicks_df, orders_df)
        )
    )
    assert (
        record["primary_id"],
        record["emails"],
        record["orders"],
        record["high_value_flag"],
    ) == ("5", [], ["o1"] * 3, True)
    assert [
        golden.unresolved_rows(source_df).count() for source_df in (crm_df, clicks_df)
    ] == [2, 1]


def test_format_validation_is_opt_in(spark):
    registry = {
        ("notes", "v1"): Schema.from_json_schema(
            {"type": "object", "properties": {"id": {"format": "uuid"}}}
        )
    }
    payloads = ['{"id": "abc"}', "[]", "cut{"]
    records_df = spark.createDataFrame(
        [(n, "notes", "v1", payload) for n, payload in enumerate(payloads)],
        ["record_id", "source_name", "source_version", "payload"],
    )
    valid_df, invalid_df = validation.split_valid(
        validation.add_validation_outcome(records_df, registry)
    )
    assert [row["record_id"] for row in collect_rows(valid_df)] == [0]
    assert sorted(row["first_rule"] for row in collect_rows(invalid_df)) == [
        "parse",
        "type",
    ]
    violations_df = validation.violation_report(
        records_df, registry, formats=True
    ).filter("record_id = 0")
    assert_rows_equal(
        violations_df.select("path", "rule"), [{"path": "$.id", "rule": "format"}]
    )


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="minimum"):
        Schema.from_json_schema({"type": "number", "minimum": 0})


def test_validates_enum_and_const_in_array_items(spark):
    properties = {
        "tags": {"items": {"enum": ["a", "b"]}},
        "marks": {"items": {"const": "x"}},
    }
    registry = {
        ("notes", "v1"): Schema.from_json_schema(
            {"type": "object", "properties": properties}
        )
    }
    record = (1, "notes", "v1", '{"tags": ["a", "c", null], "marks": ["x", 1]}')
    records_df = spark.createDataFrame(
        [record], ["record_id", "source_name", "source_version", "payload"]
    )
    violations = [
        (row["path"], row["rule"])
        for row in collect_rows(validation.violation_report(records_df, registry))
    ]
    assert violations == [
        ("$.marks[1]", "const"),
        ("$.tags[1]", "enum"),
        ("$.tags[2]", "enum"),
    ]


def test_salts_only_hot_keys_in_proportion_to_row_count(spark):
    facts_df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 5000 THEN -1 WHEN id < 6000 THEN -2 ELSE id % 500 END key"
    )
    salt_counts_df = (
        facts_df.select("key", salts_per_key(facts_df, ["key"]).alias("salts"))
        .filter("salts > 1")
        .distinct()
    )
    assert dict(salt_counts_df.collect()) == {-1: pytest.approx(16, abs=1), -2: 4}
