"""Integration tests for the job entry points on real directories. All records and corrupt files are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from kinloom.__main__ import main
from kinloom.operators.schemas import REGISTRY
from kinloom.plans import (
    database_route,
    golden,
    intake,
    profiles,
    replica,
    standardize,
    validation,
)
from kinloom.sources.database import IncludeRule, JdbcSource
from kinloom.sources.json_records import CorruptInputError, scan_json_documents
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.tables import load, load_all
from kinloom.sources.workspace import new_folder
from kinloom.sources.zones import scan_optional
from kinloom.streaming.replica import CHANGE_SCHEMA
from tests.support import assert_rows_equal, collect_rows, table, write_files

DAY = date(2025, 7, 1)
LEGACY_EXPORT = '[\n{"user_id": "u2", "Email": " B@X.y", "FirstName": "bo", "vip": true},\n{"user_id": "u1"}\n]'


def test_crm_route_runs_from_cli(spark, tmp_path, caplog):
    root = tmp_path / "the lake"
    uploads = {
        "crm/batch/_new 1.json": LEGACY_EXPORT,
        "crm/empty.json": "",
        "crm/latin.json.gz": b'["\xe9"]',
    }
    write_files(root / "batch", uploads)
    expected = [
        {"profile_id": "1", "ingest_date": "2025-07-01"},
        {
            "profile_id": "2",
            "email_normalized": "b@x.y",
            "first_name_std": "Bo",
            "ingest_date": "2025-07-01",
        },
    ]
    for _ in range(2):
        main(["run-crm-route", "--root", str(root), "--run-date", "2025-07-01"], spark)
        assert_rows_equal(
            profiles.profile_store(spark, str(root)).read().select("item"),
            [{"item": json.dumps(e)} for e in expected],
        )
    assert (root / "raw/crm/batch/_new 1.json").read_text() == LEGACY_EXPORT
    assert (root / "error/crm/empty.json").read_bytes() == b""
    assert (root / "error/crm/latin.json.gz").read_bytes() == (
        root / "batch/crm/latin.json.gz"
    ).read_bytes()
    assert (
        spark.read.parquet(f"{root}/standardized/crm")
        .filter("extra_fields.vip = 'true'")
        .count()
        == 1
    )
    assert "no last_name column" in caplog.text


def test_object_key_path_traversal_stays_in_raw_zone(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("batch/../../escaped.json", "[]")], ["object_key", "body"]
    )
    intake.run_gate(spark, str(tmp_path / "lake"), files_df)
    assert [
        path.is_relative_to(tmp_path / "lake/raw")
        for path in tmp_path.rglob("escaped.json")
    ] == [True]


def test_corrupt_input_raises_with_samples_and_writes_nothing(spark, tmp_path):
    write_files(
        tmp_path,
        {f"{zone}/crm/{n}.csv": "a,b" for n in range(7) for zone in ("raw", "batch")},
    )
    with pytest.raises(CorruptInputError) as exc_info:
        standardize.run_standardize_crm(spark, str(tmp_path), DAY)
    assert len(exc_info.value.samples) == 5
    with pytest.raises(CorruptInputError, match="batch/crm/0.csv"):
        intake.run_load_folder(spark, str(tmp_path), "crm", str(tmp_path / "loaded"))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch", "raw"]


def test_identity_resolution_requires_crm_and_readable_zones(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(AnalysisException):
        profiles.run_resolve(spark, root, DAY)
    spark.createDataFrame([("u1", " A@x.y")], ["user_id", "email"]).write.parquet(
        f"{root}/standardized/crm"
    )
    write_files(tmp_path, {"standardized/orders/part-0.parquet": "not a table"})
    with pytest.raises((Py4JJavaError, PySparkException)):
        profiles.run_resolve(spark, root, DAY)
    assert not (tmp_path / "master").exists()
    assert scan_optional(spark, f"{root}/standardized/marketing", ["email"]).isEmpty()
    assert tuple(profiles.run_master(spark, root).first()) == (
        1,
        "a@x.y",
        None,
        None,
        None,
        "1",
    )


def test_profile_ids_are_stable_across_runs(spark, tmp_path):
    def allocate_ids(*user_ids):
        ids_df = profiles.allocate_profile_ids(
            spark.createDataFrame([(user_id,) for user_id in user_ids], ["user_id"]),
            str(tmp_path),
        )
        return sorted(tuple(row.values()) for row in collect_rows(ids_df))

    assert allocate_ids("m", "z") == [("m", 1, True), ("z", 2, True)]
    assert allocate_ids("a", "m") == [("a", 3, True), ("m", 1, False)]
    assert allocate_ids("a", "m", "z") == [
        ("a", 3, False),
        ("m", 1, False),
        ("z", 2, False),
    ]


def test_standardize_contacts_preserves_types_for_unknown_source(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a.jsonl": '{"phone": 5550100, "total": 1.5, "items": [{"id": " p "}]}\n[1]\n{"cut\n'
        },
    )
    cleaned_df = standardize.run_standardize_contacts(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    expected = [
        {"phone": "5550100", "total": 1.5, "items": [{"id": "p"}], "extra_fields": []}
    ]
    assert_rows_equal(cleaned_df, expected)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/_rejected/lines")),
        [{"line": "[1]"}, {"line": '{"cut'}],
    )


def test_reads_json_arrays_multiline_objects_and_json_lines(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/b/array": '[{"n": 1}, {"n": 2}]',
            "one": '{\n"n": 3}',
            "lines": '{"n": 4}\n{"n": 5, "m": "x"}',
            "bad": "",
        },
    )
    records_df = scan_json_documents(spark, str(tmp_path)).drop("extra_fields")
    expected = [
        {"n": n, "m": "x" if n == 5 else None, "_corrupt_record": None}
        for n in range(1, 6)
    ]
    assert_rows_equal(
        records_df, [*expected, {"n": None, "m": None, "_corrupt_record": "bad"}]
    )


def test_feed_responses_with_same_timestamp_are_preserved_across_runs(spark, tmp_path):
    arrived_at = datetime(2025, 3, 9, 2, 15, tzinfo=UTC)
    for bodies in (["[1]", "<html>"], ["[1]", "[ 2 ]"]):
        responses = [(f"feed/{len(body)}", arrived_at, body) for body in bodies]
        intake.land_feed(
            spark.createDataFrame(responses, ["object_key", "arrived_at", "body"]),
            str(tmp_path),
        )
    assert sorted(
        p.read_text()
        for p in tmp_path.glob("marketing/raw/events_20250309T021500.json/*")
    ) == ["[ 2 ]", "[1]"]


def test_recovered_events_are_rewritten_as_json_lines(spark, tmp_path):
    write_files(tmp_path, {"streaming/raw/a": '{"a":\n1}{"b":"}"}{"cut'})
    intake.run_recover_events(spark, str(tmp_path))
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/streaming/recovered"),
        [{"value": '{"a": 1}'}, {"value": '{"b":"}"}'}],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/streaming/quarantine"),
        [{"object_key": "streaming/raw/a", "remainder": '{"cut'}],
    )


def test_validation_loads_schemas_from_directory(spark, awkward_dir, tmp_path):
    write_files(
        tmp_path,
        {
            "schemas/support_tickets/schema_v1.json": '{"type": "object", "required": ["ticket_id"]}'
        },
    )
    summary_df = validation.run_validate(
        spark,
        f"{awkward_dir}/inbound_records.parquet",
        f"{tmp_path}/out",
        f"{tmp_path}/schemas",
    )
    assert_rows_equal(
        summary_df.filter("failed = total").select("source_name"),
        [{"source_name": "support_tickets"}],
    )


def test_source_zone_is_catalog_table_with_requested_file_count(
    spark, awkward_dir, tmp_path
):
    root = tmp_path / "the lake"
    for _ in range(2):
        standardize.run_source_zone(
            spark,
            f"{awkward_dir}/shop_orders.parquet",
            "orders",
            str(root),
            DAY,
            files=3,
        )
    zone_df = spark.table("standardized_orders")
    orders_df = load(spark, awkward_dir, "shop_orders")
    assert (zone_df.count(), len(list(root.glob("standardized/orders/part-*")))) == (
        orders_df.count(),
        3,
    )
    assert set(orders_df.dtypes) < set(zone_df.dtypes)


def test_incremental_merges_match_full_rebuild(spark, awkward_dir, tmp_path):
    input_dfs = load_all(spark, awkward_dir, *golden.INPUT_TABLES)
    for batch_id in (0, 1, 1, 2):
        batch_dfs = (
            df.filter(F.pmod(F.hash(*df.columns), 3) == batch_id) for df in input_dfs
        )
        golden.merge_golden_increment(*batch_dfs, str(tmp_path), batch_id)
    rebuilt_df = golden.enriched_profiles(spark, awkward_dir).selectExpr(
        "primary_id",
        "phones",
        "coalesce(array_size(orders), 0) AS order_count",
        "high_value_flag",
    )
    assert_rows_equal(
        golden.golden_store(spark, str(tmp_path)).read().drop("change_type"),
        collect_rows(rebuilt_df),
    )


def test_keyed_table_compacts_and_ignores_uncommitted_writes(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for version in range(4):
        write_files(tmp_path, {f"upsert-{version}/part-0.parquet": "half written"})
        assert keyed_table.version() == (version - 1 if version else None)
        keyed_table.upsert(
            spark.createDataFrame(
                [("same", version), (f"own{version}", version)], ["key", "value"]
            )
        )
    assert dict(keyed_table.read().collect()) == {
        "same": 3,
        **{f"own{n}": n for n in range(4)},
    }
    assert dict(keyed_table.read(before=2).collect()) == {
        "same": 1,
        "own0": 0,
        "own1": 1,
    }
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "state-2",
        "upsert-3",
    }


def test_snapshots_embedded_database_over_jdbc(spark, tmp_path):
    url = "jdbc:derby:memory:shop;create=true"
    for table_name in ("crm.a_b", "crm.axb", "crm_archive.a_b"):
        spark.range(20, numPartitions=1).write.jdbc(url, table_name)
    listing_query = "SELECT schemaname, tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid)"
    source = JdbcSource(
        url,
        listing_query=listing_query,
        split_columns={("CRM", "A_B"): "id"},
        connections=4,
    )
    rules = [
        IncludeRule("CRM", "A_%"),
        IncludeRule("CRM", "A_B"),
        IncludeRule("crm", "%"),
    ]
    [snapshot_dir] = replica.snapshot_database(spark, source, rules, str(tmp_path))
    snapshot_df = spark.read.parquet(snapshot_dir)
    assert snapshot_dir.endswith("schema=CRM/table=A_B") and (
        snapshot_df.count(),
        len(snapshot_df.inputFiles()),
    ) == (20, 4)


def test_working_directories_are_under_configured_checkpoint_dir(spark):
    assert new_folder(spark, "stage").startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("declared", [False, True])
@pytest.mark.parametrize("source", [name for name, _ in REGISTRY])
def test_standardize_contacts_preserves_non_null_fields(
    spark, sample_dir, tmp_path, source, declared
):
    lines = [
        row["payload"]
        for row in table(sample_dir, "inbound_records")
        if row["source_name"] == source
    ]
    write_files(tmp_path, {"in/records.jsonl": "\n".join(lines) + "\n"})
    output_dir = f"{tmp_path}/out"
    cleaned_rows = collect_rows(
        standardize.run_standardize_contacts(
            spark, f"{tmp_path}/in", output_dir, source if declared else None
        )
    )
    rejected_lines = {
        row["line"]
        for row in collect_rows(spark.read.parquet(f"{output_dir}/_rejected/lines"))
    }

    def get_non_null_keys(*records):
        return {
            "keys": sorted(
                {
                    key
                    for record in records
                    for key, value in record.items()
                    if value is not None
                }
            )
        }

    output_keys = [
        get_non_null_keys(dict(row.pop("extra_fields")), row) for row in cleaned_rows
    ]
    assert len(output_keys) > 0.8 * len(lines)
    assert_rows_equal(
        output_keys,
        [
            get_non_null_keys(json.loads(line))
            for line in lines
            if line not in rejected_lines
        ],
    )


@pytest.mark.parametrize("source", [None, "web_clickstream"])
def test_standardize_contacts_cleans_undeclared_conflicting_and_nested_fields(
    spark, tmp_path, source
):
    nested_properties = {
        " k ": {"a": [{"b": ' x\\" ', "c": "  ", "d": " y:  z" + " w" * 50_000}]}
    }
    typical_record = {
        "user_id": " u ",
        "email": " A@X.y",
        "address": {"city": " Ayr "},
        "properties": nested_properties,
    }
    records = [
        typical_record,
        typical_record,
        {"User_Id": " U ", "phone": "(555) 1", "address": " 1 Elm St "},
    ]
    write_files(tmp_path, {"in/records.json": json.dumps(records, indent=1)})
    cleaned_df = standardize.run_standardize_contacts(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", source, documents=True
    )
    conflicting_row, _, typical_row = collect_rows(cleaned_df.orderBy("user_id"))
    assert (typical_row["user_id"], typical_row["email"], conflicting_row["phone"]) == (
        "u",
        "a@x.y",
        "5551",
    )
    nested_items = (
        json.loads(typical_row["properties"])[" k "]["a"]
        if source
        else json.loads(typical_row["properties"][" k "]["a"])
    )
    assert nested_items == [{"b": 'x\\"', "c": "", "d": "y:  z" + " w" * 50_000}]
    assert typical_row["address"] == ('{"city":"Ayr"}' if source else {"city": "Ayr"})
    assert {
        "address": conflicting_row["address"],
        **dict(conflicting_row["extra_fields"]),
    } == {"User_Id": "U", "address": "1 Elm St"}


def test_crm_zone_preserves_values_with_unexpected_types(spark, tmp_path):
    write_files(tmp_path, {"raw/crm/none.json": "[]", "raw/crm/cut.json": '[{"user_id'})
    assert standardize.run_standardize_crm(spark, str(tmp_path), DAY).isEmpty()
    addresses = ["1 Elm St", {"city": "Ayr", "floor": 2}, {"city": "Ayr"}]
    records = [
        {"user_id": n, "email": float("nan"), "address": address}
        for n, address in enumerate(addresses)
    ]
    write_files(tmp_path, {"raw/crm/odd.json": json.dumps(records)})
    standardize.run_standardize_crm(spark, str(tmp_path), DAY)
    stored_df = spark.read.parquet(f"{tmp_path}/standardized/crm").orderBy("user_id")
    assert [
        tuple(row)
        for row in stored_df.select(
            "email", "address.city", "extra_fields.address"
        ).collect()
    ] == [
        ("NaN", None, "1 Elm St"),
        ("NaN", "Ayr", '{"city":"Ayr","floor":2}'),
        ("NaN", "Ayr", None),
    ]


def test_cleaned_and_unresolved_zones_preserve_all_columns(
    spark, awkward_dir, tmp_path
):
    crm_df, clicks_df, orders_df = load_all(spark, awkward_dir, *golden.INPUT_TABLES)
    golden.build_enriched(crm_df, clicks_df, orders_df, str(tmp_path))
    for name, source_df in (("crm", crm_df), ("clickstream", clicks_df)):
        cleaned_df = spark.read.parquet(f"{tmp_path}/clean/{name}")
        assert cleaned_df.dtypes == source_df.dtypes
        rows_without_contacts = [
            {"row": row}
            for row in collect_rows(cleaned_df)
            if not row["email"] and not row["phone"]
        ]
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/unresolved/{name}").select(
                F.struct("*").alias("row")
            ),
            rows_without_contacts,
        )


def test_snapshot_preserves_tables_from_previous_include_rule(
    spark, awkward_dir, tmp_path
):
    for include in ("crm.%", "crm_archive.%", "crm.%"):
        replica.run_snapshot(
            spark, f"{awkward_dir}/db_snapshot.parquet", str(tmp_path), include
        )
    expected = [
        row
        for row in table(awkward_dir, "db_snapshot")
        if row["db_schema"].startswith("crm")
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/dms/raw").drop("schema", "table"), expected
    )


def test_publish_upserts_only_changed_profiles(spark, tmp_path):
    def publish_version(changed_id):
        master_df = spark.range(500).selectExpr(
            "id AS profile_id", f"if(id = {changed_id}, 'B', 'A') AS last_name_std"
        )
        return profiles.publish_master(master_df, str(tmp_path)).version()

    assert [publish_version(-1), publish_version(-1), publish_version(7)] == [0, 0, 1]
    assert spark.read.parquet(f"{tmp_path}/serving/profiles/upsert-1").count() == 1


def test_database_route_serves_profiles_from_parallel_snapshot_and_cdc(spark, tmp_path):
    url = "jdbc:derby:memory:route;create=true"
    root = str(tmp_path)
    customers_df = spark.range(1, 9, numPartitions=1).selectExpr(
        "concat(' P', id, '@X.y') AS email", "id"
    )
    customers_df.write.jdbc(url, '"crm"."customers"')
    listing_query = "SELECT schemaname, tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid)"
    replica.run_snapshot(spark, url, root, connections=3, listing_query=listing_query)
    assert len(list(tmp_path.glob("dms/raw/schema=crm/table=customers/part-*"))) == 3

    def run_route(*changes):
        change_rows = [("crm", "customers", *change, None, None) for change in changes]
        spark.createDataFrame(change_rows, CHANGE_SCHEMA).write.mode("append").parquet(
            f"{root}/feed"
        )
        paths = (f"{root}/dms/raw", f"{root}/feed", root, f"{root}/checkpoint")
        return dict(
            database_route.run_database_route(
                spark, *paths, DAY, keys="crm.customers=id"
            ).collect()
        )

    assert run_route(("1", None, "D", 5)) == dict.fromkeys(range(1, 8), "inserted")
    second_batch = [
        ("1", "{}", "U", 4),
        ("2", '{"email": "p2@x.y"}', "U", 6),
        ("3", "{}", "U", 7),
        ("0", "{}", "I", 8),
    ]
    assert run_route(*second_batch) == {2: "updated", 8: "inserted"}
    assert run_route() == {} and profiles.profile_store(spark, root).version() == 1
