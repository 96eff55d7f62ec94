"""Test that query plans scale: pruned scans and no global windows, Cartesian products or row-at-a-time Python UDFs."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from kinloom.operators import golden, serving
from kinloom.plans.profiles import publish_master
from kinloom.plans.replica import retain_changes
from kinloom.sources.tables import load_all
from tests.support import QUERIES, TABLES

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "stitch_contacts",
        "stable_profile_ids",
        "customer_timeline",
        "tier_at_order_time",
        "customer_overview",
    ],
)
def test_plan_has_no_unscalable_operators(spark, awkward_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, awkward_dir))
    assert [
        pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan_text
    ] == []


def test_validation_parses_each_record_once_without_a_shuffle(spark, awkward_dir, plan):
    plan_text = plan(QUERIES["violation_report"](spark, awkward_dir))
    assert (
        plan_text.count("parseJson") == 1
        and "Exchange" not in plan_text
        and "Python" not in plan_text
    )


def test_golden_records_prune_web_events_to_contact_columns(spark, awkward_dir, plan):
    plan_text = plan(
        golden.build_golden_records(
            *load_all(spark, awkward_dir, "crm_profiles", "web_events", "shop_orders")
        )
    )
    assert (
        "ReadSchema: struct<email:string,phone:string>" in plan_text
        and "page_url" not in plan_text
    )


def test_top_products_apply_window_group_limit_before_shuffle(spark, awkward_dir, plan):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan(QUERIES["customer_top_products"](spark, awkward_dir)),
    )


def test_retention_prunes_partitions(spark, awkward_dir, plan):
    plan_text = plan(retain_changes(spark, awkward_dir, date(2025, 7, 1), days=2))
    assert re.search(r"PartitionFilters: .*landed_date#\d+ >= 2025-06-29", plan_text)


def test_purchase_funnel_does_not_rescan_web_events(spark, awkward_dir, plan):
    assert "web_events" not in plan(QUERIES["purchase_funnel"](spark, awkward_dir))


def test_lookup_pushes_down_filters_before_merging_versions(spark, tmp_path, plan):
    for row_count, last_name in ((5000, "Old"), (10, "New")):
        store = publish_master(
            spark.range(row_count).selectExpr(
                "id AS profile_id", f"'{last_name}' AS last_name_std"
            ),
            str(tmp_path),
        )
    responses_df = serving.lookup_in_store(
        store, spark.createDataFrame([(1, "7"), (2, "70")], ["request_id", "path_id"])
    )
    plan_text = plan(responses_df)
    assert (
        len(re.findall(r"PushedFilters: .*In\(_bucket, \[\d+,\d+\]\)", plan_text)) == 2
    )
    assert plan_text.index("Aggregate") < plan_text.index("LeftSemi")
    assert dict(responses_df.select("path_id", "last_name_std").collect()) == {
        "7": "New",
        "70": "Old",
    }


@pytest.mark.parametrize(
    "name",
    [
        *(
            "resolve_identities",
            "profile_id_merges",
            "markov_attribution",
            "land_changes",
            "identity_clusters",
        ),
        *(
            "snapshot_tables",
            "standardize_crm",
            "standardize_contacts",
            "load_landed_files",
            "repair_rejected_uploads",
        ),
        *("database_to_served_profiles", "probabilistic_identity_resolution"),
    ],
)
def test_empty_input_produces_empty_output(spark, awkward_dir, tmp_path, name):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{awkward_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
