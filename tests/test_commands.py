"""Test that CLI commands chained through intermediate directories match the equivalent end-to-end queries."""

import pytest

from kinloom.__main__ import build_parser, discover_commands, main
from kinloom.learning.logistic import LogisticModel
from kinloom.plans import equivalent_sql, golden, profiles
from kinloom.streaming.replica import replica_table
from tests.support import (
    QUERIES,
    assert_rows_equal,
    collect_rows,
    sql_rows,
    write_files,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands @name to an input table path and ~ to the test's temp directory."""

    def expand_arg(arg):
        return (
            f"{awkward_dir}/{arg[1:]}.parquet"
            if arg.startswith("@")
            else arg.replace("~", str(tmp_path))
        )

    return lambda command: main([expand_arg(arg) for arg in command.split()], spark)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda folder: spark.read.parquet(str(tmp_path / folder)).drop(
        "schema", "table"
    )


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_commands())


def test_golden_pipeline_end_to_end_and_by_stage(
    spark, run, stored, awkward_dir, tmp_path
):
    inputs = "--crm @crm_profiles --clickstream @web_events --orders @shop_orders"
    run(f"run-golden-route {inputs} --output ~/a")
    run(
        "run-match --crm ~/a/clean/crm --clickstream ~/a/clean/clickstream --orders ~/a/clean/orders --output ~/b"
    )
    run("run-enrich --path ~/b/golden --output ~/b/enriched --more-than 0")
    run(f"run-fold-increment {inputs} --root ~/c --increment 0")
    expected = sql_rows(awkward_dir, equivalent_sql.ENRICHED_PROFILES)
    assert_rows_equal(stored("a/enriched"), expected)
    assert_rows_equal(
        stored("b/enriched"),
        [{**row, "high_value_flag": bool(row["orders"])} for row in expected],
    )
    assert golden.golden_store(spark, str(tmp_path / "c")).read().count() == len(
        expected
    )


def test_replica_from_landed_files(spark, run, stored, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/db_changes.parquet").write.parquet(
        str(tmp_path / "feed")
    )
    for job in ("run-land-changes", "run-live-replica"):
        run(
            f"{job} --snapshot @db_snapshot --change-feed ~/feed --root ~ --checkpoint ~/{job}"
        )
    run("run-apply-changes --root ~")
    run("run-change-history --root ~")
    run("run-snapshot --source @db_snapshot --root ~ --include crm_%.%,%.007")
    expected_current = sql_rows(awkward_dir, equivalent_sql.APPLY_CHANGES)
    assert_rows_equal(stored("replica/current"), expected_current)
    assert_rows_equal(
        replica_table(spark, str(tmp_path))
        .read()
        .filter("NOT is_deleted")
        .drop("is_deleted"),
        expected_current,
    )
    assert_rows_equal(
        stored("replica/history"), sql_rows(awkward_dir, equivalent_sql.CHANGE_HISTORY)
    )
    assert_rows_equal(
        stored("dms/raw"),
        sql_rows(awkward_dir, "FROM db_snapshot WHERE db_schema <> 'crm'"),
    )


def test_master_profile_publish_and_lookup(spark, run, stored, tmp_path):
    accounts_df = spark.createDataFrame(
        [("u1", " A@example.com")], ["user_id", "email"]
    )
    accounts_df.write.parquet(str(tmp_path / "standardized/crm"))
    for job in ("run-master", "run-publish", "run-issue-ids"):
        run(f"{job} --root ~")
    run("run-lookup --root ~ --requests @lookup_requests --output ~/answers")
    matched_df = (
        stored("answers")
        .filter("status_code = 200")
        .select("path_id", "email_normalized")
        .distinct()
    )
    assert_rows_equal(
        matched_df, [{"path_id": "1", "email_normalized": "a@example.com"}]
    )
    assert_rows_equal(
        profiles.issued_ids(spark, str(tmp_path)).read(),
        [{"profile_id": 1, "user_id": "u1"}],
    )


def test_job_outputs_match_query_results(spark, run, stored, awkward_dir):
    run("run-identity-clusters --crm @crm_profiles --output ~/identity_clusters")
    run(
        "run-profile-id-merges --crm @crm_profiles --profiles @profile_store --output ~/profile_id_merges"
    )
    run(f"order-total-check --data-dir {awkward_dir} --save-to ~/order_total_check")
    for name in ("identity_clusters", "profile_id_merges", "order_total_check"):
        assert_rows_equal(stored(name), collect_rows(QUERIES[name](spark, awkward_dir)))


def test_ingestion_and_training_jobs_write_outputs(spark, run, stored, tmp_path):
    write_files(
        tmp_path,
        {"batch/crm/good.json": '[{"user_id": "u1"}]', "batch/crm/empty.json": ""},
    )
    run("run-load-folder --root ~ --folder crm --output ~/loaded")
    run("run-scan-documents --root ~ --output ~/scanned")
    run("run-land-feed --responses @inbound_files --root ~ --report ~/landed")
    run("run-load-typed --records @inbound_records --root ~")
    run(
        "run-train-matcher --verdicts @match_reviews --crm @crm_profiles --model ~/model"
    )
    for folder in ("loaded", "scanned"):
        assert dict(stored(folder).select("layout", "user_id").collect()) == {
            "array": "u1",
            "unreadable": None,
        }
    assert stored("landed").filter("landed").count() == len(
        list(tmp_path.glob("marketing/raw/*/*"))
    )
    assert dict(stored("typed/orders/v1").dtypes)["order_date"] == "timestamp"
    assert LogisticModel.load(spark, str(tmp_path / "model")).weights
