"""Test that streams match the equivalent batch query after stopping, replaying their last micro-batch and resuming."""

import json
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinloom.streaming import delivery, replica, uploads
from tests.support import (
    QUERIES,
    assert_rows_equal,
    collect_rows,
    sql_rows,
    table,
    write_files,
)
from tests.test_equivalent_sql import STATEMENTS

STREAMED_TABLES = {
    "watch_uploads": ["inbound_files"],
    "deliver_events": ["inbound_records"],
    "stream_delivery_metrics": ["inbound_records"],
    "land_changes": ["db_changes"],
    "stream_apply_changes": ["db_changes"],
    "stream_upsert_profiles": ["crm_profiles"],
    "stream_identify_events": ["web_events"],
    "stream_high_value_flags": ["shop_orders"],
    "stream_dedupe_events": ["web_events", "mobile_events"],
    "stream_hourly_activity": ["web_events", "mobile_events"],
    "stream_mobile_sessions": ["mobile_events"],
    "stream_click_to_purchase": ["marketing_events", "web_events"],
}

# Streams whose aggregates, event state or file metadata log are tied to a single checkpoint.
CHECKPOINT_DEPENDENT_STREAMS = {
    *(
        "stream_high_value_flags",
        "stream_hourly_activity",
        "stream_dedupe_events",
        "stream_click_to_purchase",
    ),
    "land_changes",
}


def run_batch_query(spark, data_dir, name):
    return (
        sql_rows(data_dir, STATEMENTS[name])
        if name in STATEMENTS
        else collect_rows(QUERIES[name](spark, data_dir))
    )


def simulate_crash_before_commit(checkpoint_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash after writing its output but before committing."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_survives_restarts(spark, awkward_dir, tmp_path, name):
    input_dir = tmp_path / "data"
    lake_dir = tmp_path / "lake"
    input_dir.mkdir()
    for static_table in ("db_snapshot", "profile_store"):
        shutil.copy(f"{awkward_dir}/{static_table}.parquet", input_dir)
    for batch_id in range(3):
        for table_name in STREAMED_TABLES[name]:
            full_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
            table_dir = input_dir / f"{table_name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                full_table.take(list(range(batch_id, len(full_table), 3))),
                table_dir / f"{batch_id}.parquet",
            )
        result_df = QUERIES[name](spark, str(input_dir), str(lake_dir))
        if batch_id == 1:
            simulate_crash_before_commit(lake_dir / "checkpoint", batch_id)
    assert_rows_equal(result_df, run_batch_query(spark, awkward_dir, name))


def test_event_files_are_delivered_in_bounded_batches(spark, awkward_dir, tmp_path):
    records = [
        record
        for record in table(awkward_dir, "inbound_records")
        if record["source_version"] == "v1"
    ]
    for source in ("web_clickstream", "mobile_events"):
        lines = [
            record["payload"] + "\n"
            for record in records
            if record["source_name"] == source
        ]
        write_files(
            tmp_path / source,
            {"1.jsonl": "".join(lines[::2]), "2.jsonl": "".join(lines[1::2])},
        )
    paths = (
        str(tmp_path / name)
        for name in ("web_clickstream", "mobile_events", "lake", "checkpoint")
    )
    delivery.run_deliver_events(spark, *paths, max_files=1)
    raw_df = spark.read.text(str(tmp_path / "lake/streaming/raw"))
    assert raw_df.select("batch").distinct().count() == 2
    assert_rows_equal(
        raw_df.select("value"),
        collect_rows(
            delivery.deliver_events(spark, awkward_dir).selectExpr("payload AS value")
        ),
    )


def test_folder_watcher_processes_each_new_file_once_including_empty_files(
    spark, tmp_path
):
    paths = [str(tmp_path / name) for name in ("in", "lake", "checkpoint")]
    for files in (
        {"batch/a.json": "[]"},
        {},
        {"batch/x/empty.json": "", "other/b.json": "[]"},
    ):
        write_files(tmp_path / "in", files)
        uploads.run_watch_uploads(spark, *paths)
    status_table = uploads.upload_status_table(spark, paths[1])
    assert sorted(row["target_key"] for row in collect_rows(status_table.read())) == [
        "error/x/empty.json",
        "raw/a.json",
    ]
    assert (
        status_table.version() == 1 and (tmp_path / "lake/error/x/empty.json").exists()
    )


def test_folder_watcher_with_trigger_interval_detects_new_upload(spark, tmp_path):
    query = uploads.start_folder_watch(
        spark, str(tmp_path), str(tmp_path), str(tmp_path / "checkpoint"), "1 second"
    )
    write_files(tmp_path, {"incoming/late.json": "[]"})
    (tmp_path / "incoming").rename(tmp_path / "batch")
    deadline = time.monotonic() + 90
    while (
        uploads.upload_status_table(spark, str(tmp_path)).version() is None
        and time.monotonic() < deadline
    ):
        query.awaitTermination(1)
    query.stop()
    assert (tmp_path / "raw/late.json").read_text() == "[]"


def test_corrected_upload_reaches_raw_zone_and_idle_run_writes_nothing(spark, tmp_path):
    root = str(tmp_path)
    lines = '\ufeff{"a": 1.0}\r\n\n{"a": NaN, "a": 2}'
    write_files(
        tmp_path,
        {
            "batch/a/b/c/d/cut.json": "[1",
            "batch/lines.json": lines,
            "batch/x.csv": "a,b",
        },
    )
    uploads.run_repair_uploads(spark, root, root)
    write_files(tmp_path, {"batch/a/b/c/d/cut.json": "[]"})
    uploads.run_repair_uploads(spark, root, root)
    assert (tmp_path / "raw/a/b/c/d/cut.json").read_text() == "[]"
    assert (
        tmp_path / "raw/lines.json"
    ).read_text() == '[{"a": 1.0},\n{"a": NaN, "a": 2}]'
    assert (tmp_path / "error/lines.json").read_bytes() == lines.encode()
    assert sorted(
        row["verdict_count"]
        for row in collect_rows(uploads.upload_status_table(spark, root).read())
    ) == [1, 2, 2]

    def list_written_paths():
        return {
            *tmp_path.rglob("*"),
            *Path(spark.conf.get("spark.checkpoint.dir")).iterdir(),
        }

    paths_before = list_written_paths()
    uploads.validate_new_uploads(spark, root, root)
    assert list_written_paths() == paths_before


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_new_checkpoint_adds_to_existing_sink_or_is_rejected(
    spark, awkward_dir, tmp_path, name
):
    def run_on_split(split_index):
        input_dir = tmp_path / f"data-{split_index}"
        shutil.copytree(awkward_dir, input_dir)
        for table_name in STREAMED_TABLES[name]:
            full_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
            pq.write_table(
                full_table.take(list(range(split_index, len(full_table), 2))),
                input_dir / f"{table_name}.parquet",
            )
        return collect_rows(
            QUERIES[name](spark, str(input_dir), str(tmp_path / "lake"))
        )

    run_on_split(0)
    (tmp_path / "lake/checkpoint").rename(tmp_path / "first-checkpoint")
    if name in CHECKPOINT_DEPENDENT_STREAMS:
        paths_before = set(tmp_path.glob("lake/**/part-*"))
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="another checkpoint"
        ):
            run_on_split(1)
        assert set(tmp_path.glob("lake/**/part-*")) == paths_before
    else:
        assert_rows_equal(run_on_split(1), run_batch_query(spark, awkward_dir, name))


def test_json_array_files_are_validated_against_custom_schemas(spark, tmp_path):
    events = [
        {"event_id": "e1", "n": 1},
        {"n": 2},
        3,
        {"event_id": "e2", "user_id": "u"},
    ]
    files = {
        "in/till/v7/a.json": json.dumps(events, indent=2),
        "in/till/v7/b.json": json.dumps(events[:2]),
    }
    write_files(tmp_path, {**files, "in/till/v8/c.json": "[{}]"})
    write_files(
        tmp_path,
        {"schemas/till/schema_v7.json": '{"type": "object", "required": ["event_id"]}'},
    )
    paths = [str(tmp_path / name) for name in ("in", "lake", "checkpoint", "schemas")]
    delivery.run_deliver_event_files(spark, *paths, max_files=1)
    lines = collect_rows(spark.read.text(f"{paths[1]}/streaming/raw"))
    assert_rows_equal(
        [json.loads(line["value"]) for line in lines], [events[0], events[0], events[3]]
    )
    invalid_rows = collect_rows(
        delivery.read_ledger(spark, paths[1]).filter("outcome = 'invalid'")
    )
    first_errors = sorted(
        (row["position"], row["first_path"], row["first_rule"]) for row in invalid_rows
    )
    assert first_errors == [
        (1, "$.event_id", "required"),
        (1, "$.event_id", "required"),
        (2, "$", "type"),
    ]
    counts = collect_rows(delivery.batch_counts(spark, paths[1]))
    assert sorted((row["delivered"], row["rejected"]) for row in counts) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


def test_land_changes_writes_one_file_per_partition_regardless_of_task_count(
    spark, awkward_dir, tmp_path
):
    changes_df = spark.read.parquet(f"{awkward_dir}/db_changes.parquet").filter(
        f"seq < {replica.POSITIONS_PER_FILE}"
    )
    changes_df.repartition(12).write.parquet(f"{tmp_path}/feed")
    paths = [str(tmp_path / name) for name in ("feed", "lake", "checkpoint")]
    replica.run_land_changes(spark, f"{awkward_dir}/db_snapshot.parquet", *paths)
    files = list(tmp_path.glob("lake/dms-data/changes/*/*/*/part-*"))
    assert 1 < len(files) == len({file.parent for file in files})
