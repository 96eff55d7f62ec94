"""Test that CDC landing splits files by data volume, regardless of sequence numbers, without losing records."""

import gzip
import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinloom.operators.changes import ROW_KEY
from kinloom.plans.replica import retain_changes
from kinloom.session import with_settings
from kinloom.streaming import replica
from tests.support import assert_rows_equal

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BASE_TIMESTAMP = datetime(2025, 6, 24, 12, tzinfo=UTC)
SCHEMA = pa.schema(
    {
        **dict.fromkeys([*ROW_KEY, "row_json", "op"], pa.string()),
        "seq": pa.int64(),
        **dict.fromkeys(["committed_at", "landed_at"], pa.timestamp("us", "UTC")),
    }
)


def make_change(seq, **overrides):
    # Synthetic test data.
    row = {
        "db_schema": "crm",
        "db_table": "orders",
        "row_key": f"key-{seq}",
        "row_json": f'{{"n": "{seq}"}}',
    }
    return {
        **row,
        "op": "U",
        "seq": seq,
        "committed_at": BASE_TIMESTAMP,
        "landed_at": BASE_TIMESTAMP,
        **overrides,
    }


def make_changes_with_seq_gaps(day_offsets):
    """Build changes for two tables at each day offset from BASE_TIMESTAMP, with large sequence number gaps."""
    partitions = [
        (name, BASE_TIMESTAMP + timedelta(days=offset))
        for offset in day_offsets
        for name in ("orders", "customers")
    ] * 40
    return [
        make_change(i * 10**9, db_table=name, landed_at=landed_at)
        for i, (name, landed_at) in enumerate(partitions)
    ]


def make_edge_case_changes():
    """Build duplicated changes covering a null in each column, empty and special strings, and int64 sequence limits."""
    null_rows = [{**make_change(1), column: None} for column in make_change(1)]
    string_rows = [
        make_change(2, db_table=text, row_key=text, row_json=text)
        for text in ("", " ", "a/b=c%", 'x\n"y"')
    ]
    return [*null_rows, *string_rows, make_change(-(2**63)), make_change(2**63 - 1)] * 2


def add_landed_date(changes):
    return [
        {**row, "landed_date": row["landed_at"] and row["landed_at"].date()}
        for row in changes
    ]


def write_tables(folder, changes, files=8):
    """Write an empty snapshot, distribute the changes round-robin across files, and return the changes directory."""
    changes_dir = folder / "db_changes.parquet"
    changes_dir.mkdir()
    for i in range(files):
        pq.write_table(
            pa.Table.from_pylist(changes[i::files], SCHEMA),
            changes_dir / f"{i}.parquet",
        )
    pq.write_table(
        SCHEMA.empty_table().select([*ROW_KEY, "row_json"]),
        folder / "db_snapshot.parquet",
    )
    return str(changes_dir)


def land(spark, folder, changes):
    """Land changes in one batch, assert that they round-trip unchanged, and return the output file paths."""
    write_tables(folder, changes)
    replica.land_changes(spark, str(folder), f"{folder}/lake")
    assert_rows_equal(
        replica.read_landed_changes(spark, f"{folder}/lake"), add_landed_date(changes)
    )
    return list(
        folder.glob(
            "lake/dms-data/changes/schema=*/table=*/landed_date=*/part-*.json.gz"
        )
    )


def task_of(file):
    return file.name.split("-")[1]


def assert_opened_newest_first(zone_dir):
    """Assert that each task opened its files in descending date order.

    The sink's metadata log lists each task's files in the order they were opened. A task that sorted its rows would
    open the oldest date partition first.
    """
    files = [
        Path(json.loads(line)["path"])
        for line in (zone_dir / "_spark_metadata/0").read_text().splitlines()[1:]
    ]
    days_by_task = [
        [file.parent.name for file in task_files]
        for _, task_files in groupby(files, task_of)
    ]
    assert max(map(len, days_by_task)) > 2
    assert days_by_task == [sorted(days, reverse=True) for days in days_by_task]


def test_sequence_gaps_do_not_increase_file_count(spark, tmp_path):
    files = land(spark, tmp_path, make_changes_with_seq_gaps(range(3)))
    assert len(files) == len({file.parent for file in files}) == 6


def test_large_partition_is_split_across_tasks(spark, tmp_path):
    files = with_settings({ADVISORY_SIZE: "16k"})(land)(
        spark, tmp_path, [make_change(seq) for seq in range(8000)]
    )
    assert len(set(map(task_of, files))) > 1


def test_files_roll_over_at_record_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replica, "POSITIONS_PER_FILE", 30)
    files = land(spark, tmp_path, make_changes_with_seq_gaps(range(10)))
    assert Counter(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in files
    ) == {30: 20, 10: 20}


@pytest.mark.parametrize("job", ["land_changes", "run_land_changes"])
def test_tasks_open_files_in_arrival_order_without_sorting(spark, tmp_path, job):
    changes_dir = write_tables(
        tmp_path, make_changes_with_seq_gaps(range(30, 0, -1)), files=1
    )
    if job == "land_changes":
        replica.land_changes(spark, str(tmp_path), f"{tmp_path}/lake")
    else:
        paths = (
            f"{tmp_path}/db_snapshot.parquet",
            changes_dir,
            f"{tmp_path}/lake",
            f"{tmp_path}/checkpoint",
        )
        replica.run_land_changes(spark, *paths)
    assert_opened_newest_first(tmp_path / "lake/dms-data/changes")


def test_output_partitions_can_exceed_concurrent_writer_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        replica.LANDING_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters", "2"
    )
    assert len(land(spark, tmp_path, make_changes_with_seq_gaps(range(15)))) == 30


@pytest.mark.parametrize("changes", [make_edge_case_changes(), []], ids=["odd", "none"])
def test_landed_changes_round_trip(spark, tmp_path, changes):
    assert bool(land(spark, tmp_path, changes)) == bool(changes)


def test_retention_reads_one_file_per_recent_partition_and_keeps_older_files(
    spark, tmp_path
):
    write_tables(tmp_path, make_changes_with_seq_gaps(range(9, -21, -1)), files=1)
    recent_df = retain_changes(spark, str(tmp_path))
    scanned_files = {
        Path(unquote(urlparse(row[0]).path))
        for row in recent_df.selectExpr("input_file_name()").collect()
    }
    assert len(scanned_files) == len({file.parent for file in scanned_files}) == 20
    zone_dir = scanned_files.pop().parents[3]
    assert len(list(zone_dir.glob("*/*/*/part-*"))) == 60
    assert_opened_newest_first(zone_dir)


@pytest.mark.parametrize(
    "changes",
    [make_edge_case_changes(), make_changes_with_seq_gaps([-1]), []],
    ids=["odd", "expired", "none"],
)
def test_retention_returns_all_recent_rows_unchanged(spark, tmp_path, changes):
    write_tables(tmp_path, changes)
    columns = ["seq", *ROW_KEY, "op", "row_json", "landed_date"]
    expected = [
        {name: row[name] for name in columns}
        for row in add_landed_date(changes)
        if row["landed_date"] == BASE_TIMESTAMP.date()
    ]
    assert_rows_equal(retain_changes(spark, str(tmp_path)), expected)


def test_session_settings_are_restored_even_if_job_fails(spark):
    settings = {ADVISORY_SIZE: "1m", "spark.sql.session.timeZone": "Asia/Tokyo"}

    def get_settings(session):
        return {name: session.conf.get(name, None) for name in settings}

    def run_failing_job(session):
        raise RuntimeError("stopped")

    original_settings = get_settings(spark)
    assert with_settings(settings)(get_settings)(spark) == settings
    with pytest.raises(RuntimeError, match="stopped"):
        with_settings(settings)(run_failing_job)(spark)
    assert get_settings(spark) == original_settings
