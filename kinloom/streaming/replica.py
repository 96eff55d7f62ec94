"""Replication of the operational database: a full load followed by a change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinloom.functions.times import utc_date
from kinloom.operators import changes
from kinloom.operators.changes import (
    ROW_KEY,
    TABLE_PARTITION_COLUMNS,
    with_table_partition_columns,
)
from kinloom.session import shuffle_partitions, with_settings
from kinloom.sources.database import parse_table_columns, table_snapshot_path
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.paths import is_complete
from kinloom.sources.tables import FILES_PER_BATCH, load, load_stream, union_all
from kinloom.sources.workspace import new_folder
from kinloom.sources.zones import scan_parquet
from kinloom.streaming.runtime import file_sink, start, upsert_writer

ROW_SCHEMA = "db_schema string, db_table string, row_key string, row_json string"
CHANGE_SCHEMA = (
    f"{ROW_SCHEMA}, op string, seq bigint, committed_at timestamp, landed_at timestamp"
)
FOLDER_SCHEMA = "schema string, table string"
LANDING_OPTIONS = {
    "compression": "gzip",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Without coalescing, each task writes to few output partitions, so it can use concurrent writers instead of sorting.
# Spark's file sink reads the session config on every batch, so these must stay set while the stream runs.
LANDING_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
# Maximum CDC records per file, since gzip files are not splittable across tasks.
POSITIONS_PER_FILE = 2_000_000


def write_full_load(snapshot: DataFrame, root: str) -> None:
    """Write the snapshot to the landing zone, unless a previous run completed the write."""
    path = f"{root}/dms-data/full-load"
    if not is_complete(snapshot.sparkSession, path):
        df = with_table_partition_columns(snapshot.select(*ROW_KEY, "row_json")).hint(
            "rebalance", *TABLE_PARTITION_COLUMNS
        )
        df.write.mode("overwrite").options(**LANDING_OPTIONS).partitionBy(
            *TABLE_PARTITION_COLUMNS
        ).json(path)


def append_changes(
    stream: DataFrame, root: str, checkpoint: str, pace: str | None = None
) -> StreamingQuery:
    """Append CDC records as gzipped JSON Lines, partitioned by table and landing date.

    A batch normally adds one file per output partition. Adaptive execution splits large partitions across tasks.
    """
    spark = stream.sparkSession
    df = stream.withColumn("landed_date", utc_date("landed_at"))
    df = with_table_partition_columns(
        df.hint(
            "rebalance",
            shuffle_partitions(spark),
            "db_schema",
            "db_table",
            "landed_date",
        )
    )
    writer = (
        file_sink(df, f"{root}/dms-data/changes", checkpoint)
        .format("json")
        .options(**LANDING_OPTIONS)
    )
    writer = writer.option("maxRecordsPerFile", POSITIONS_PER_FILE).partitionBy(
        *TABLE_PARTITION_COLUMNS, "landed_date"
    )
    return start(writer, checkpoint, pace)


def read_full_load(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.schema(f"{ROW_SCHEMA}, {FOLDER_SCHEMA}")
        .json(f"{root}/dms-data/full-load")
        .drop(*TABLE_PARTITION_COLUMNS)
    )


def read_landed_changes(spark: SparkSession, root: str) -> DataFrame:
    reader = spark.read.schema(f"{CHANGE_SCHEMA}, {FOLDER_SCHEMA}, landed_date date")
    return reader.json(f"{root}/dms-data/changes").drop(*TABLE_PARTITION_COLUMNS)


def start_landing(
    snapshot: DataFrame,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    pace: str | None = None,
) -> StreamingQuery:
    """Write the full load once, then append every CDC record without merging or filtering."""
    write_full_load(snapshot, root)
    return append_changes(stream, root, checkpoint, pace)


def replica_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/replica/live", ROW_KEY, order_by=["last_seq"])


def start_replica(
    snapshot: DataFrame,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    pace: str | None = None,
) -> StreamingQuery:
    """Apply CDC records to a replica. Deletes leave tombstones, so an out-of-order change cannot restore the row."""
    table = replica_table(snapshot.sparkSession, root)
    if table.version() is None:
        table.upsert(changes.snapshot_states(snapshot), 0)
    return start(
        upsert_writer(changes.change_states(stream), table, changes.latest_states),
        checkpoint,
        pace,
    )


def open_change_feed(
    spark: SparkSession,
    snapshot: str,
    change_feed: str,
    keys: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> tuple[DataFrame, DataFrame]:
    """Return the full load and a stream of the subsequent CDC files, at most ``max_files`` per batch.

    By default, ``snapshot`` is a database export. If primary ``keys`` are given, e.g. ``crm.customers=user_id``,
    it is a zone of per-table snapshots with their source columns, as written by a JDBC snapshot.
    """
    table_snapshots = [
        changes.as_snapshot(
            scan_parquet(spark, table_snapshot_path(snapshot, *qualified_name)),
            *qualified_name,
            primary_key,
        )
        for qualified_name, primary_key in parse_table_columns(keys).items()
    ]
    stream = (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(change_feed)
    )
    return (
        union_all(table_snapshots) if table_snapshots else scan_parquet(spark, snapshot)
    ), stream


@with_settings(LANDING_SETTINGS)
def run_land_changes(
    spark: SparkSession,
    snapshot: str,
    change_feed: str,
    root: str,
    checkpoint: str,
    pace: str | None = None,
    keys: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Ingest a full load and subsequent CDC files into ``dms-data/``."""
    start_landing(
        *open_change_feed(spark, snapshot, change_feed, keys, max_files),
        root,
        checkpoint,
        pace,
    ).awaitTermination()


def run_live_replica(
    spark: SparkSession,
    snapshot: str,
    change_feed: str,
    root: str,
    checkpoint: str,
    pace: str | None = None,
    keys: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Maintain ``replica/live`` from a full load and subsequent CDC files."""
    start_replica(
        *open_change_feed(spark, snapshot, change_feed, keys, max_files),
        root,
        checkpoint,
        pace,
    ).awaitTermination()


@with_settings(LANDING_SETTINGS)
def land_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest and return the full load, marked with op ``L``, and every CDC record."""
    root = root or new_folder(spark, "lake")
    snapshot = load(spark, data_dir, "db_snapshot")
    stream = load_stream(spark, data_dir, "db_changes")
    start_landing(snapshot, stream, root, f"{root}/checkpoint").awaitTermination()
    landed_df = union_all(
        [
            read_full_load(spark, root).withColumn("op", F.lit("L")),
            read_landed_changes(spark, root),
        ]
    )
    return landed_df.select(*ROW_KEY, "op", "seq", "row_json", "landed_date")


def stream_apply_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the CDC stream and return the latest state of every row, including tombstones."""
    root = root or new_folder(spark, "lake")
    snapshot = load(spark, data_dir, "db_snapshot")
    stream = load_stream(spark, data_dir, "db_changes")
    start_replica(snapshot, stream, root, f"{root}/checkpoint").awaitTermination()
    return replica_table(spark, root).read()
