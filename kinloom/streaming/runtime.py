"""Shared streaming utilities: triggers, state store configuration and idempotent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.paths import list_complete_folders, exists
from kinloom.sources.zones import write_zone

QUERY_ID_PROPERTY = "sql.streaming.queryId"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, checkpoint: str, pace: str | None = None
) -> StreamingQuery:
    """Start a query with trigger interval ``pace``, e.g. "5 seconds". If unset, process available data and stop."""
    trigger = {"processingTime": pace} if pace else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_with_disk_state(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    pace: str | None = None,
) -> StreamingQuery:
    """Start a query using RocksDB to keep unbounded state off the heap, unless a provider is already configured."""
    configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
    if configured_provider:
        return start(writer, checkpoint, pace)
    spark.conf.set(STATE_STORE_SETTING, DISK_STATE_STORE)
    try:
        return start(writer, checkpoint, pace)
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def file_sink(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Return a file sink writer. Raise if a new checkpoint reuses a sink path, as Spark would silently skip batches."""
    spark = stream.sparkSession
    if exists(spark, f"{path}/_spark_metadata") and not exists(
        spark, f"{checkpoint}/metadata"
    ):
        raise RuntimeError(
            f"{path} holds batches of another checkpoint; resume that one or write elsewhere"
        )
    return stream.writeStream.option("path", path)


def foreach_batch_writer(
    stream: DataFrame, batch_handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler`` with each batch and its unique name, ``<batch id>_<query id>``.

    The query id is stored in the checkpoint, so a replayed batch keeps its original name. A new checkpoint
    or a second producer restarts batch ids at 0, but has a different query id, so names never collide.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df,
            f"{batch_id}_{batch_df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}",
        )

    return stream.writeStream.foreachBatch(process_batch)


def upsert_writer(
    stream: DataFrame, table: KeyedTable, reduce_batch: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Return a writer that upserts each batch after ``reduce_batch`` reduces it to one row per key."""
    return foreach_batch_writer(
        stream,
        lambda batch_df, batch_name: table.upsert(
            reduce_batch(batch_df), batch=batch_name
        ),
    )


def aggregate_upsert_writer(
    aggregates: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Return a writer that upserts the streaming aggregates updated by each batch.

    Aggregation state is stored in the checkpoint, so the write fails if another checkpoint has written to the table.
    """

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        committed_batches = table.batches()
        if (
            len({name.partition("_")[2] for name in {batch_name, *committed_batches}})
            > 1
        ):
            raise RuntimeError(
                f"{table.path} holds totals of another checkpoint; resume that one or write elsewhere"
            )
        if batch_name in committed_batches:
            # A replayed batch is already written, but must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch=batch_name)

    return foreach_batch_writer(aggregates, upsert_batch).outputMode("update")


def write_batch(df: DataFrame, path: str, batch_name: str) -> DataFrame:
    """Write a batch to its own partition, so that a replay overwrites the previous attempt."""
    return write_zone(df, f"{path}/batch={batch_name}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all completed batches under ``path``, including the ``batch`` partition column."""
    batch_paths = [f"{path}/{name}" for name in list_complete_folders(spark, path)]
    if not batch_paths:
        raise FileNotFoundError(f"No batch has been written at {path}")
    return spark.read.option("basePath", path).parquet(*batch_paths)
