"""Web and mobile event delivery: union the sources, validate, add partition keys and append to the raw zone."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinloom.functions.json_files import explode_events
from kinloom.functions.json_values import get_string_field
from kinloom.functions.text import blank_to_null
from kinloom.functions.times import utc_date
from kinloom.operators.schemas import Registry, filter_registry
from kinloom.operators.validation import has_schema, add_validation_outcome, split_valid
from kinloom.plans.validation import load_registry
from kinloom.sources.tables import FILES_PER_BATCH, load_stream, union_all
from kinloom.sources.workspace import new_folder
from kinloom.streaming.runtime import (
    foreach_batch_writer,
    read_batches,
    start,
    write_batch,
)

log = logging.getLogger(__name__)

EVENT_SCHEMAS = filter_registry("web_clickstream", "mobile_events")
METRICS = ("delivered", "rejected", "delivered_bytes")


def _read_raw_events(
    spark: SparkSession, path: str, max_files: int, lines: bool
) -> DataFrame:
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    )
    raw_df = reader.text(path, wholetext=not lines).select(
        "_metadata.file_path",
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
    if lines:
        return raw_df.withColumnRenamed("value", "payload")
    return explode_events(raw_df.withColumnRenamed("value", "body"))


def stream_events(
    spark: SparkSession,
    path: str,
    source: str,
    max_files: int,
    version: str = "v1",
    lines: bool = False,
) -> DataFrame:
    """Read one source's event files as a stream of raw records, at most ``max_files`` files per batch.

    Files may be JSON arrays or JSON Lines. If all are JSON Lines, set ``lines`` to split them across tasks.
    """
    source_columns = {"source_name": F.lit(source), "source_version": F.lit(version)}
    return _read_raw_events(spark, path, max_files, lines).withColumns(source_columns)


def stream_event_files(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """Read the event files in ``path/<source>/<version>/`` as one stream of raw records."""
    path_parts = F.split("file_path", "/")
    source_columns = {
        "source_name": F.element_at(path_parts, -3),
        "source_version": F.element_at(path_parts, -2),
    }
    return _read_raw_events(spark, path, max_files, lines=False).withColumns(
        source_columns
    )


def multiplex_events(*streams: DataFrame) -> DataFrame:
    """Union several source streams. Each record keeps its source name for schema lookup."""
    return union_all(streams)


def add_partition_key(events: DataFrame) -> DataFrame:
    """Add a ``partition_key`` that is stable across replays: the user id, else the event id, else a payload hash."""
    ids = (
        blank_to_null(get_string_field("payload", key))
        for key in ("user_id", "event_id")
    )
    return events.withColumn("partition_key", F.coalesce(*ids, F.sha2("payload", 256)))


def _counts() -> list[Column]:
    is_valid = F.col("outcome") == "valid"
    return [
        F.count_if(is_valid).alias("delivered"),
        F.count_if(~is_valid).alias("rejected"),
        F.sum(F.when(is_valid, F.octet_length("payload")).otherwise(0)).alias(
            "delivered_bytes"
        ),
    ]


def delivery_metrics(validated_df: DataFrame) -> DataFrame:
    """Count delivered events, rejected events and delivered bytes per source and day."""
    return validated_df.groupBy(
        "source_name", utc_date("received_at").alias("received_date")
    ).agg(*_counts())


def start_delivery(
    records: DataFrame,
    root: str,
    checkpoint: str,
    pace: str | None = None,
    registry: Registry = EVENT_SCHEMAS,
) -> StreamingQuery:
    """Append valid events unchanged, one per line, to ``streaming/raw/``.

    ``streaming/ledger/`` keeps every event with its key and outcome, and each reject's first error.
    An event without a schema is rejected too.
    """

    def deliver_batch(batch_df: DataFrame, batch_name: str) -> None:
        observation = Observation()
        ledger = write_batch(
            batch_df.observe(observation, *_counts()),
            f"{root}/streaming/ledger",
            batch_name,
        )
        lines = split_valid(ledger)[0].select(F.translate("payload", "\r\n", "  "))
        lines.write.mode("overwrite").text(f"{root}/streaming/raw/batch={batch_name}")
        log.info("Batch %s: %s", batch_name, observation.get)

    return start(
        foreach_batch_writer(
            add_partition_key(add_validation_outcome(records, registry)), deliver_batch
        ),
        checkpoint,
        pace,
    )


def start_delivery_metrics(
    records: DataFrame,
    output: str,
    checkpoint: str,
    pace: str | None = None,
    registry: Registry = EVENT_SCHEMAS,
) -> StreamingQuery:
    """Write each batch's delivery metrics per source and day under ``output``."""

    def write_metrics(batch_df: DataFrame, batch_name: str) -> None:
        write_batch(delivery_metrics(batch_df), output, batch_name)

    return start(
        foreach_batch_writer(add_validation_outcome(records, registry), write_metrics),
        checkpoint,
        pace,
    )


def read_cumulative_metrics(spark: SparkSession, output: str) -> DataFrame:
    batch_metrics = read_batches(spark, output)
    return batch_metrics.groupBy("source_name", "received_date").agg(
        *(F.sum(name).alias(name) for name in METRICS)
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Read every processed event with its ``batch``, ``outcome`` and first validation error, if any."""
    return read_batches(spark, f"{root}/streaming/ledger")


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count delivered events, rejected events and delivered bytes per batch."""
    return read_ledger(spark, root).groupBy("batch").agg(*_counts())


def _event_schemas(spark: SparkSession, schemas: str | None) -> Registry:
    return load_registry(spark, schemas) if schemas else EVENT_SCHEMAS


def run_deliver_events(
    spark: SparkSession,
    web: str,
    mobile: str,
    root: str,
    checkpoint: str,
    max_files: int = FILES_PER_BATCH,
    pace: str | None = None,
    schemas: str | None = None,
    version: str = "v1",
    lines: bool = False,
) -> None:
    """Deliver event files (JSON arrays or JSON Lines) from the web and mobile folders to the raw zone."""
    source_paths = {"web_clickstream": web, "mobile_events": mobile}
    streams = (
        stream_events(spark, path, source, max_files, version, lines)
        for source, path in source_paths.items()
    )
    records = multiplex_events(*streams)
    start_delivery(
        records, root, checkpoint, pace, _event_schemas(spark, schemas)
    ).awaitTermination()


def run_deliver_event_files(
    spark: SparkSession,
    files: str,
    root: str,
    checkpoint: str,
    schemas: str | None = None,
    max_files: int = FILES_PER_BATCH,
    pace: str | None = None,
) -> None:
    """Deliver the events in ``files/<source>/<version>/``, validated against that source and version's schema."""
    records = stream_event_files(spark, files, max_files)
    start_delivery(
        records, root, checkpoint, pace, _event_schemas(spark, schemas)
    ).awaitTermination()


def _event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "inbound_records").filter(
        has_schema(EVENT_SCHEMAS)
    )


def deliver_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deliver valid web and mobile events and return them with their partition keys."""
    root = root or new_folder(spark, "lake")
    records = _event_records(spark, data_dir)
    start_delivery(records, root, f"{root}/checkpoint").awaitTermination()
    delivered_df, _ = split_valid(read_ledger(spark, root))
    return delivered_df.select("record_id", "source_name", "partition_key", "payload")


def stream_delivery_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return cumulative delivery metrics per source and day."""
    root = root or new_folder(spark, "metrics")
    records = _event_records(spark, data_dir)
    start_delivery_metrics(
        records, f"{root}/counts", f"{root}/checkpoint"
    ).awaitTermination()
    return read_cumulative_metrics(spark, f"{root}/counts")
