"""Validation of uploaded files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinloom.functions.json_files import describe_document, rewrite_as_arrays
from kinloom.operators.intake import UPLOAD_PREFIX, filter_by_prefix
from kinloom.operators.standardize import ensure_columns
from kinloom.plans.intake import copy_uploads
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.objects import (
    FILE_STAT_COLUMNS,
    fetch_objects,
    list_objects,
    put_objects,
    stat_objects,
)
from kinloom.sources.tables import load_stream
from kinloom.sources.workspace import materialize_counted, new_folder
from kinloom.streaming.runtime import start, upsert_writer


def upload_status_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of each upload's latest validation result and validation count."""
    return KeyedTable(spark, f"{root}/reports/watched_uploads", ["object_key"])


def _validate_and_copy_uploads(files: DataFrame, root: str) -> DataFrame:
    """Return the status rows to upsert. Evaluating them copies each file to its target zone as a side effect."""
    status_table = upload_status_table(files.sparkSession, root)
    count_column = "verdict_count"
    validated_df = copy_uploads(
        ensure_columns(files, *FILE_STAT_COLUMNS, kind="long"),
        root,
        keep=FILE_STAT_COLUMNS,
    )
    if status_table.version() is None:
        return validated_df.withColumn(count_column, F.lit(1))
    previous_counts = status_table.read().select("object_key", count_column)
    return validated_df.join(previous_counts, "object_key", "left").withColumn(
        count_column, F.coalesce(count_column, F.lit(0)) + 1
    )


def start_upload_validation(
    files: DataFrame, root: str, checkpoint: str, pace: str | None = None
) -> StreamingQuery:
    """Validate a stream of files and copy them under ``root``. Replayed batches are not recorded twice."""
    status_table = upload_status_table(files.sparkSession, root)
    return start(
        upsert_writer(
            filter_by_prefix(files, UPLOAD_PREFIX),
            status_table,
            lambda batch_df: _validate_and_copy_uploads(batch_df, root),
        ),
        checkpoint,
        pace,
    )


def validate_new_uploads(spark: SparkSession, uploads: str, root: str) -> None:
    """Validate new or modified files under ``uploads/batch/``. If there are none, nothing is fetched or written."""
    status_table = upload_status_table(spark, root)
    pending_files = list_objects(spark, uploads, UPLOAD_PREFIX)
    if status_table.version() is not None:
        pending_files = pending_files.join(
            status_table.read(), ["object_key", *FILE_STAT_COLUMNS], "left_anti"
        )
    if not pending_files.isEmpty():
        status_table.upsert(
            _validate_and_copy_uploads(fetch_objects(pending_files, uploads), root)
        )


def repair_uploads(spark: SparkSession, uploads: str, root: str) -> None:
    """Rewrite files rejected only for their layout as JSON arrays, then re-upload and revalidate them.

    Repairs read from the copies retained in ``error/``, so task retries are idempotent.
    """
    status_table = upload_status_table(spark, root)
    if status_table.version() is None:
        return
    rejected_files = (
        status_table.read()
        .filter(~F.col("accepted"))
        .select("object_key", "target_key")
    )
    repaired_files = rewrite_as_arrays(
        fetch_objects(rejected_files, root, "target_key").drop("target_key")
    )
    written_files, written_count = materialize_counted(
        put_objects(repaired_files, uploads, "object_key")
    )
    if written_count:
        status_table.upsert(
            _validate_and_copy_uploads(
                fetch_objects(stat_objects(written_files, uploads), uploads), root
            )
        )


def start_folder_watch(
    spark: SparkSession, uploads: str, root: str, checkpoint: str, pace: str
) -> StreamingQuery:
    """Poll a folder at trigger interval ``pace`` and validate new files.

    Spark's file source skips empty files, which must also be routed to ``error/``. A rate source drives
    the polling instead, and each trigger compares the folder listing with the status table.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        rate_stream.writeStream.foreachBatch(
            lambda *_: validate_new_uploads(spark, uploads, root)
        ),
        checkpoint,
        pace,
    )


def run_watch_uploads(
    spark: SparkSession,
    uploads: str,
    root: str,
    checkpoint: str,
    pace: str | None = None,
) -> None:
    """Validate new files under ``uploads/batch/``, once or at trigger interval ``pace``."""
    if pace:
        start_folder_watch(spark, uploads, root, checkpoint, pace).awaitTermination()
    else:
        validate_new_uploads(spark, uploads, root)


def run_repair_uploads(spark: SparkSession, uploads: str, root: str) -> None:
    """Validate new uploads, then rewrite those rejected only for their layout as JSON arrays and revalidate them."""
    validate_new_uploads(spark, uploads, root)
    repair_uploads(spark, uploads, root)


def watch_uploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the validation result and destination of every received upload."""
    root = root or new_folder(spark, "lake")
    files = load_stream(spark, data_dir, "inbound_files")
    start_upload_validation(files, root, f"{root}/checkpoint").awaitTermination()
    return (
        upload_status_table(spark, root)
        .read()
        .select("object_key", "accepted", "target_key")
    )


def repair_rejected_uploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair invalid layouts and return each upload's latest validation result and raw zone record count."""
    root = root or new_folder(spark, "lake")
    watch_uploads(spark, data_dir, root)
    repair_uploads(spark, root, root)
    status_df = (
        upload_status_table(spark, root)
        .read()
        .select("object_key", "verdict_count", "accepted", "target_key")
    )
    accepted_files = fetch_objects(status_df.filter("accepted"), root, "target_key")
    accepted_with_counts = accepted_files.withColumn(
        "record_count", describe_document(F.col("body"))["size"]
    ).drop("body")
    return accepted_with_counts.unionByName(
        status_df.filter(~F.col("accepted")), allowMissingColumns=True
    )
