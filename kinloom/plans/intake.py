"""Ingestion jobs: validate uploads, land feed responses and extract records from files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.json_files import (
    describe_document,
    explode_concatenated,
    explode_documents,
)
from kinloom.operators.intake import (
    UPLOAD_PREFIX,
    align_sources,
    folder_health,
    validate_json_files,
    route_files,
    filter_by_prefix,
)
from kinloom.sources.json_records import CorruptInputError
from kinloom.sources.objects import put_objects, read_objects
from kinloom.sources.tables import load
from kinloom.sources.workspace import materialize, new_folder, get_observed_metric
from kinloom.sources.zones import scan_parquet, write_zone

log = logging.getLogger(__name__)


def inbound_files(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return filter_by_prefix(load(spark, data_dir, "inbound_files"), prefix)


def copy_uploads(files: DataFrame, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return validation results. Evaluating them copies each upload to ``raw/`` or ``error/`` under ``root``."""
    routed = route_files(validate_json_files(filter_by_prefix(files, UPLOAD_PREFIX)))
    return put_objects(
        routed.select("object_key", "accepted", "target_key", "reason", *keep, "body"),
        root,
    )


def run_gate(
    spark: SparkSession, root: str, files: DataFrame | None = None
) -> DataFrame:
    """Validate the uploads in ``batch/``, copy each to ``raw/`` or ``error/``, and write a validation report."""
    files = read_objects(spark, root, UPLOAD_PREFIX) if files is None else files
    return write_zone(copy_uploads(files, root), f"{root}/reports/uploads")


def land_feed(responses: DataFrame, root: str) -> DataFrame:
    """Write valid JSON responses to a folder per UTC second of ``arrived_at``; return every response's status.

    Each ``target_key`` is a folder with one file per response, named by a hash of its key and body.
    Responses from the same second therefore never overwrite each other, and reruns are idempotent.
    """
    arrived_at_utc = F.timestamp_add(
        "SECOND",
        F.unix_seconds("arrived_at"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    timestamp_suffix = F.translate(arrived_at_utc.cast("string"), " -:", "T")
    is_valid_json = F.col("document.shape") != "malformed"
    routed = responses.withColumn("document", describe_document(F.col("body"))).select(
        "object_key",
        is_valid_json.alias("landed"),
        F.when(
            is_valid_json,
            F.format_string("marketing/raw/events_%s.json", timestamp_suffix),
        ).alias("target_key"),
        F.col("document.size").alias("record_count"),
        "body",
    )
    digest = F.sha2(
        F.concat(F.col("object_key").cast("binary"), F.col("body").cast("binary")), 256
    )
    output_files = routed.withColumn(
        "file_key", F.concat("target_key", F.lit("/"), digest, F.lit(".json"))
    )
    return materialize(put_objects(output_files, root, "file_key").drop("file_key"))


def run_land_feed(
    spark: SparkSession, responses: str, root: str, report: str
) -> DataFrame:
    """Ingest a Parquet table of fetched feed responses and write a status report."""
    return write_zone(land_feed(scan_parquet(spark, responses), root), report)


def write_documents(files: DataFrame, output: str) -> DataFrame:
    """Write all records from the files, listing unreadable files by key in the ``layout=unreadable`` partition."""
    observation = Observation()
    documents = explode_documents(
        files.select("object_key", "body"), ("schema_name", "user_id")
    )
    observed = documents.observe(
        observation, F.count_if(F.col("layout") == "unreadable")
    )
    written = write_zone(observed, output, partition_by=["layout"])
    if unreadable_count := get_observed_metric(observation):
        log.warning(
            "%d unreadable files are listed in %s/layout=unreadable",
            unreadable_count,
            output,
        )
    return written.filter(F.col("layout") != "unreadable")


def run_scan_documents(
    spark: SparkSession, root: str, output: str, folder: str = UPLOAD_PREFIX
) -> DataFrame:
    """Recursively load all records from a folder of JSON array, JSON object and JSON Lines files."""
    return write_documents(read_objects(spark, root, folder), output)


def run_load_folder(
    spark: SparkSession, root: str, folder: str, output: str
) -> DataFrame:
    """Load one upload folder. If every file is corrupt, raise an error with sample keys and write nothing."""
    files = read_objects(spark, root, UPLOAD_PREFIX + folder)
    if blocked_folder := folder_health(files).filter("blocked").first():
        raise CorruptInputError(UPLOAD_PREFIX + folder, blocked_folder.sample_keys)
    return write_documents(files, output)


def run_recover_events(
    spark: SparkSession, root: str, files: DataFrame | None = None
) -> DataFrame:
    """Rewrite back-to-back events of ``streaming/raw/`` one per line, and quarantine unreadable remainders."""
    files = read_objects(spark, root, "streaming/raw") if files is None else files
    fields = ("schema_name", "event_id", "user_id")
    fragments = materialize(
        explode_concatenated(files.select("object_key", "body"), fields)
    )
    events = fragments.filter(F.isnotnull("payload"))
    json_lines = events.select(F.translate("payload", "\r\n", "  "))
    json_lines.write.mode("overwrite").text(f"{root}/streaming/recovered")
    write_zone(
        fragments.select("object_key", "remainder").dropna(),
        f"{root}/streaming/quarantine",
    )
    return events.select("object_key", "position", *fields, "payload")


def gate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result, destination and rejection reason, if any."""
    return run_gate(
        spark, new_folder(spark, "lake"), inbound_files(spark, data_dir, UPLOAD_PREFIX)
    )


def land_marketing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the marketing feed and return each response's destination and record count."""
    return land_feed(
        inbound_files(spark, data_dir, "feed/marketing/"), new_folder(spark, "lake")
    )


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded record with its position in the source file."""
    records = write_documents(
        inbound_files(spark, data_dir, UPLOAD_PREFIX), new_folder(spark, "documents")
    )
    return records.select("object_key", "position", "layout", "schema_name", "user_id")


def guard_corrupt_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt files per upload folder, marking a folder as blocked if all of its files are corrupt."""
    return folder_health(inbound_files(spark, data_dir, UPLOAD_PREFIX))


def resolve_column_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts from all upload folders with canonical column names."""
    return align_sources(inbound_files(spark, data_dir, UPLOAD_PREFIX))


def recover_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract individual events from raw-zone files that were delivered without record delimiters."""
    return run_recover_events(
        spark,
        new_folder(spark, "lake"),
        inbound_files(spark, data_dir, "streaming/raw/"),
    )
