"""Jobs that validate raw records against their schemas and load the valid ones as typed tables."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.json_values import get_string_field
from kinloom.operators import validation
from kinloom.operators.schemas import REGISTRY, Registry, Schema, filter_registry
from kinloom.sources.tables import load, union_all
from kinloom.sources.workspace import materialize, new_folder
from kinloom.sources.zones import scan_parquet, write_zone, write_zones

log = logging.getLogger(__name__)


def load_registry(spark: SparkSession, folder: str | None) -> Registry:
    """Load JSON Schemas from ``<source>/schema_<version>.json``, or the built-in registry if ``folder`` is None."""
    if folder is None:
        return REGISTRY
    files = spark.read.text(f"{folder}/*/schema_*.json", wholetext=True).select(
        "_metadata.file_path", "value"
    )
    registry = {}
    for path, text in files.toLocalIterator():
        source, filename = path.split("/")[-2:]
        registry[source, filename.removeprefix("schema_").removesuffix(".json")] = (
            Schema.from_json_schema(json.loads(text))
        )
    return registry


def summarize_outcomes(
    records: DataFrame, registry: Registry = REGISTRY, formats: bool = False
) -> DataFrame:
    """Count validation outcomes per source and version, and warn about each pair that has no schema."""
    summary = materialize(validation.validation_summary(records, registry, formats))
    for row in summary.filter(F.col("no_schema") > 0).toLocalIterator():
        log.warning(
            "No schema for %s %s: %d records",
            row.source_name,
            row.source_version,
            row.no_schema,
        )
    return summary


def write_records_by_outcome(
    records: DataFrame,
    output: str,
    registry: Registry = REGISTRY,
    formats: bool = False,
) -> DataFrame:
    """Write raw payloads in one pass, partitioned by outcome and source; ``outcome=invalid`` is the quarantine."""
    validated_df = validation.add_validation_outcome(
        records, registry, formats
    ).withColumn("source", F.col("source_name"))
    return write_zone(validated_df, output, partition_by=["outcome", "source"])


def load_typed(
    records: DataFrame, root: str, registry: Registry = REGISTRY
) -> dict[tuple[str, str], DataFrame]:
    """Validate records, quarantine the invalid ones and write one typed table per source and version."""
    valid_df, _ = validation.split_valid(
        write_records_by_outcome(records, f"{root}/checked", registry)
    )
    zones = {}
    for (source, version), schema in registry.items():
        source_df = valid_df.filter(
            (F.col("source") == source) & (F.col("source_version") == version)
        )
        zones[f"{root}/typed/{source}/{version}"] = validation.parse_records(
            source_df, schema, ("record_id", "source_name")
        )
    return dict(zip(registry, write_zones(records.sparkSession, zones)))


def run_validate(
    spark: SparkSession,
    records: str,
    output: str,
    schemas: str | None = None,
    formats: bool = False,
) -> DataFrame:
    """Write the violation report and per-source summary for a table of raw records."""
    registry = load_registry(spark, schemas)
    raw_df = scan_parquet(spark, records)
    write_zone(
        validation.violation_report(raw_df, registry, formats), f"{output}/violations"
    )
    return write_zone(
        summarize_outcomes(raw_df, registry, formats), f"{output}/summary"
    )


def run_load_typed(
    spark: SparkSession, records: str, root: str, schemas: str | None = None
) -> None:
    """Load a table of raw records into typed tables, quarantining those that fail schema validation."""
    load_typed(scan_parquet(spark, records), root, load_registry(spark, schemas))


def inbound_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inbound_records")


def _load_typed_sources(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    records = inbound_records(spark, data_dir).filter(
        F.col("source_name").isin(*sources)
    )
    return union_all(
        load_typed(
            records, new_folder(spark, "lake"), filter_registry(*sources)
        ).values()
    )


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every schema violation in the raw records, with its path and rule."""
    return validation.violation_report(inbound_records(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass, fail or have no schema, per source and version."""
    return summarize_outcomes(inbound_records(spark, data_dir))


def split_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validity flag for each record that has a schema, plus its first violation if quarantined."""
    validated_df = write_records_by_outcome(
        inbound_records(spark, data_dir), new_folder(spark, "checked")
    )
    return validated_df.filter(F.col("outcome") != "no_schema").select(
        "record_id",
        "source_name",
        (F.col("outcome") == "valid").alias("valid"),
        "first_path",
        "first_rule",
    )


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed UUIDs, emails and date-times, which validation accepts by default."""
    return validation.format_report(inbound_records(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and types observed in each source with its declared schema."""
    return validation.schema_drift(inbound_records(spark, data_dir))


def parse_crm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CRM records into typed rows with a nested address."""
    contact_columns = ("first_name", "last_name", "email", "phone", "address")
    timestamp_columns = ("created_at", "updated_at", "ingestion_timestamp")
    return _load_typed_sources(spark, data_dir, "crm_profile").select(
        "record_id", "user_id", *contact_columns, "loyalty_tier", *timestamp_columns
    )


def parse_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid orders into typed rows with their line items."""
    return _load_typed_sources(spark, data_dir, "orders").drop(
        "source_name", "schema_name", "schema_version", "source_system"
    )


def parse_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid web, mobile and marketing events into typed rows, preserving their free-form properties."""
    event_columns = (
        "event_id",
        "user_id",
        "event_type",
        "event_timestamp",
        "session_id",
        "device_id",
        "campaign_id",
    )
    product_id = get_string_field("properties", "product_id").alias("product_id")
    events = _load_typed_sources(
        spark, data_dir, "web_clickstream", "mobile_events", "marketing"
    )
    return events.select(
        "record_id",
        "source_name",
        *event_columns,
        "properties",
        product_id,
        "ingestion_timestamp",
    )
