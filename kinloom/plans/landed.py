"""Load landed files into typed tables, deduplicating orders and events across overlapping or repeated files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.json_files import (
    explode_arrays,
    explode_concatenated,
    normalize_json,
)
from kinloom.operators.intake import filter_by_prefix
from kinloom.operators.schemas import filter_registry
from kinloom.operators.validation import (
    add_validation_outcome,
    parse_records,
    split_valid,
)
from kinloom.sources.objects import read_objects
from kinloom.sources.tables import load, union_all
from kinloom.sources.workspace import materialize, new_folder
from kinloom.sources.zones import write_zones

# ARRAY_FOLDERS maps folders of JSON array files to their source; DELIVERED is the folder of concatenated JSON events.
ARRAY_FOLDERS = {
    "batch/orders/": "orders",
    "batch/marketing/": "marketing",
    "feed/marketing/": "marketing",
}
DELIVERED = "streaming/raw/"

# The ID and event-time fields for each source.
ID_AND_TIME = {
    "orders": ("order_id", "order_date"),
    **dict.fromkeys(
        ("marketing", "web_clickstream", "mobile_events"),
        ("event_id", "event_timestamp"),
    ),
}
SCHEMAS = filter_registry(*ID_AND_TIME)
ORIGIN = ("arrived_at", "object_key", "position")


def extract_landed_records(files: DataFrame) -> DataFrame:
    """Extract each record's ``payload``, ``source_name`` and lineage. Non-record content goes in ``remainder``."""
    files = files.select("object_key", "arrived_at", "body")
    file_source = F.coalesce(
        *(
            F.when(F.col("object_key").startswith(prefix), name)
            for prefix, name in ARRAY_FOLDERS.items()
        )
    )
    event_source = F.when(
        F.col("schema_name") == "mobile_event", "mobile_events"
    ).otherwise("web_clickstream")
    batch_records = explode_arrays(
        files.withColumn("source_name", file_source).dropna(subset=["source_name"])
    )
    stream_records = explode_concatenated(
        filter_by_prefix(files, DELIVERED), ["schema_name"]
    ).withColumn("source_name", event_source)
    return batch_records.unionByName(stream_records.drop("schema_name"))


def load_files(files: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite ``output/typed/<source>`` and ``output/quarantine`` from landed files, and return the typed tables.

    Valid records are deduplicated by source and ID, keeping the latest arrival and the total ``copy_count``.
    Invalid records go to ``quarantine/records``; unusable files and truncated remainders to ``quarantine/files``.
    """
    records = extract_landed_records(files).withColumns(
        {"record": F.col("payload"), "plain": normalize_json(F.col("payload"))}
    )
    records = records.withColumns(
        {"payload": F.col("plain.checked"), "source_version": F.lit("v1")}
    )
    validated = (
        add_validation_outcome(records, SCHEMAS)
        .withColumn("payload", F.col("plain.typed"))
        .drop("plain")
    )
    valid, invalid = split_valid(materialize(validated))

    latest_record = F.max(F.struct(*ORIGIN, "payload")).alias("last")
    zones = {}
    for (source, _), schema in SCHEMAS.items():
        id_col = ID_AND_TIME[source][0]
        grouped = valid.filter(F.col("source_name") == source).groupBy(
            F.from_json("payload", f"{id_col} string")[id_col]
        )
        deduplicated = grouped.agg(
            latest_record, F.count("*").alias("copy_count")
        ).select("last.*", "copy_count")
        zones[f"{output}/typed/{source}"] = parse_records(
            deduplicated, schema, (*ORIGIN, "copy_count")
        )
    rejected = invalid.select(
        "source_name", *ORIGIN, "record", "first_path", "first_rule", "first_message"
    )
    zones[f"{output}/quarantine/records"] = rejected.dropna(subset=["record"])
    zones[f"{output}/quarantine/files"] = invalid.select(*ORIGIN, "remainder").dropna(
        subset=["remainder"]
    )
    return dict(
        zip((source for source, _ in SCHEMAS), write_zones(files.sparkSession, zones))
    )


def run_load_landed_files(spark: SparkSession, root: str, output: str) -> None:
    """Load uploaded orders, marketing extracts and streaming events from a landing zone into typed tables."""
    files = union_all(
        read_objects(spark, root, folder) for folder in (*ARRAY_FOLDERS, DELIVERED)
    )
    load_files(
        files.withColumn("arrived_at", F.timestamp_micros(F.expr("modified div 1000"))),
        output,
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated orders and events, each with its latest source file and copy count."""
    tables = load_files(
        load(spark, data_dir, "inbound_files"), new_folder(spark, "landed")
    )
    return union_all(
        tables[source].select(
            F.lit(source).alias("source_name"),
            F.col(id_col).alias("source_id"),
            "user_id",
            F.col(time_col).alias("occurred_at"),
            "object_key",
            "copy_count",
        )
        for source, (id_col, time_col) in ID_AND_TIME.items()
    )
