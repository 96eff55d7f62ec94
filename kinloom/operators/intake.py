"""Validation of incoming files, represented as rows of ``object_key`` and ``body``."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.functions.json_files import describe_document, explode_fields
from kinloom.functions.text import blank_to_null, normalize_email
from kinloom.sources.json_records import SAMPLE_SIZE
from kinloom.sources.workspace import materialize

log = logging.getLogger(__name__)

UPLOAD_PREFIX = "batch/"

# Aliases of the contact columns across upload folders, in order of preference.
SOURCE_ALIASES = {
    "email_normalized": ("email_normalized", "email", "Email"),
    "first_name": ("first_name", "FirstName"),
    "last_name": ("last_name", "LastName"),
}


def filter_by_prefix(files: DataFrame, prefix: str) -> DataFrame:
    return files.filter(F.col("object_key").startswith(prefix))


def upload_folder() -> Column:
    """Extract the folder directly under ``batch/`` from ``object_key``, or null if there is none."""
    return blank_to_null(F.regexp_extract("object_key", f"^{UPLOAD_PREFIX}([^/]+)/", 1))


def validate_json_files(files: DataFrame) -> DataFrame:
    """Mark files whose entire body is one JSON array as ``accepted``, and add a rejection ``reason`` to the rest."""
    is_array = F.col("document.shape") == "array"
    shape_error = F.concat(F.lit("expected a JSON array, found: "), "document.shape")
    return (
        files.withColumn("document", describe_document(F.col("body")))
        .withColumns(
            {
                "accepted": is_array,
                "reason": F.when(~is_array, F.coalesce("document.error", shape_error)),
            }
        )
        .drop("document")
    )


def route_files(validated_files: DataFrame) -> DataFrame:
    """Assign each upload a ``target_key`` under ``raw/`` or ``error/``. Files outside ``batch/`` are filtered out."""
    zone = F.when(F.col("accepted"), "raw/").otherwise("error/")
    relative_key = F.substr("object_key", F.lit(len(UPLOAD_PREFIX) + 1))
    return filter_by_prefix(validated_files, UPLOAD_PREFIX).withColumn(
        "target_key", F.concat(zone, relative_key)
    )


def folder_health(files: DataFrame) -> DataFrame:
    """Count and sample the corrupt files per upload folder. A folder is ``blocked`` if all its files are corrupt."""
    is_corrupt = ~describe_document(F.col("body"))["shape"].isin("array", "object")
    uploads = files.withColumn("folder", upload_folder()).dropna(subset=["folder"])
    file_statuses = materialize(
        uploads.select("folder", "object_key", is_corrupt.alias("corrupt"))
    )
    counts = file_statuses.groupBy("folder").agg(
        F.count("*").alias("file_count"),
        F.count_if("corrupt").alias("corrupt_files"),
        F.bool_and("corrupt").alias("blocked"),
    )
    # Spark applies the rank limit in each task before the shuffle, so this stays cheap for very large folders.
    samples = (
        file_statuses.filter("corrupt")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("folder").orderBy("object_key")),
        )
        .filter(F.col("rank") <= SAMPLE_SIZE)
        .groupBy("folder")
        .agg(F.sort_array(F.collect_list("object_key")).alias("sample_keys"))
    )
    empty_array = F.array().cast("array<string>")
    return counts.join(samples, "folder", "left").withColumn(
        "sample_keys", F.coalesce("sample_keys", empty_array)
    )


def align_sources(files: DataFrame) -> DataFrame:
    """Map records from all upload folders to a common schema, resolving column aliases once per folder."""
    field_names = [
        "user_id",
        *(alias for aliases in SOURCE_ALIASES.values() for alias in aliases),
    ]
    documents = explode_fields(
        files.filter(upload_folder().isNotNull()).select("object_key", "body")
    )
    documents = documents.filter((F.col("layout") == "array") & F.isnotnull("fields"))
    fields = F.map_filter("fields", lambda key, _: key.isin(field_names))
    records = materialize(
        documents.select(upload_folder().alias("folder"), fields.alias("fields"))
    )

    def resolve_alias(aliases: tuple[str, ...]) -> Column:
        return F.coalesce(
            *(
                F.when(F.bool_or(F.map_contains_key("fields", key)), key)
                for key in aliases
            )
        )

    mappings = materialize(
        records.groupBy("folder").agg(
            *(resolve_alias(keys).alias(name) for name, keys in SOURCE_ALIASES.items())
        )
    )
    for source in mappings.filter(
        F.array_size(F.array_compact(F.array(*SOURCE_ALIASES))) < 3
    ).toLocalIterator():
        log.warning(
            "Source %s lacks %s",
            source.folder,
            [name for name in SOURCE_ALIASES if source[name] is None],
        )

    values = {name: F.col("fields")[F.col(name)] for name in SOURCE_ALIASES}
    is_normalized = F.col("email_normalized") == "email_normalized"
    email = F.when(is_normalized, values["email_normalized"]).otherwise(
        normalize_email(values["email_normalized"])
    )
    return records.join(mappings, "folder").select(
        "folder",
        F.col("fields")["user_id"].alias("user_id"),
        blank_to_null(email).alias("email_normalized"),
        values["first_name"].alias("first_name"),
        values["last_name"].alias("last_name"),
    )
