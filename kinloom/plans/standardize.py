"""Jobs that populate the ``standardized/`` zones."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from kinloom.functions.json_files import explode_fields
from kinloom.functions.json_values import (
    can_cast_losslessly,
    replace_variants_with_strings,
)
from kinloom.functions.text import column
from kinloom.functions.times import utc_date
from kinloom.operators import standardize
from kinloom.operators.schemas import ADDRESS, CRM_PROFILE, REGISTRY
from kinloom.plans.intake import inbound_files
from kinloom.plans.validation import inbound_records
from kinloom.session import run_concurrently
from kinloom.sources.json_records import (
    CORRUPT_RECORD_COLUMN,
    EXTRA_FIELDS_COLUMN,
    fail_if_all_corrupt,
    scan_json_documents,
    scan_json_lines,
    parse_typed_lines,
)
from kinloom.sources.objects import read_objects
from kinloom.sources.tables import RUN_DATE, SOURCE_ZONES, load, union_all
from kinloom.sources.workspace import materialize, materialize_counted, new_folder
from kinloom.sources.zones import scan_parquet, write_zone

CONTACT_KEYS = ("email", "phone")


def standardize_crm_files(
    files: DataFrame,
    run_date: date,
    layouts: tuple[str, ...] = ("array", "object", "lines"),
) -> DataFrame:
    """Standardize records from CRM files matching one of the ``layouts``; fail if no file is readable.

    Declared fields become columns. Other keys go to the ``extra_fields`` map, because they may differ
    from a declared field only by case, which Parquet columns cannot. An address that cannot be cast
    losslessly to the address schema is also kept in ``extra_fields``.
    """
    fields = F.col("fields")
    declared_keys = list(CRM_PROFILE.properties)
    observation = Observation()
    matches_layout = F.col("layout").isin(*layouts)
    is_unreadable = F.col("layout") == "unreadable"
    aliases = [key for keys in standardize.CRM_ALIASES.values() for key in keys]
    conditions = [
        ~is_unreadable,
        *(matches_layout & F.map_contains_key(fields, key) for key in aliases),
    ]
    documents = explode_fields(files.select("object_key", "body"))
    documents = materialize(
        documents.observe(
            observation,
            *(F.count_if(c).alias(str(i)) for i, c in enumerate(conditions)),
        )
    )
    readable_count, *alias_counts = (
        observation.get.get(str(i)) for i in range(len(conditions))
    )
    if not readable_count:
        fail_if_all_corrupt(
            documents.select(F.col("object_key").alias(CORRUPT_RECORD_COLUMN)),
            "the CRM files",
        )

    address = fields["address"]
    address_schema = ADDRESS.spark_type()
    parsed = F.try_parse_json(address)
    is_lossless = address.isNull() | (
        address.startswith("{")
        & parsed.isNotNull()
        & can_cast_losslessly(parsed, address_schema)
    )
    columns = {
        **{key: fields[key] for key in declared_keys},
        "address": F.when(
            address.startswith("{"), F.from_json(address, address_schema)
        ),
        EXTRA_FIELDS_COLUMN: F.map_filter(
            fields,
            lambda key, _: ~key.isin(declared_keys)
            | ((key == "address") & ~is_lossless),
        ),
    }
    records = (
        documents.filter(matches_layout & fields.isNotNull())
        .select(fields)
        .withColumns(columns)
    )
    alias_columns = {
        key: fields[key] for key, count in zip(aliases, alias_counts) if count
    }
    return standardize.standardize_crm(records, run_date, alias_columns).drop("fields")


def run_standardize_crm(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Replace ``standardized/crm/`` from the JSON files in ``raw/crm/``."""
    files = read_objects(spark, root, "raw/crm", must_exist=True)
    return write_zone(
        standardize_crm_files(files, run_date), f"{root}/standardized/crm"
    )


def write_clean_contacts(typed_df: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with the cleaned records and ``output/_rejected`` with the corrupt lines.

    Variant columns and extra fields are stored as strings for compatibility with all Parquet readers.
    """
    cleaned_df = standardize.standardize_contacts(
        typed_df, leave=[CORRUPT_RECORD_COLUMN]
    )
    casts = {
        field.name: column(field.name).cast(field.dataType)
        for field in replace_variants_with_strings(cleaned_df.schema)
    }
    staged_df, valid_count = materialize_counted(
        cleaned_df.withColumns(casts), F.isnull(CORRUPT_RECORD_COLUMN)
    )
    if not valid_count:
        fail_if_all_corrupt(staged_df)
    written_df = write_zone(
        staged_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN),
        output,
    )
    write_zone(
        staged_df.select(F.col(CORRUPT_RECORD_COLUMN).alias("line")).dropna(),
        f"{output}/_rejected/lines",
    )
    return written_df


def _declared_schema(source: str | None) -> StructType | None:
    return (
        REGISTRY[source, "v1"].spark_type(open_object=VariantType()) if source else None
    )


def run_standardize_contacts(
    spark: SparkSession,
    path: str,
    output: str,
    source: str | None = None,
    documents: bool = False,
) -> DataFrame:
    """Clean JSON lines or whole JSON ``documents``. If ``source`` is given, use its declared field types."""
    scan = scan_json_documents if documents else scan_json_lines
    return write_clean_contacts(
        scan(spark, path, declared=_declared_schema(source), text_keys=CONTACT_KEYS),
        output,
    )


def write_source_zones(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    run_date: date,
    table_prefix: str | None = None,
    files: int | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each source's zone, adding match key and lineage columns; ``table_prefix`` registers catalog tables."""

    def write_source_zone(zone: str) -> DataFrame:
        df = standardize.add_lineage_columns(
            standardize.ensure_match_key(sources[zone]), zone, run_date
        )
        return write_zone(
            df,
            f"{root}/standardized/{zone}",
            files=files,
            table=table_prefix and table_prefix + zone,
        )

    return dict(zip(sources, run_concurrently(spark, write_source_zone, sources)))


def run_source_zone(
    spark: SparkSession,
    path: str,
    zone: str,
    root: str,
    run_date: date,
    table_prefix: str = "standardized_",
    files: int | None = None,
) -> DataFrame:
    """Build the orders, marketing or clickstream zone from a Parquet table and register it in the catalog."""
    return write_source_zones(
        spark, {zone: scan_parquet(spark, path)}, root, run_date, table_prefix, files
    )[zone]


def load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {zone: load(spark, data_dir, table) for zone, table in SOURCE_ZONES.items()}


def standardize_crm(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return records from accepted CRM uploads with normalized emails and names, plus lineage columns."""
    standardized_df = standardize_crm_files(
        inbound_files(spark, data_dir, "batch/crm/"), run_date, layouts=("array",)
    )
    return write_zone(
        standardized_df, f"{new_folder(spark, 'lake')}/standardized/crm"
    ).select(
        "user_id",
        "email",
        "email_normalized",
        "first_name_std",
        "last_name_std",
        "source_system",
        "ingest_date",
    )


def standardize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw CRM records by trimming strings, lowercasing emails and reducing phone numbers to digits."""
    lines = inbound_records(spark, data_dir).filter(
        F.col("source_name") == "crm_profile"
    )
    typed_df = parse_typed_lines(
        lines.select(F.col("payload").alias("value")),
        _declared_schema("crm_profile"),
        CONTACT_KEYS,
    )
    cleaned_df = write_clean_contacts(typed_df, new_folder(spark, "clean"))
    return cleaned_df.select(
        "user_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "address.*",
        "loyalty_tier",
    )


def build_source_zones(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the three source zones and count their rows and match keys per activity date."""
    root = new_folder(spark, "lake")
    table_prefix = root.rsplit("/", 1)[-1].replace("-", "_") + "_"
    zones = write_source_zones(
        spark, load_source_tables(spark, data_dir), root, run_date, table_prefix
    )
    activity_df = union_all(
        df.select(
            "source_system",
            utc_date("order_date" if zone == "orders" else "event_timestamp").alias(
                "activity_date"
            ),
            "ingest_date",
            "email_normalized",
        )
        for zone, df in zones.items()
    )
    return activity_df.groupBy("source_system", "activity_date", "ingest_date").agg(
        F.count("*").alias("row_count"),
        F.count("email_normalized").alias("keyed_rows"),
        F.count_distinct("email_normalized").alias("match_keys"),
    )


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's addresses with the street line split into box, unit, house number and street."""
    return standardize.split_addresses(load(spark, data_dir, "crm_profiles"))
