"""CRM pipeline: build the master table, crosswalk and served profiles from the standardized zones."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.text import account_key, email_key, phone_key
from kinloom.operators import identity, serving
from kinloom.operators.standardize import ensure_columns, standardize_crm
from kinloom.plans.intake import inbound_files, run_gate
from kinloom.plans.standardize import run_standardize_crm, load_source_tables
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.tables import RUN_DATE, SOURCE_ZONES, load
from kinloom.sources.workspace import new_folder
from kinloom.sources.zones import scan_optional, scan_parquet, write_zone

MATCH_KEYS = {"user_id": account_key, "email": email_key, "phone": phone_key}
STORE_BUCKETS = 1_024


def profile_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{root}/serving/profiles", ["profile_id"], buckets=STORE_BUCKETS
    )


def issued_ids(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/master/issued_ids", ["profile_id"])


def write_master_profiles(crm: DataFrame, root: str) -> DataFrame:
    """Overwrite ``master/customer/``. Downstream steps read IDs from it to keep them consistent across outputs."""
    return write_zone(
        identity.select_master_profiles(identity.assign_profile_ids(crm)),
        f"{root}/master/customer",
    )


def publish_master(master: DataFrame, root: str, unique: bool = False) -> KeyedTable:
    """Upsert master rows into the profile store. Matching items are fully replaced; nothing is deleted."""
    store = profile_store(master.sparkSession, root)
    serving.upsert_profiles(store, serving.build_profile_items(master, unique=unique))
    return store


def resolve_profiles(
    crm: DataFrame, sources: Mapping[str, DataFrame], root: str
) -> DataFrame:
    """Write the master table and its crosswalk, publish the profiles, and return the crosswalk.

    Source keys are read first, so an unreadable source fails before any output is overwritten.
    """
    source_keys = identity.collect_source_keys(sources)
    master = write_master_profiles(crm, root)
    crosswalk = write_zone(
        identity.build_crosswalk(master, source_keys), f"{root}/master/customer_ids"
    )
    publish_master(master, root, unique=True)
    return crosswalk


def allocate_profile_ids(crm: DataFrame, root: str) -> DataFrame:
    """Assign profile IDs to accounts without one and upsert them into the issued IDs table."""
    id_table = issued_ids(crm.sparkSession, root)
    empty_ids = crm.select("user_id", F.lit(0).cast("long").alias("profile_id")).limit(
        0
    )
    profile_ids = identity.extend_profile_ids(
        crm, empty_ids if id_table.version() is None else id_table.read()
    )
    id_table.upsert(profile_ids.filter("is_new").select("profile_id", "user_id"))
    return profile_ids


def run_master(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the master table from the standardized CRM zone, which must exist."""
    return write_master_profiles(scan_parquet(spark, f"{root}/standardized/crm"), root)


def run_resolve(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Link the standardized zones by email, write the master table and crosswalk, and publish the profiles."""
    crm = ensure_columns(
        scan_parquet(spark, f"{root}/standardized/crm"), "ingest_date", kind="date"
    )
    sources = {
        zone: scan_optional(spark, f"{root}/standardized/{zone}", [identity.MATCH_KEY])
        for zone in SOURCE_ZONES
    }
    return resolve_profiles(
        crm.withColumn("ingest_date", F.coalesce("ingest_date", F.lit(run_date))),
        sources,
        root,
    )


def run_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored master table to the profile store."""
    return publish_master(scan_parquet(spark, f"{root}/master/customer"), root).read()


def run_issue_ids(spark: SparkSession, root: str) -> DataFrame:
    """Assign and save profile IDs for new accounts in the standardized CRM zone."""
    return allocate_profile_ids(scan_parquet(spark, f"{root}/standardized/crm"), root)


def run_lookup(spark: SparkSession, root: str, requests: str, output: str) -> DataFrame:
    """Look up a table of requests (``request_id``, ``path_id``) in the profile store and write the responses."""
    return write_zone(
        serving.lookup_in_store(
            profile_store(spark, root), scan_parquet(spark, requests)
        ),
        output,
    )


def run_crm_route(
    spark: SparkSession, root: str, run_date: date, files: DataFrame | None = None
) -> KeyedTable:
    """Validate uploads, standardize, resolve and publish. A failed stage stops the run before publishing."""
    run_gate(spark, root, files)
    run_standardize_crm(spark, root, run_date)
    run_resolve(spark, root, run_date)
    return profile_store(spark, root)


def _load_standardized_crm(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return standardize_crm(load(spark, data_dir, "crm_profiles"), run_date)


def create_lake_with_store(spark: SparkSession, data_dir: str) -> str:
    root = new_folder(spark, "lake")
    publish_master(load(spark, data_dir, "profile_store"), root, unique=True)
    return root


def master_profiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the master table, assigning each CRM row a consecutive ID that is independent of input order."""
    return write_master_profiles(
        _load_standardized_crm(spark, data_dir, run_date), new_folder(spark, "lake")
    )


def resolve_identities(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the crosswalk that maps each profile to the source systems containing its email."""
    crm = _load_standardized_crm(spark, data_dir, run_date)
    return resolve_profiles(
        crm, load_source_tables(spark, data_dir), new_folder(spark, "lake")
    )


def publish_profiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the master table into the profile store and return the store's contents."""
    root = create_lake_with_store(spark, data_dir)
    master = write_master_profiles(
        _load_standardized_crm(spark, data_dir, run_date), root
    )
    return publish_master(master, root, unique=True).read().drop("user_id")


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored item or a not-found error for each profile request."""
    items = serving.build_profile_items(
        load(spark, data_dir, "profile_store"), unique=True
    )
    return serving.lookup_profiles(items, load(spark, data_dir, "lookup_requests"))


def uploads_to_served_profiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the CRM pipeline end to end on the uploaded files and return the profile lookup responses."""
    root = create_lake_with_store(spark, data_dir)
    store = run_crm_route(
        spark, root, run_date, inbound_files(spark, data_dir, "batch/")
    )
    return serving.lookup_in_store(
        store, load(spark, data_dir, "lookup_requests")
    ).drop("path_id", "body")


def stable_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stable ID per account: existing accounts keep theirs and new accounts continue the sequence."""
    root = new_folder(spark, "lake")
    issued_ids(spark, root).upsert(
        load(spark, data_dir, "profile_store").select("profile_id", "user_id")
    )
    return allocate_profile_ids(load(spark, data_dir, "crm_profiles"), root)


def link_sources_by_user_id(
    spark: SparkSession, data_dir: str, key: str = "user_id"
) -> DataFrame:
    """Build a crosswalk on account ID or another join key in ``MATCH_KEYS``, to also link sources without email."""
    sources = {
        source: ensure_columns(
            scan_optional(spark, f"{data_dir}/{table}.parquet", [key]), key
        )
        for source, table in {**SOURCE_ZONES, "mobile": "mobile_events"}.items()
    }
    return identity.link_sources(
        load(spark, data_dir, "crm_profiles"), sources, MATCH_KEYS[key](key), key
    )
