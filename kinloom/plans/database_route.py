"""CDC pipeline that turns the customer table and its change feed into published profiles with stable ids."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.json_values import get_string_field
from kinloom.functions.text import email_key, normalize_name
from kinloom.operators import identity, serving
from kinloom.operators.changes import filter_by_table
from kinloom.plans.profiles import create_lake_with_store, profile_store
from kinloom.sources.tables import FILES_PER_BATCH, RUN_DATE, load, load_stream
from kinloom.sources.workspace import materialize, materialize_counted
from kinloom.streaming.replica import open_change_feed, replica_table, start_replica

COMPARED = ("email_normalized", "first_name_std", "last_name_std")


def get_current_customers(replica: DataFrame) -> DataFrame:
    """Return the standardized email and names of each non-deleted customer in the replica."""
    return filter_by_table(
        replica.filter(~F.col("is_deleted")), "crm", "customers"
    ).select(
        F.col("row_key").alias("user_id"),
        email_key(get_string_field("row_json", "email")).alias("email_normalized"),
        *(
            normalize_name(get_string_field("row_json", name)).alias(f"{name}_std")
            for name in ("first_name", "last_name")
        ),
    )


def publish_customers(customers: DataFrame, root: str, run_date: date) -> DataFrame:
    """Upsert new and changed customers into the profile store; return each affected ``profile_id`` and its ``action``.

    Existing customers keep their lowest stored id. New ids are committed with their items in a single write,
    so an interrupted run allocates no ids and reruns are idempotent. Items are never deleted.
    """
    store = profile_store(customers.sparkSession, root)
    customers = materialize(customers)
    existing = (
        customers.limit(0).withColumn("profile_id", F.lit(""))
        if store.version() is None
        else store.read()
    )
    existing = existing.select(
        F.col("profile_id").try_cast("long"),
        "user_id",
        F.struct(*COMPARED).alias("before"),
    )
    changed = (
        customers.join(
            identity.extend_profile_ids(
                customers, existing.dropna(subset=["profile_id"])
            ),
            "user_id",
        )
        .join(existing.drop("user_id"), "profile_id", "left")
        .filter(~F.col("before").eqNullSafe(F.struct(*COMPARED)))
    )
    changed, changed_count = materialize_counted(
        changed.drop("before").withColumn("ingest_date", F.lit(run_date))
    )
    if changed_count:
        store.upsert(serving.build_profile_items(changed, unique=True))
    return changed.select(
        "profile_id",
        F.when(F.col("is_new"), "inserted").otherwise("updated").alias("action"),
    )


def replicate_and_publish(
    snapshot: DataFrame,
    change_stream: DataFrame,
    root: str,
    checkpoint: str,
    run_date: date,
) -> DataFrame:
    """Merge pending changes into the replica, running the initial full load if needed, then publish the customers."""
    start_replica(snapshot, change_stream, root, checkpoint).awaitTermination()
    return publish_customers(
        get_current_customers(replica_table(snapshot.sparkSession, root).read()),
        root,
        run_date,
    )


def run_database_route(
    spark: SparkSession,
    snapshot: str,
    change_feed: str,
    root: str,
    checkpoint: str,
    run_date: date,
    keys: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sync the replica and publish its new and changed customers to the profile store, both under ``root``."""
    return replicate_and_publish(
        *open_change_feed(spark, snapshot, change_feed, keys, max_files),
        root,
        checkpoint,
        run_date,
    )


def database_to_served_profiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the database's customers and return every item in the profile store with the ``action`` applied to it."""
    root = create_lake_with_store(spark, data_dir)
    change_stream = load_stream(spark, data_dir, "db_changes")
    actions = replicate_and_publish(
        load(spark, data_dir, "db_snapshot"),
        change_stream,
        root,
        f"{root}/checkpoint",
        run_date,
    )
    items = profile_store(spark, root).read()
    profiles = items.select(
        F.col("profile_id").cast("long"),
        "user_id",
        *COMPARED,
        F.col("ingest_date").cast("date"),
    )
    return profiles.join(actions, "profile_id", "left").fillna({"action": "kept"})
