"""Streaming jobs that update customer profiles and match incoming events to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinloom.functions.text import email_key, normalize_name
from kinloom.operators.golden import HIGH_VALUE_ORDERS
from kinloom.operators.ordering import get_max_row_per_key
from kinloom.operators.skew import salted_join
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.tables import load, load_stream, union_all
from kinloom.sources.workspace import materialize, new_folder
from kinloom.streaming.runtime import (
    aggregate_upsert_writer,
    foreach_batch_writer,
    read_batches,
    start,
    start_with_disk_state,
    upsert_writer,
    write_batch,
)

# Sort order for selecting an account's latest record; the last three columns are only tiebreakers.
STATE_ORDER = (
    "updated_at",
    "ingestion_timestamp",
    "email_normalized",
    "first_name_std",
    "last_name_std",
)


def account_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["user_id"], order_by=STATE_ORDER)


def start_profile_upserts(
    crm: DataFrame, output: str, checkpoint: str, pace: str | None = None
) -> StreamingQuery:
    """Upsert each account's latest standardized record. A late-arriving record never overwrites a newer one."""
    standardized_df = crm.select(
        "user_id",
        email_key().alias("email_normalized"),
        normalize_name("first_name").alias("first_name_std"),
        normalize_name("last_name").alias("last_name_std"),
        "updated_at",
        "ingestion_timestamp",
    )
    table = account_table(crm.sparkSession, output)
    return start(
        upsert_writer(
            standardized_df,
            table,
            lambda batch_df: get_max_row_per_key(batch_df, table.keys, STATE_ORDER),
        ),
        checkpoint,
        pace,
    )


def start_identify_events(
    events: DataFrame,
    profiles: DataFrame,
    output: str,
    checkpoint: str,
    pace: str | None = None,
) -> StreamingQuery:
    """Append each event with the lowest profile id matching its user id, falling back to its email."""

    def build_profile_lookup(key: Column, key_name: str) -> DataFrame:
        return materialize(
            profiles.groupBy(key.alias(key_name))
            .agg(F.min("profile_id").alias(f"by_{key_name}"))
            .dropna()
        )

    user_lookup = build_profile_lookup(F.col("user_id"), "user_id")
    email_lookup = build_profile_lookup(email_key("email_normalized"), "email")
    matched_on = (
        F.when(F.isnotnull("by_user_id"), "user_id")
        .when(F.isnotnull("by_email"), "email")
        .otherwise("none")
    )

    def enrich_batch(batch_df: DataFrame, batch_name: str) -> None:
        salt_columns = ["event_id", "event_timestamp"]
        enriched_df = salted_join(
            batch_df, user_lookup, ["user_id"], salt_columns, "left"
        )
        enriched_df = salted_join(
            enriched_df,
            email_lookup,
            ["email"],
            salt_columns,
            "left",
            keys_from=batch_df,
        )
        profile_id = F.coalesce("by_user_id", "by_email").alias("profile_id")
        write_batch(
            enriched_df.select(
                *salt_columns, profile_id, matched_on.alias("matched_on")
            ),
            output,
            batch_name,
        )

    keyed_events = events.select(
        "event_id", "event_timestamp", "user_id", email_key().alias("email")
    )
    return start(foreach_batch_writer(keyed_events, enrich_batch), checkpoint, pace)


def flag_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["user_id"])


def start_high_value_flags(
    orders: DataFrame,
    output: str,
    checkpoint: str,
    pace: str | None = None,
    more_than: int = HIGH_VALUE_ORDERS,
) -> StreamingQuery:
    """Upsert each account's distinct order count and high-value flag. First and last order dates use all rows."""
    user_orders = orders.select(
        F.trim("user_id").alias("user_id"), "order_id", "order_date"
    ).dropna(subset=["user_id"])
    distinct_orders = user_orders.select("user_id", "order_id").dropDuplicates()
    accounts = (
        union_all([distinct_orders, user_orders.select("user_id", "order_date")])
        .groupBy("user_id")
        .agg(
            F.count("order_id").alias("order_count"),
            (F.count("order_id") > more_than).alias("high_value_flag"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    spark = orders.sparkSession
    return start_with_disk_state(
        spark,
        aggregate_upsert_writer(accounts, flag_table(spark, output)),
        checkpoint,
        pace,
    )


def stream_upsert_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest standardized record for each account."""
    root = root or new_folder(spark, "profiles")
    crm = load_stream(spark, data_dir, "crm_profiles")
    start_profile_upserts(
        crm, f"{root}/accounts", f"{root}/checkpoint"
    ).awaitTermination()
    return account_table(spark, f"{root}/accounts").read().drop("ingestion_timestamp")


def stream_identify_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each web event with its profile id and the join key it matched on."""
    root = root or new_folder(spark, "identified")
    events = load_stream(spark, data_dir, "web_events")
    profiles = load(spark, data_dir, "profile_store")
    start_identify_events(
        events, profiles, f"{root}/events", f"{root}/checkpoint"
    ).awaitTermination()
    return read_batches(spark, f"{root}/events").drop("batch")


def stream_high_value_flags(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each account's current order count and high-value flag."""
    root = root or new_folder(spark, "flags")
    orders = load_stream(spark, data_dir, "shop_orders")
    start_high_value_flags(
        orders, f"{root}/accounts", f"{root}/checkpoint"
    ).awaitTermination()
    return flag_table(spark, f"{root}/accounts").read()
