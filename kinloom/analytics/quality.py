"""Data quality reports on source completeness, consistency and timeliness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom.functions.json_values import get_string_field
from kinloom.functions.text import email_key, normalize_text
from kinloom.functions.times import HOUR, add_seconds, utc_date
from kinloom.operators.activity import latest_non_null
from kinloom.operators.changes import apply_changes, filter_by_table
from kinloom.operators.skew import salted_join
from kinloom.sources.tables import EVENT_TABLES, SOURCE_ZONES, load, load_all, union_all
from kinloom.sources.workspace import materialize

CONTACT_ATTRIBUTES = (
    *("first_name", "last_name", "email", "phone", "loyalty_tier"),
    *("address.line1", "address.city", "address.postal_code", "address.country"),
)
TOTAL_TOLERANCE = 0.005


def _filter_customer_rows(df: DataFrame) -> DataFrame:
    return filter_by_table(df, "crm", "customers")


def crm_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, space-padded and distinct values for each CRM contact attribute."""
    names = [path.rsplit(".", 1)[-1] for path in CONTACT_ATTRIBUTES]
    unpivoted = (
        load(spark, data_dir, "crm_profiles")
        .select(*CONTACT_ATTRIBUTES)
        .unpivot([], names, "attribute", "value")
    )
    # Placeholder rows ensure every attribute is reported even if the table is empty.
    placeholders = spark.range(1).select(F.explode(F.lit(names)).alias("attribute"))
    value, trimmed = F.col("value"), F.trim("value")
    metric_conditions = {
        "row_count": F.col("is_cell"),
        "null_rows": F.col("is_cell") & value.isNull(),
        "blank_rows": trimmed == "",
        "padded_rows": (trimmed != "") & (trimmed != value),
    }
    return (
        union_all([unpivoted.withColumn("is_cell", F.lit(True)), placeholders])
        .groupBy("attribute")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
            F.count_distinct(normalize_text("value")).alias("distinct_values"),
        )
    )


def source_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's CRM match rates by email and account ID, including conflicts between the two keys."""
    key_cols = [email_key().alias("email"), "user_id"]
    crm = materialize(
        load(spark, data_dir, "crm_profiles").select(*key_cols).distinct()
    )
    source_keys = union_all(
        load(spark, data_dir, table).select(
            F.lit(source).alias("source_system"), *key_cols
        )
        for source, table in SOURCE_ZONES.items()
    )
    key_counts = flagged = materialize(
        source_keys.groupBy(*source_keys.columns).count()
    )
    for flag, join_keys in {
        "known_email": ["email"],
        "known_user": ["user_id"],
        "known_pair": ["email", "user_id"],
    }.items():
        crm_keys = (
            crm.select(*join_keys).dropna().distinct().withColumn(flag, F.lit(True))
        )
        flagged = salted_join(
            flagged,
            crm_keys,
            join_keys,
            source_keys.columns,
            "left",
            keys_from=key_counts,
        )
    outcome = (
        F.when(F.col("known_pair"), "agree")
        .when(F.col("known_email") & F.col("known_user"), "conflict")
        .when(F.col("known_email"), "email_only")
        .when(F.col("known_user"), "user_id_only")
        .when(F.isnull("email") & F.isnull("user_id"), "anonymous")
        .otherwise("unknown")
    )
    totals = flagged.groupBy("source_system", outcome.alias("outcome")).agg(
        F.sum("count").alias("row_count")
    )
    source_row_count = F.sum("row_count").over(Window.partitionBy("source_system"))
    return totals.withColumn("row_share", F.col("row_count") / source_row_count)


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that differ between the replicated customer table and the CRM exports."""
    snapshot, changes, crm = load_all(
        spark, data_dir, "db_snapshot", "db_changes", "crm_profiles"
    )
    replica = apply_changes(
        _filter_customer_rows(snapshot), _filter_customer_rows(changes)
    ).select(
        F.col("row_key").alias("user_id"),
        email_key(get_string_field("row_json", "email")).alias("replica_email"),
        F.lit(True).alias("in_replica"),
    )
    exports = crm.groupBy("user_id").agg(
        latest_non_null(email_key()).alias("export_email"),
        F.lit(True).alias("in_export"),
    )
    finding = (
        F.when(F.isnull("in_export"), "only_in_replica")
        .when(F.isnull("in_replica"), "only_in_export")
        .when(
            ~F.col("replica_email").eqNullSafe(F.col("export_email")), "email_differs"
        )
    )
    joined = replica.join(exports, "user_id", "full")
    return joined.select(
        "user_id", finding.alias("finding"), "replica_email", "export_email"
    ).dropna(subset=["finding"])


def stale_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale profiles left in the store by upserts: deleted at the source, orphaned, duplicated or outdated."""
    profile_store, crm, changes = load_all(
        spark, data_dir, "profile_store", "crm_profiles", "db_changes"
    )
    account_sources = [
        _filter_customer_rows(changes).select(
            F.col("row_key").alias("user_id"),
            "seq",
            (F.col("op") == "D").alias("deletes"),
        ),
        crm.select("user_id", F.lit(True).alias("in_crm")),
        profile_store.select("user_id", "profile_id").dropna(),
    ]
    accounts = (
        union_all(account_sources)
        .groupBy("user_id")
        .agg(
            F.max_by("deletes", "seq").alias("deleted"),
            F.bool_or("in_crm").alias("in_crm"),
            F.min("profile_id").alias("lowest_id"),
        )
    )
    crm_emails = crm.select(
        "user_id", email_key().alias("email"), F.lit(True).alias("email_known")
    ).distinct()
    profiles = profile_store.select(
        "profile_id", "user_id", email_key("email_normalized").alias("email")
    )
    joined = salted_join(profiles, accounts, ["user_id"], ["profile_id"], "left")
    joined = salted_join(
        joined,
        crm_emails,
        ["user_id", "email"],
        ["profile_id"],
        "left",
        keys_from=profiles,
    )
    finding = (
        F.when(F.col("deleted"), "deleted")
        .when(F.isnull("in_crm"), "orphaned")
        .when(F.col("lowest_id") < F.col("profile_id"), "duplicate")
        .when(F.isnotnull("email") & F.isnull("email_known"), "email_unknown")
    )
    return joined.select("profile_id", "user_id", finding.alias("finding")).dropna(
        subset=["finding"]
    )


def event_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, late and early events per source and date; undated events have a null date."""
    content = F.struct("user_id", "event_type", "event_timestamp").alias("content")
    deliveries = union_all(
        load(spark, data_dir, table).select(
            F.lit(source).alias("source_name"),
            "event_id",
            content,
            "ingestion_timestamp",
        )
        for source, table in EVENT_TABLES.items()
    )
    events = deliveries.groupBy("source_name", "event_id").agg(
        F.count("*").alias("rows"),
        F.min("content.event_timestamp").alias("happened"),
        F.min("ingestion_timestamp").alias("arrived"),
        (F.min("content") != F.max("content")).alias("conflicts"),
    )
    return events.groupBy("source_name", utc_date("happened").alias("event_date")).agg(
        F.count("*").alias("event_count"),
        F.sum(F.col("rows") - 1).alias("extra_rows"),
        F.count_if("conflicts").alias("conflicting"),
        F.count_if(F.col("arrived") > add_seconds("happened", HOUR)).alias("late"),
        F.count_if(F.col("arrived") < F.col("happened")).alias("early"),
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows whose total differs from the sum of their line items or cannot be validated."""
    items_total = F.aggregate(
        "items",
        F.lit(0.0),
        lambda total, item: total + item["quantity"] * item["price"],
    )
    has_items = F.coalesce(F.array_size("items"), F.lit(0)) > 0
    finding = (
        F.when(~has_items, "no_items")
        .when(F.isnull("items_total"), "incomplete_items")
        .when(F.isnull("total_amount"), "no_total")
        .when(
            F.abs(F.col("total_amount") - F.col("items_total")) > TOTAL_TOLERANCE,
            "mismatch",
        )
    )
    orders = load(spark, data_dir, "shop_orders").withColumn(
        "items_total", F.when(has_items, items_total)
    )
    return orders.select(
        "order_id", finding.alias("finding"), "total_amount", "items_total"
    ).dropna(subset=["finding"])
