"""Reports on customer consent and data retained for deleted customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.json_values import get_string_field
from kinloom.functions.text import email_key, normalize_text
from kinloom.operators.changes import filter_by_table
from kinloom.operators.ordering import get_max_row_per_key
from kinloom.operators.skew import salted_join
from kinloom.sources.tables import load, load_all, union_all
from kinloom.sources.workspace import materialize

CHANNELS = ("email", "sms")

# Match account IDs and emails in raw text, which may be truncated or not JSON at all.
ACCOUNT_IN_TEXT = r'(?i)"user_id"\s*:\s*"([^"]*)"'
EMAIL_IN_TEXT = r"""(?:^|[\s"',;<>@\\])([^\s"',;<>@\\]+@[^\s"',;<>@\\]+)"""


def resolve_current_consent(
    snapshot: DataFrame, changes: DataFrame, marketing: DataFrame
) -> DataFrame:
    """Return the latest decision per account and channel from current consent records and unsubscribes.

    Ambiguity is resolved in favor of not sending: undated unsubscribes rank newest and snapshot consents
    oldest. Timestamp ties are broken in priority order: unsubscribe, refusal, grant.
    """
    versions = filter_by_table(
        union_all([snapshot.withColumn("op", F.lit("L")), changes]), "crm", "consents"
    )
    granted = F.try_variant_get(F.try_parse_json("row_json"), "$.granted", "variant")
    consents = (
        get_max_row_per_key(versions, ["row_key"], ["seq"])
        .filter(F.col("op") != "D")
        .select(
            get_string_field("row_json", "user_id").alias("user_id"),
            normalize_text(get_string_field("row_json", "channel")).alias("channel"),
            F.when(
                F.schema_of_variant(granted) == "BOOLEAN", granted.try_cast("boolean")
            ).alias("permitted"),
            F.lit("consent").alias("basis"),
            F.col("committed_at").alias("decided_at"),
        )
    )
    channels = F.when(
        normalize_text("channel").isNull(), F.lit(list(CHANNELS))
    ).otherwise(F.array(normalize_text("channel")))
    unsubscribes = marketing.filter(F.col("event_type") == "unsubscribe").select(
        "user_id",
        F.explode(channels),
        F.lit(False),
        F.lit("unsubscribe"),
        "event_timestamp",
    )
    is_unsubscribe = F.col("basis") == "unsubscribe"
    precedence = F.struct(
        is_unsubscribe & F.isnull("decided_at"),
        "decided_at",
        is_unsubscribe,
        ~F.col("permitted"),
    )
    return (
        consents.union(unsubscribes)
        .dropna(subset=["user_id", "channel", "permitted"])
        .groupBy("user_id", "channel")
        .agg(
            F.max_by(F.struct("permitted", "basis", "decided_at"), precedence).alias(
                "decision"
            )
        )
        .select("user_id", "channel", "decision.*")
    )


def consent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consent status and its basis for each customer and channel."""
    return resolve_current_consent(
        *load_all(spark, data_dir, "db_snapshot", "db_changes", "marketing_events")
    )


def _account_identifier(user_id: Column | str) -> Column:
    return F.concat(F.lit("user:"), F.trim(user_id))


def _email_identifier(email: Column | str) -> Column:
    return F.concat(F.lit("email:"), email_key(email))


def _profile_identifier(profile_id: str) -> Column:
    return F.concat(F.lit("profile:"), F.col(profile_id).cast("string"))


def _extract_identifiers(text: str) -> Column:
    accounts, emails = (
        F.regexp_extract_all(text, F.lit(pattern), 1)
        for pattern in (ACCOUNT_IN_TEXT, EMAIL_IN_TEXT)
    )
    return F.array_union(
        F.transform(accounts, _account_identifier),
        F.transform(emails, _email_identifier),
    )


def _identifier_columns_by_table() -> dict[str, tuple[Column, str | None]]:
    """Map each table to its identifier array and, if a row can have multiple identifiers, its row ID column."""
    owner_identifiers = F.array(
        F.coalesce(_account_identifier("user_id"), _email_identifier("email"))
    )
    is_customer = F.col("db_table") == "customers"
    row_user_id = F.when(is_customer, F.col("row_key")).otherwise(
        get_string_field("row_json", "user_id")
    )
    return {
        **dict.fromkeys(
            ("crm_profiles", "shop_orders", "web_events", "marketing_events"),
            (owner_identifiers, None),
        ),
        **dict.fromkeys(
            ("db_snapshot", "db_changes"),
            (F.array(_account_identifier(row_user_id)), None),
        ),
        "mobile_events": (F.array(_account_identifier("user_id")), None),
        "profile_store": (
            F.array(
                F.coalesce(
                    _account_identifier("user_id"),
                    _email_identifier("email_normalized"),
                )
            ),
            None,
        ),
        "lookup_requests": (F.array(_profile_identifier("path_id")), None),
        "match_reviews": (
            F.array(_account_identifier("user_id_a"), _account_identifier("user_id_b")),
            "review_id",
        ),
        "inbound_records": (_extract_identifiers("payload"), "record_id"),
        "inbound_files": (_extract_identifiers("body"), "object_key"),
    }


def _get_deleted_customer_identifiers(
    snapshot: DataFrame, changes: DataFrame, crm: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each deleted customer's account ID and all their historical emails and profile IDs."""
    deleted_customers = (
        filter_by_table(changes, "crm", "customers")
        .groupBy(F.col("row_key").alias("user_id"))
        .agg(
            F.max_by(F.when(F.col("op") == "D", F.col("committed_at")), "seq").alias(
                "deleted_at"
            )
        )
        .dropna()
    )
    versions = filter_by_table(union_all([snapshot, changes]), "crm", "customers")
    identifier_sources = [
        versions.select(
            "row_key",
            F.array(
                _account_identifier("row_key"),
                _email_identifier(get_string_field("row_json", "email")),
            ),
        ),
        crm.select("user_id", F.array(_email_identifier("email"))),
        profiles.select(
            "user_id",
            F.array(
                _email_identifier("email_normalized"), _profile_identifier("profile_id")
            ),
        ),
    ]
    identifiers = union_all(
        df.toDF("user_id", "identifiers") for df in identifier_sources
    )
    return (
        identifiers.select("user_id", F.explode("identifiers").alias("identifier"))
        .distinct()
        .join(deleted_customers, "user_id")
    )


def deleted_customer_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an erasure worklist of remaining row counts per table for each customer deleted in the database.

    Rows match on account ID, falling back to email if they have none. Raw records and files match if either
    identifier occurs anywhere in the text. Lookup requests match on profile ID.
    """
    sources = load_all(
        spark, data_dir, "db_snapshot", "db_changes", "crm_profiles", "profile_store"
    )
    references = union_all(
        load(spark, data_dir, table).select(
            F.lit(table).alias("table_name"),
            (F.col(row_id_col) if row_id_col else F.lit(None))
            .cast("string")
            .alias("row"),
            F.explode(identifiers).alias("identifier"),
        )
        for table, (identifiers, row_id_col) in _identifier_columns_by_table().items()
    )
    reference_counts = materialize(
        references.dropna(subset=["identifier"]).groupBy(*references.columns).count()
    )
    matches = salted_join(
        reference_counts,
        _get_deleted_customer_identifiers(*sources),
        ["identifier"],
        ["row"],
    )
    group_keys = ["user_id", "deleted_at", "table_name"]
    counts = matches.groupBy(*group_keys, "row").agg(
        F.when(F.isnull("row"), F.sum("count")).otherwise(1).alias("rows")
    )
    return counts.groupBy(*group_keys).agg(F.sum("rows").alias("row_count"))
