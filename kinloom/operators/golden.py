"""Golden records: one per email, or per phone for people without an email."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.functions.text import blank_to_null, email_key, nulls_last, phone_key
from kinloom.operators.skew import salted_outer_join, salted_join
from kinloom.operators.standardize import ensure_columns
from kinloom.sources.tables import union_all

HIGH_VALUE_ORDERS = 2
NAME_ORDER = ("user_id", "first_name", "last_name")


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.fillna(dict(defaults))


def with_preferred_contact(stitched: DataFrame) -> DataFrame:
    """Add ``match_email`` and ``match_phone``, preferring CRM values and falling back to web values."""
    return stitched.withColumns(
        {
            "match_email": F.coalesce("crm_email", "web_email"),
            "match_phone": F.coalesce("crm_phone", "web_phone"),
        }
    )


def with_primary_id(
    df: DataFrame, email: str = "match_email", phone: str = "match_phone"
) -> DataFrame:
    """Set ``primary_id`` to the email, falling back to the phone. Blanks count as null to prevent false merges."""
    return df.withColumn(
        "primary_id", F.coalesce(blank_to_null(email), blank_to_null(phone))
    )


def identify(rows: DataFrame) -> DataFrame:
    """Normalize ``email`` and ``phone``, adding them as null if missing, and derive each row's ``primary_id``."""
    normalized = ensure_columns(rows, "email", "phone").withColumns(
        {"email": email_key(), "phone": phone_key()}
    )
    return with_primary_id(normalized, "email", "phone")


def stitch_contacts(crm: DataFrame, clicks: DataFrame) -> DataFrame:
    """Full outer join CRM rows and web events on email, and resolve each pair's contact details and identity."""
    email = F.col("email")
    accounts = identify(crm).select(
        email,
        email.alias("crm_email"),
        F.col("phone").alias("crm_phone"),
        F.col("user_id").alias("crm_user_id"),
    )
    visits = identify(clicks).select(
        email, email.alias("web_email"), F.col("phone").alias("web_phone"), "event_id"
    )
    stitched = salted_outer_join(accounts, visits, "email")
    resolved = fill_missing(
        with_primary_id(with_preferred_contact(stitched)), {"match_phone": ""}
    )
    return resolved.select(
        "crm_user_id", "event_id", "match_email", "match_phone", "primary_id"
    )


def select_surviving_names(order_by: Sequence[str] = NAME_ORDER) -> Column:
    """Aggregate to the first and last name of the identity's first CRM row by ``order_by``, even if they are null."""
    sort_key = F.when(F.col("from_crm"), F.struct(*nulls_last(*order_by)))
    return F.min_by(F.struct("first_name", "last_name"), sort_key).alias("names")


def collect_contacts() -> list[Column]:
    """Return aggregates that collect an identity's distinct emails and phones into sorted arrays."""
    return [
        F.sort_array(F.collect_set(name)).alias(f"{name}s")
        for name in ("email", "phone")
    ]


def build_account_bridge(crm: DataFrame) -> DataFrame:
    """Build the bridge table of distinct account and identity pairs used to join orders to golden records."""
    return identify(crm).select("user_id", "primary_id").dropna().distinct()


def map_orders_to_identities(orders: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join orders to the account bridge, returning a ``primary_id`` and ``order_id`` for each match."""
    user_orders = orders.select("user_id", "order_id").dropna(subset=["user_id"])
    return salted_join(user_orders, bridge, ["user_id"], ["order_id"]).select(
        "primary_id", "order_id"
    )


def collect_orders(orders: DataFrame, bridge: DataFrame) -> DataFrame:
    """Collect each identity's order ids into a sorted array."""
    order_ids = F.sort_array(F.collect_list("order_id")).alias("orders")
    return map_orders_to_identities(orders, bridge).groupBy("primary_id").agg(order_ids)


def attach_orders(golden: DataFrame, orders: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add the ``orders`` array, which is null for an identity without orders."""
    return golden.join(collect_orders(orders, bridge), "primary_id", "left")


def build_golden_records(
    crm: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Merge cleaned CRM rows and web events into one record per identity, with its orders.

    Rows that would match in a join on email already share an identity, so both inputs are unioned
    and aggregated. A hot email key then produces one row per task rather than events times CRM rows.
    """
    crm = ensure_columns(crm, *NAME_ORDER)
    contact_cols = ["primary_id", "email", "phone"]
    accounts = identify(crm).select(
        *contact_cols, *NAME_ORDER, F.lit(True).alias("from_crm")
    )
    visitors = identify(clicks).select(*contact_cols).distinct()
    identities = (
        union_all([accounts, visitors])
        .filter(F.isnotnull("primary_id"))
        .groupBy("primary_id")
        .agg(select_surviving_names(), *collect_contacts())
        .select("primary_id", "names.*", "emails", "phones")
    )
    return attach_orders(identities, orders, build_account_bridge(crm))


def unresolved_rows(rows: DataFrame) -> DataFrame:
    """Return the full source rows that have neither an email nor a phone, and therefore no golden record."""
    keys = (
        key_fn()
        for name, key_fn in (("email", email_key), ("phone", phone_key))
        if name in rows.columns
    )
    return rows.filter(F.coalesce(*keys, F.lit(None)).isNull())


def flag_high_value(golden: DataFrame, threshold: int = HIGH_VALUE_ORDERS) -> DataFrame:
    """Flag identities with more than ``threshold`` orders of any status."""
    return golden.withColumn(
        "high_value_flag", F.coalesce(F.array_size("orders") > threshold, F.lit(False))
    )
