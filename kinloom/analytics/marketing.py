"""Marketing audience exports, campaign metrics and consent compliance checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.text import email_key
from kinloom.functions.times import DAY, add_seconds
from kinloom.operators.activity import current_orders, is_click, is_send
from kinloom.operators.golden import HIGH_VALUE_ORDERS
from kinloom.operators.ordering import asof_join
from kinloom.operators.skew import is_hot_key, salted_join
from kinloom.sources.tables import load, load_all, union_all
from kinloom.sources.workspace import new_folder
from kinloom.sources.zones import write_zone


def _filter_unsubscribes(marketing: DataFrame) -> DataFrame:
    return marketing.filter(F.col("event_type") == "unsubscribe")


def high_value_audience(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    more_than: int = HIGH_VALUE_ORDERS,
) -> DataFrame:
    """Export the emails of high-value customers, excluding anyone who unsubscribed by email or account."""
    crm, orders, marketing = load_all(
        spark, data_dir, "crm_profiles", "shop_orders", "marketing_events"
    )
    user_id = F.trim("user_id").alias("user_id")
    email = email_key().alias("email")
    opt_outs = _filter_unsubscribes(marketing)
    account_activity = union_all(
        [orders.select(user_id, "order_id"), opt_outs.select(user_id, "event_type")]
    )
    account_counts = account_activity.groupBy("user_id").agg(
        F.count("order_id").alias("orders"), F.count("event_type").alias("opt_outs")
    )
    account_emails = crm.select(email, user_id).dropna()
    audience = (
        salted_join(
            account_emails.distinct(),
            account_counts,
            ["user_id"],
            ["email"],
            "left",
            keys_from=account_emails,
        )
        .groupBy("email")
        .agg(
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
            F.sum("orders").alias("order_count"),
            F.sum("opt_outs").alias("opt_outs"),
        )
        .filter((F.col("order_count") > more_than) & (F.col("opt_outs") == 0))
        .join(opt_outs.select(email).distinct(), "email", "left_anti")
    )
    return write_zone(
        audience.drop("opt_outs"), output or new_folder(spark, "audience")
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate send, reach, open, click and unsubscribe metrics per campaign."""
    marketing = load(spark, data_dir, "marketing_events")
    metric_conditions = {
        "recipients": is_send(),
        "openers": F.col("event_type") == "email_open",
        "clickers": is_click(),
        "unsubscribers": F.col("event_type") == "unsubscribe",
    }
    user_flags = marketing.groupBy("campaign_id", "user_id").agg(
        *(
            F.bool_or(condition & F.isnotnull("user_id")).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    sends = marketing.filter(is_send()).select("campaign_id", "event_id").distinct()
    return (
        union_all([user_flags, sends])
        .groupBy("campaign_id")
        .agg(
            F.count("event_id").alias("send_count"),
            *(F.count_if(name).alias(name) for name in metric_conditions),
            F.try_divide(
                F.count_if(F.col("recipients") & F.col("clickers")),
                F.count_if("recipients"),
            ).alias("click_rate"),
        )
    )


def last_click_attribution(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Attribute each order to the campaign its customer last clicked within the preceding ``window_days``."""
    orders, marketing = load_all(spark, data_dir, "shop_orders", "marketing_events")
    latest_orders = current_orders(orders).select(
        "order_id", "user_id", "total_amount", "order_date"
    )
    clicks = marketing.filter(is_click() & F.isnotnull("campaign_id")).select(
        "user_id",
        F.col("event_timestamp").alias("at"),
        F.col("campaign_id").alias("value"),
    )
    click = F.when(
        add_seconds("earlier.at", window_days * DAY) >= F.col("order_date"),
        F.col("earlier"),
    )
    is_hot_user = is_hot_key(union_all([orders, clicks]), ["user_id"])
    return asof_join(
        latest_orders, clicks, "user_id", "order_date", is_hot_user
    ).select(
        "order_id",
        "user_id",
        "total_amount",
        click["value"].alias("campaign_id"),
        click["at"].alias("clicked_at"),
    )


def sends_after_unsubscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who were sent messages after unsubscribing."""
    marketing = load(spark, data_dir, "marketing_events").dropna(
        subset=["user_id", "event_timestamp"]
    )
    opt_outs = (
        _filter_unsubscribes(marketing)
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("unsubscribed_at"))
    )
    return (
        salted_join(marketing.filter(is_send()), opt_outs, ["user_id"], ["event_id"])
        .filter(F.col("event_timestamp") > F.col("unsubscribed_at"))
        .groupBy("user_id", "unsubscribed_at")
        .agg(
            F.count_distinct("event_id").alias("send_count"),
            F.max("event_timestamp").alias("last_sent_at"),
            F.sort_array(F.collect_set("campaign_id")).alias("campaign_ids"),
        )
    )
