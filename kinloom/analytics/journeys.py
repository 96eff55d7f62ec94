"""Customer journey reports: web sessions, purchase funnels and abandoned carts."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.text import nulls_last
from kinloom.functions.times import DAY, MINUTE, utc_midnight, add_seconds, utc_date
from kinloom.operators.activity import ordered_products, product_events
from kinloom.operators.ordering import asof_join
from kinloom.operators.skew import (
    explode_salts,
    is_hot_key,
    salt,
    salted_join,
    salts_per_key,
)
from kinloom.sources.tables import RUN_DATE, load, load_all
from kinloom.sources.workspace import materialize

# Funnel steps in order, mapping each output column to its event type.
FUNNEL = {
    "viewed": "product_view",
    "carted": "add_to_cart",
    "checked_out": "checkout",
    "purchased": "purchase",
}


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each web session's user, time range, landing page and whether it included a purchase."""

    def earliest_non_null(name: str) -> Column:
        return F.min(
            F.when(F.isnotnull(name), F.struct(*nulls_last("event_timestamp"), name))
        )

    web = load(spark, data_dir, "web_events")
    session_users = web.groupBy("session_id", "user_id").agg(
        earliest_non_null("page_url").alias("landing"),
        F.min("event_timestamp").alias("event_timestamp"),
        F.max("event_timestamp").alias("ended_at"),
        F.bool_or(F.col("event_type") == "purchase").alias("purchased"),
    )
    sessions = session_users.groupBy("session_id").agg(
        earliest_non_null("user_id")["user_id"].alias("user_id"),
        F.count("user_id").alias("user_count"),
        F.min("event_timestamp").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min("landing")["page_url"].alias("landing_url"),
        F.bool_or("purchased").alias("purchased"),
    )
    event_counts = web.groupBy("session_id").agg(
        F.count_distinct("event_id").alias("event_count")
    )
    return sessions.join(event_counts, "session_id").select(
        "session_id",
        "user_id",
        "user_count",
        "started_at",
        "ended_at",
        "event_count",
        "landing_url",
        "purchased",
    )


def backfill_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each anonymous web event to the last known user in its session, falling back to the next one."""
    web = load(spark, data_dir, "web_events")
    anonymous = (
        web.filter(F.isnull("user_id"))
        .select("event_id", "session_id", "event_timestamp")
        .distinct()
    )
    identified = web.filter(F.isnotnull("user_id")).select(
        "session_id",
        F.col("event_timestamp").alias("at"),
        F.col("user_id").alias("value"),
    )
    basis = (
        F.when(F.isnotnull("earlier"), "earlier")
        .when(F.isnotnull("later"), "later")
        .otherwise("none")
    )
    is_hot = is_hot_key(web, ["session_id"])
    return asof_join(
        anonymous, identified, "session_id", "event_timestamp", is_hot, 10 * MINUTE
    ).select(
        *anonymous.columns,
        F.coalesce("earlier.value", "later.value").alias("resolved_user_id"),
        basis.alias("basis")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel step (product view, cart, checkout, purchase) by entry date."""
    web = load(spark, data_dir, "web_events").select(
        "session_id", "event_type", "event_timestamp"
    )
    web = materialize(
        web.filter(
            F.isnotnull("event_timestamp") & F.col("event_type").isin(*FUNNEL.values())
        )
    )
    num_salts = salts_per_key(web, ["session_id"])
    event_time = F.col("event_timestamp")

    def get_salted_events(step: str) -> DataFrame:
        return web.filter(F.col("event_type") == FUNNEL[step]).withColumn(
            "salt", salt(["event_timestamp"], num_salts)
        )

    sessions = (
        get_salted_events("viewed")
        .groupBy("session_id")
        .agg(F.min(event_time).alias("viewed"))
    )
    for prev_step, step in pairwise(FUNNEL):
        salted_sessions = sessions.withColumn("salt", explode_salts(num_salts))
        joined = salted_sessions.join(
            get_salted_events(step), ["session_id", "salt"], "left"
        )
        sessions = joined.groupBy(*sessions.columns).agg(
            F.min(F.when(event_time >= F.col(prev_step), event_time)).alias(step)
        )
    return sessions.groupBy(utc_date("viewed").alias("entry_date")).agg(
        *(F.count(step).alias(step) for step in FUNNEL)
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find products that a customer last added to a cart over a day ago and did not order within 24 hours."""
    web, mobile, orders = load_all(
        spark, data_dir, "web_events", "mobile_events", "shop_orders"
    )
    key_cols = ["user_id", "product_id"]
    carts = materialize(
        product_events(web, mobile, "add_to_cart")
        .filter(F.isnotnull("event_timestamp"))
        .groupBy(*key_cols)
        .agg(
            F.max("event_timestamp").alias("added_at"),
            F.count_distinct("event_id").alias("add_count"),
        )
        .filter(F.col("added_at") < utc_midnight(run_date - timedelta(days=1)))
    )
    cancelled_ids = (
        orders.filter(F.col("status") == "cancelled").select("order_id").distinct()
    )
    order_lines = ordered_products(orders)
    uncancelled_lines = salted_join(
        order_lines,
        cancelled_ids,
        ["order_id"],
        order_lines.columns,
        "left_anti",
        keys_from=orders,
    )
    within_one_day = F.col("order_date").between(
        F.col("added_at"), add_seconds("added_at", DAY)
    )
    purchased = (
        salted_join(
            uncancelled_lines, carts, key_cols, ["order_id"], keys_from=order_lines
        )
        .filter(within_one_day)
        .select(*key_cols)
        .distinct()
    )
    return carts.join(purchased, key_cols, "left_anti")
