"""Shared definitions of customer activity: orders, clicks and product events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.functions.json_values import get_string_field
from kinloom.operators.ordering import get_max_row_per_key
from kinloom.sources.tables import union_all

# Placeholder sent by devices that mask their real id.
MASKED_DEVICE_ID = "device-000000000000"

# Sort keys for selecting an order's latest exported state; all but the first are tie-breakers.
ORDER_STATE_COLUMNS = (
    "ingestion_timestamp",
    "status",
    "total_amount",
    "order_date",
    "user_id",
)


def is_click() -> Column:
    return F.col("event_type").isin("email_click", "sms_click")


def is_send() -> Column:
    return F.col("event_type").isin("email_sent", "sms_sent")


def current_orders(orders: DataFrame) -> DataFrame:
    """Return each order's latest exported state, excluding orders whose latest status is cancelled."""
    latest = get_max_row_per_key(
        orders.select("order_id", *ORDER_STATE_COLUMNS),
        ["order_id"],
        ORDER_STATE_COLUMNS,
    )
    return latest.filter(~F.col("status").eqNullSafe("cancelled"))


def product_events(web: DataFrame, mobile: DataFrame, *event_types: str) -> DataFrame:
    """Return signed-in web and mobile events of the given types whose properties include a product id."""
    product_id = get_string_field("properties", "product_id")
    event_filter = F.col("event_type").isin(*event_types) & F.isnotnull("user_id")
    non_null_product_id = F.explode(F.array_compact(F.array(product_id))).alias(
        "product_id"
    )
    return union_all(
        events.filter(event_filter).select(
            "user_id", non_null_product_id, "event_id", "event_type", "event_timestamp"
        )
        for events in (web, mobile)
    )


def ordered_products(orders: DataFrame) -> DataFrame:
    """Explode each order row with a non-null ``user_id`` into one row per distinct product."""
    products = F.explode(F.array_distinct(F.array_compact("items.product_id"))).alias(
        "product_id"
    )
    return orders.filter(F.isnotnull("user_id")).select(
        "user_id", products, "order_id", "order_date"
    )


def union_touchpoints(orders: DataFrame, **events: DataFrame) -> DataFrame:
    """Union orders and the named event tables into a common schema, keeping duplicates."""

    def to_touchpoints(
        df: DataFrame, source: str, time_column: str, id_column: str, activity: Column
    ) -> DataFrame:
        return df.select(
            "user_id",
            F.col(time_column).alias("occurred_at"),
            F.lit(source).alias("source_name"),
            F.col(id_column).alias("source_id"),
            activity.alias("activity"),
        )

    event_dfs = (
        to_touchpoints(df, name, "event_timestamp", "event_id", F.col("event_type"))
        for name, df in events.items()
    )
    return union_all(
        [
            to_touchpoints(orders, "orders", "order_date", "order_id", F.lit("order")),
            *event_dfs,
        ]
    )


def latest_non_null(value: Column, time_column: str = "updated_at") -> Column:
    """Aggregate to the latest non-null value. Null timestamps count as oldest; ties resolve to the lowest value."""
    sort_key = F.struct(F.isnull(time_column), -F.unix_micros(time_column), value)
    return F.min_by(value, F.when(value.isNotNull(), sort_key))
