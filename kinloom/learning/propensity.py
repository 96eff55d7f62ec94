"""Propensity scores for customers becoming high-value or churning.

To avoid leakage, models must not use data from the cutoff onwards. Training uses an earlier split
date: features come from activity before that date, and labels from between it and the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.times import utc_date
from kinloom.learning.logistic import LogisticModel
from kinloom.operators.activity import union_touchpoints
from kinloom.operators.golden import HIGH_VALUE_ORDERS
from kinloom.sources.tables import RUN_DATE, load_all
from kinloom.sources.workspace import materialize

CHANNELS = ("orders", "web", "mobile")
FEATURES = (
    *(f"{channel}_days" for channel in CHANNELS),
    "recent_days",
    "silence",
    "tenure",
)
RECENT_DAYS = 30


def aggregate_daily_activity(
    orders: DataFrame, web: DataFrame, mobile: DataFrame
) -> DataFrame:
    """Materialize one row per user, channel and active day, which bounds the number of rows per user."""
    activity = union_touchpoints(orders, web=web, mobile=mobile).dropna(
        subset=["user_id", "occurred_at"]
    )
    days = activity.groupBy(
        "user_id", "source_name", utc_date("occurred_at").alias("day")
    )
    return materialize(days.agg(F.max("occurred_at").alias("last_at")))


def build_behaviour_features(
    days: DataFrame, since: date, as_of: date, until: date
) -> DataFrame:
    """Compute ``FEATURES`` for each user active before ``as_of``, and whether they ``returned`` before ``until``.

    Channel counts are normalized by the length of the history from ``since``, so models generalize to longer histories.
    """
    is_past = F.col("day") < F.lit(as_of)
    age_days = F.datediff(F.lit(as_of), "day")
    history_days = max((as_of - since).days, 1)
    rates = (
        F.log1p(
            F.count_if(is_past & (F.col("source_name") == channel))
            * (RECENT_DAYS / history_days)
        ).alias(f"{channel}_days")
        for channel in CHANNELS
    )
    return (
        days.filter(F.col("day") < F.lit(until))
        .groupBy("user_id")
        .agg(
            *rates,
            F.log1p(F.count_if(is_past & (age_days <= RECENT_DAYS))).alias(
                "recent_days"
            ),
            F.log(F.min(F.when(is_past, age_days))).alias("silence"),
            (F.max(F.when(is_past, age_days)) / history_days).alias("tenure"),
            F.max(F.when(is_past, F.col("last_at"))).alias("last_active_at"),
            F.bool_or(~is_past).alias("returned"),
        )
        .filter(F.isnotnull("last_active_at"))
    )


def _history(days: DataFrame, cutoff: date, until: date) -> tuple[date, date]:
    """Return the history start and training split dates. The split is one horizon back, at most half the history."""
    since = (
        days.filter(F.col("day") < F.lit(cutoff)).agg(F.min("day")).first()[0] or cutoff
    )
    return since, cutoff - timedelta(
        days=min((until - cutoff).days, (cutoff - since).days // 2)
    )


def _with_order_count(
    users: DataFrame, orders: DataFrame, start: date, end: date
) -> DataFrame:
    day = utc_date("order_date")
    orders_in_range = orders.filter((day >= F.lit(start)) & (day < F.lit(end)))
    counts = orders_in_range.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    return users.join(counts, "user_id", "left").fillna({"order_count": 0})


def predict_high_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 4, 1),
    until: date = RUN_DATE,
) -> DataFrame:
    """Return each customer's probability of placing more than two orders after the cutoff, and the actual outcome."""
    orders, web, mobile = load_all(
        spark, data_dir, "shop_orders", "web_events", "mobile_events"
    )
    days = aggregate_daily_activity(orders, web, mobile)
    since, split_date = _history(days, cutoff, until)
    # The training label window may be shorter than the prediction horizon, so prorate the order threshold.
    on_pace = F.col("order_count") >= (HIGH_VALUE_ORDERS + 1) * (
        (cutoff - split_date) / (until - cutoff)
    )
    examples = _with_order_count(
        build_behaviour_features(days, since, split_date, cutoff),
        orders,
        split_date,
        cutoff,
    )
    model = LogisticModel.fit(
        materialize(examples.withColumn("on_pace", on_pace)), FEATURES, "on_pace"
    )
    return _with_order_count(
        build_behaviour_features(days, since, cutoff, cutoff), orders, cutoff, until
    ).select(
        "user_id",
        model.probability().alias("high_value_score"),
        (F.col("order_count") > HIGH_VALUE_ORDERS).alias("became_high_value"),
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 5, 1),
    until: date = RUN_DATE,
) -> DataFrame:
    """Return each customer's probability of being inactive on all channels after the cutoff, and the actual outcome."""
    days = aggregate_daily_activity(
        *load_all(spark, data_dir, "shop_orders", "web_events", "mobile_events")
    )
    since, split_date = _history(days, cutoff, until)
    churned = (~F.col("returned")).alias("churned")
    examples = materialize(
        build_behaviour_features(days, since, split_date, cutoff).select(
            *FEATURES, churned
        )
    )
    score = (
        LogisticModel.fit(examples, FEATURES, "churned")
        .probability()
        .alias("churn_score")
    )
    return build_behaviour_features(days, since, cutoff, until).select(
        "user_id", "last_active_at", score, churned
    )
