"""Customer-level reports across all sources."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom.functions.text import (
    blank_to_null,
    email_key,
    normalize_text,
    normalize_name,
    phone_key,
)
from kinloom.functions.times import HOUR, utc_midnight, time_bucket, utc_date, utc_month
from kinloom.operators.activity import (
    current_orders,
    latest_non_null,
    ordered_products,
    product_events,
    union_touchpoints,
)
from kinloom.operators.ordering import asof_join, sequence_rows, add_prefix_sum
from kinloom.operators.skew import is_hot_key
from kinloom.sources.tables import EVENT_TABLES, RUN_DATE, load, load_all, union_all
from kinloom.sources.workspace import materialize

RFM_GRADES = 5


def latest_known_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with the latest non-null, non-blank value of each attribute."""
    attributes = {
        "first_name": blank_to_null(normalize_name("first_name")),
        "last_name": blank_to_null(normalize_name("last_name")),
        "email": email_key(),
        "phone": phone_key(),
        "loyalty_tier": normalize_text("loyalty_tier"),
    }
    return (
        load(spark, data_dir, "crm_profiles")
        .withColumns(attributes)
        .groupBy("user_id")
        .agg(
            *(latest_non_null(F.col(name)).alias(name) for name in attributes),
            F.max("updated_at").alias("last_updated"),
            F.count("*").alias("row_count"),
        )
    )


def count_distinct_per_user(
    df: DataFrame, seen_at: Column | None = None, **counted: str
) -> DataFrame:
    """Return the distinct count of each ``counted`` column and the latest ``seen_at`` per user.

    Deduplication shuffles by user and value, which spreads a hot user key across all tasks.
    """
    values = df.filter(F.isnotnull("user_id")).select(
        "user_id",
        F.lit(seen_at).cast("timestamp").alias("seen_at"),
        F.posexplode(F.array(*counted.values())).alias("index", "value"),
    )
    return (
        values.groupBy("user_id", "index", "value")
        .agg(F.max("seen_at").alias("seen_at"))
        .groupBy("user_id")
        .agg(
            *(
                F.count(F.when(F.col("index") == index, F.col("value"))).alias(name)
                for index, name in enumerate(counted)
            ),
            F.max("seen_at").alias("seen_at"),
        )
    )


def total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def aggregate_per_account(
    crm: DataFrame, facts: list[DataFrame], *measures: Column
) -> DataFrame:
    """Aggregate user facts into one row per CRM account, using one shuffle instead of a join per fact table."""
    combined = union_all([crm.select("user_id", F.lit(True).alias("in_crm")), *facts])
    return (
        combined.groupBy("user_id")
        .agg(F.bool_or("in_crm").alias("in_crm"), *measures)
        .filter("in_crm")
        .drop("in_crm")
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and web, mobile and marketing activity in one row per account."""
    crm, orders, web, mobile, marketing = load_all(
        spark, data_dir, "crm_profiles", "shop_orders", *EVENT_TABLES.values()
    )
    event_time = F.col("event_timestamp")
    facts = [
        current_orders(orders).select(
            "user_id",
            F.lit(1).alias("order_count"),
            F.col("total_amount").alias("total_spend"),
            "order_date",
        ),
        count_distinct_per_user(
            web, event_time, web_count="event_id", session_count="session_id"
        ),
        count_distinct_per_user(
            mobile, event_time, mobile_count="event_id", device_count="device_id"
        ),
        count_distinct_per_user(marketing, marketing_count="event_id"),
    ]
    return aggregate_per_account(
        crm,
        facts,
        total("order_count"),
        total("total_spend"),
        F.max("order_date").alias("last_order_at"),
        *(
            total(f"{name}_count")
            for name in ("web", "mobile", "marketing", "session", "device")
        ),
        F.max("seen_at").alias("last_seen_at"),
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's orders and web, mobile and marketing events into a numbered timeline."""
    events = {
        source: load(spark, data_dir, table) for source, table in EVENT_TABLES.items()
    }
    touchpoints = union_touchpoints(
        load(spark, data_dir, "shop_orders"), **events
    ).dropna(subset=["user_id", "occurred_at"])
    event_cols = ["occurred_at", "source_name", "source_id", "activity"]
    order_cols = [F.asc_nulls_last(name) for name in event_cols]
    is_hot = is_hot_key(touchpoints, ["user_id"])
    hour_bucket = time_bucket("occurred_at", HOUR)
    sequenced = sequence_rows(
        touchpoints.distinct(),
        ["user_id"],
        order_cols,
        F.col("occurred_at"),
        is_hot,
        hour_bucket,
    )
    return sequenced.select(
        "user_id", "position", *event_cols, F.col("previous").alias("previous_at")
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, based on the share of buyers ranked lower.

    Exact ranks are computed over each measure's distinct values. Only the lower threshold of each
    score, at most 15 values, is collected to the driver to score the buyers.
    """
    orders = current_orders(load(spark, data_dir, "shop_orders"))
    amount_cents = (F.col("total_amount").cast("decimal(20,2)") * 100).cast("long")
    buyers = materialize(
        orders.filter(
            F.isnotnull("user_id") & (F.col("order_date") < utc_midnight(run_date))
        )
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(run_date), utc_date(F.max("order_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.coalesce(F.sum(amount_cents), F.lit(0)).alias("spend_cents"),
        )
    )
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend_cents"),
    }
    num_buyers = max(buyers.count(), 1)
    values = buyers.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "merit")
    )
    ranked = add_prefix_sum(
        values.groupBy("measure", "merit").count(),
        [F.asc("measure"), F.asc("merit")],
        "count",
        "before",
    )
    num_ranked_lower = F.col("before") - F.col("measure").cast("long") * num_buyers
    score = (
        F.call_function("div", num_ranked_lower * RFM_GRADES, F.lit(num_buyers)) + 1
    ).alias("score")
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("merit").alias("begins")).collect()
    )

    def score_measure(index: int, value: Column) -> Column:
        candidate_scores = [
            F.when(value >= row.begins, row.score)
            for row in thresholds
            if row.measure == index
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return buyers.withColumns(
        {
            name: score_measure(index, value)
            for index, (name, value) in enumerate(measures.items())
        }
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each sign-up cohort, starting with its sign-up month."""
    crm, orders, web, mobile = load_all(
        spark, data_dir, "crm_profiles", "shop_orders", "web_events", "mobile_events"
    )
    accounts = (
        crm.groupBy("user_id")
        .agg(utc_month(F.min("created_at")).alias("cohort_month"))
        .dropna()
    )
    activity = union_touchpoints(orders, web=web, mobile=mobile).select(
        "user_id", utc_month("occurred_at").alias("month")
    )
    cohort_sizes = accounts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    return (
        activity.dropna()
        .distinct()
        .join(accounts, "user_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its buyer's loyalty tier as of the order time."""
    orders, crm = load_all(spark, data_dir, "shop_orders", "crm_profiles")
    distinct_orders = orders.select("order_id", "user_id", "order_date").distinct()
    effective_at = F.coalesce("updated_at", "created_at").alias("at")
    tiers = crm.select(
        "user_id", effective_at, normalize_text("loyalty_tier").alias("value")
    )
    is_hot = is_hot_key(union_all([orders, tiers]), ["user_id"])
    return asof_join(distinct_orders, tiers, "user_id", "order_date", is_hot).select(
        *distinct_orders.columns,
        F.col("earlier.value").alias("loyalty_tier"),
        F.col("earlier.at").alias("tier_as_of"),
    )


def customer_top_products(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each customer's top products, ranked by orders, then cart additions, then views."""
    web, mobile, orders = load_all(
        spark, data_dir, "web_events", "mobile_events", "shop_orders"
    )
    key_cols = ["user_id", "product_id"]
    count_cols = {
        "order_count": "order",
        "cart_count": "add_to_cart",
        "view_count": "product_view",
    }
    browse_events = product_events(web, mobile, "add_to_cart", "product_view").select(
        *key_cols, "event_type", "event_id"
    )
    order_events = ordered_products(orders).select(
        *key_cols, F.lit("order"), "order_id"
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        *map(F.desc, count_cols), "product_id"
    )
    return (
        browse_events.union(order_events)
        .distinct()
        .groupBy(*key_cols)
        .agg(
            *(
                F.count_if(F.col("event_type") == event_type).alias(name)
                for name, event_type in count_cols.items()
            )
        )
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
            *count_cols,
        )
        .filter(F.col("position") <= top)
    )
