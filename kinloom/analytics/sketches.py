"""Approximate metrics from fixed-size sketches, merged across tasks without shuffling raw events."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.text import blank_to_null
from kinloom.functions.times import utc_date, utc_month
from kinloom.operators.skew import is_frequent
from kinloom.sources.tables import EVENT_TABLES, load, load_all, union_all
from kinloom.sources.workspace import get_observed_metric

# Sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
OVERLAP_BITS = 16

# Overlap sketches are large, so merge partial sketches in two stages rather than in a single task.
MERGE_BRANCHES = 256

QUANTILES = {"p50_lag_us": 0.5, "p95_lag_us": 0.95, "p99_lag_us": 0.99}
QUANTILE_ACCURACY = 2_000


def approx_active_users(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate daily and trailing-window active users across web and mobile, using one HLL sketch per day."""
    events = union_all(
        df.select("user_id", utc_date("event_timestamp").alias("day"))
        for df in load_all(spark, data_dir, "web_events", "mobile_events")
    )
    daily_sketches = (
        events.dropna()
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
        )
    )
    window_end_date = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    is_activity_date = F.col("day") == F.col("activity_date")
    return (
        daily_sketches.withColumn("activity_date", window_end_date)
        .groupBy("activity_date")
        .agg(
            F.max(F.when(is_activity_date, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_activity_date, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("monthly_users"),
        )
        .filter(F.isnotnull("row_count"))
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the account overlap between each pair of sources, using one theta sketch per source."""
    tables = {"crm": "crm_profiles", "orders": "shop_orders", **EVENT_TABLES}
    user_hashes = union_all(
        load(spark, data_dir, table)
        .filter(F.isnotnull("user_id"))
        .select(F.xxhash64("user_id").alias(source))
        for source, table in tables.items()
    )
    sketches = (
        user_hashes.withColumn("branch", F.spark_partition_id() % MERGE_BRANCHES)
        .groupBy("branch")
        .agg(
            *(
                F.theta_sketch_agg(source, OVERLAP_BITS).alias(source)
                for source in tables
            )
        )
        .agg(
            *(
                F.theta_union_agg(source, OVERLAP_BITS).alias(source)
                for source in tables
            )
        )
    )

    def estimate_overlap(a: str, b: str) -> Column:
        count_a = F.theta_sketch_estimate(a)
        count_b = F.theta_sketch_estimate(b)
        return F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            count_a.alias("users_a"),
            count_b.alias("users_b"),
            F.theta_sketch_estimate(F.theta_union(a, b, OVERLAP_BITS)).alias(
                "users_either"
            ),
            F.least(
                F.theta_sketch_estimate(F.theta_intersection(a, b)), count_a, count_b
            ).alias("users_both"),
        )

    return sketches.select(
        F.inline(
            F.array(
                *(estimate_overlap(a, b) for a, b in combinations(sorted(tables), 2))
            )
        )
    )


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ingestion lag per source and ingestion month."""
    lags = union_all(
        load(spark, data_dir, table).select(
            F.lit(source).alias("source_name"),
            utc_month("ingestion_timestamp").alias("arrival_month"),
            (
                F.unix_micros("ingestion_timestamp")
                - F.unix_micros(
                    "order_date" if source == "orders" else "event_timestamp"
                )
            ).alias("lag"),
        )
        for source, table in {**EVENT_TABLES, "orders": "shop_orders"}.items()
    )
    quantiles = F.percentile_approx("lag", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lags.dropna()
        .groupBy("source_name", "arrival_month")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("lag").alias("max_lag_us"),
        )
    )


def hot_stream_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Return partition keys that account for at least one in ``one_in`` rows of the shared event stream.

    A frequent-items sketch selects at most ``2 * one_in`` candidates with no false negatives. A second
    pass counts only those candidates, which avoids shuffling the many keys that occur once.
    """
    key = F.coalesce(blank_to_null("user_id"), blank_to_null("event_id")).alias(
        "partition_key"
    )
    keys = union_all(
        df.select(key)
        for df in load_all(spark, data_dir, "web_events", "mobile_events")
    ).dropna()
    observation = Observation()
    observed_keys = keys.observe(observation, F.count("*"))
    is_candidate = is_frequent(observed_keys, ["partition_key"], 2 * one_in)
    total_rows = F.lit(get_observed_metric(observation)).cast("long")
    return (
        keys.filter(is_candidate)
        .groupBy("partition_key")
        .agg(F.count("*").alias("estimated_rows"), total_rows.alias("total_rows"))
        .filter(F.col("estimated_rows") * one_in >= total_rows)
    )
