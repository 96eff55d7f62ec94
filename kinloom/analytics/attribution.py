"""Markov chain attribution: measure each campaign's contribution to conversions by its removal effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.times import HOUR, time_bucket
from kinloom.operators.activity import is_click
from kinloom.operators.ordering import sequence_rows
from kinloom.operators.skew import (
    explode_salts,
    is_hot_key,
    salt,
    salted_join,
    salts_per_key,
)
from kinloom.sources.tables import load_all
from kinloom.sources.workspace import materialize, materialize_counted

TOLERANCE = 1e-13
MOVES_PER_CHECKPOINT = 4


def count_journey_transitions(marketing: DataFrame, orders: DataFrame) -> DataFrame:
    """Count campaign transitions in all click journeys up to each user's first order.

    Returns one row per ``campaign_id`` and ``next_campaign`` (null at the end of a journey), with
    counts of transitions (``steps``), journey starts (``firsts``) and ``conversions``.
    """
    clicks = (
        marketing.filter(is_click())
        .select("user_id", "event_timestamp", "campaign_id")
        .dropna()
    )
    first_orders = orders.groupBy("user_id").agg(
        F.min("order_date").alias("converted_at")
    )
    order_cols = ["event_timestamp", "campaign_id"]
    touchpoints = salted_join(
        clicks.distinct(),
        first_orders,
        ["user_id"],
        order_cols,
        "left",
        keys_from=clicks,
    )
    touchpoints = touchpoints.filter(
        F.isnull("converted_at") | (F.col("event_timestamp") <= F.col("converted_at"))
    )
    is_hot = is_hot_key(clicks, ["user_id"])
    hour_bucket = time_bucket("event_timestamp", HOUR)
    return (
        sequence_rows(
            touchpoints,
            ["user_id"],
            order_cols,
            F.struct(*order_cols),
            is_hot,
            hour_bucket,
        )
        .groupBy("campaign_id", F.col("next.campaign_id").alias("next_campaign"))
        .agg(
            F.count("*").alias("steps"),
            F.count_if(F.isnull("previous")).alias("firsts"),
            F.count_if(F.isnull("next") & F.isnotnull("converted_at")).alias(
                "conversions"
            ),
        )
    )


def _expected_rewards(transitions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Compute the expected ``total`` reward per ``goal`` for a random walk starting at each campaign.

    Iterates over ``transitions``, summing increasingly long paths until no value grows by more than ``TOLERANCE``.
    """
    num_salts = salts_per_key(transitions, ["next_campaign"])
    transitions = transitions.withColumn("salt", salt(["campaign_id"], num_salts))
    immediate_rewards = rewards.select(
        "goal", "campaign_id", F.col("reward").alias("total")
    )
    values = immediate_rewards.withColumn("added", F.col("total"))
    unconverged = True
    while unconverged:
        for _ in range(MOVES_PER_CHECKPOINT):
            next_values = values.withColumnRenamed(
                "campaign_id", "next_campaign"
            ).withColumn("salt", explode_salts(num_salts))
            future_rewards = next_values.join(
                transitions, ["next_campaign", "salt"]
            ).selectExpr(
                "goal",
                "campaign_id",
                "chance * total AS total",
                "chance * added AS added",
            )
            grouped = future_rewards.union(
                immediate_rewards.withColumn("added", F.lit(0.0))
            ).groupBy("goal", "campaign_id")
            values = grouped.agg(
                F.sum("total").alias("total"), F.sum("added").alias("added")
            )
        values, unconverged = materialize_counted(values, F.col("added") > TOLERANCE)
    return values.drop("added")


def compute_removal_effects(transition_counts: DataFrame) -> DataFrame:
    """Compute the baseline conversion probability and the probability with each campaign removed.

    Removing a campaign loses the paths that reach it and would go on to convert. A chain fitted to
    complete journeys reproduces their visit and conversion rates. The probability of reaching a campaign
    is therefore its visits per journey divided by its expected visits once reached.

    The transition counts stay distributed throughout. Consecutive clicks on one campaign (self-loops)
    count as one visit, which preserves all hitting probabilities and speeds up convergence.
    """
    transition_counts = materialize(transition_counts)
    num_journeys, num_conversions = transition_counts.agg(
        F.sum("firsts"), F.sum("conversions")
    ).first()
    exits_campaign = ~F.col("next_campaign").eqNullSafe(F.col("campaign_id"))
    campaigns = materialize(
        transition_counts.groupBy("campaign_id").agg(
            F.sum("steps").alias("touch_count"),
            F.sum(F.when(exits_campaign, F.col("steps"))).alias("visits"),
            F.sum("conversions").alias("converted"),
        )
    )
    transitions = salted_join(
        transition_counts.dropna().filter(exits_campaign),
        campaigns,
        ["campaign_id"],
        ["next_campaign"],
    )
    transitions = materialize(
        transitions.selectExpr(
            "campaign_id", "next_campaign", "steps / visits AS chance"
        )
    )
    # Each campaign is a goal with a reward of 1 per visit. The null goal rewards conversions.
    reward_expr = (
        "stack(2, campaign_id, 1D, NULL, converted / visits) AS (goal, reward)"
    )
    rewards = campaigns.selectExpr("campaign_id", reward_expr)
    expected_values = (
        _expected_rewards(transitions, rewards)
        .groupBy("campaign_id")
        .agg(
            F.sum(F.when(F.col("goal") == F.col("campaign_id"), F.col("total"))).alias(
                "returns"
            ),
            F.sum(F.when(F.isnull("goal"), F.col("total"))).alias("converts"),
        )
    )
    base_prob = F.try_divide(F.lit(num_conversions), F.lit(num_journeys))
    lost_prob = (
        F.col("visits") / F.lit(num_journeys) / F.col("returns") * F.col("converts")
    )
    return campaigns.join(expected_values, "campaign_id").select(
        "campaign_id",
        "touch_count",
        base_prob.alias("base_probability"),
        F.greatest(base_prob - lost_prob, F.lit(0.0)).alias("removed_probability"),
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how removing each campaign affects the probability of a first order."""
    return compute_removal_effects(
        count_journey_transitions(
            *load_all(spark, data_dir, "marketing_events", "shop_orders")
        )
    )
