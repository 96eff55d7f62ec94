"""Product recommendations from orders, carts and views, using implicit-feedback matrix factorization."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom.functions.times import utc_midnight
from kinloom.operators.activity import ordered_products, product_events
from kinloom.operators.ordering import add_prefix_sum
from kinloom.operators.skew import salted_join
from kinloom.session import shuffle_partitions
from kinloom.sources.tables import load_all, union_all
from kinloom.sources.workspace import materialize

# Each task scores one product shard (about 14 MB of factors) for one user group.
PRODUCTS_PER_SHARD = 100_000
USERS_PER_GROUP = 100_000
SCORE_UNITS = 1_000_000
SCORES_PER_STEP = 4_000_000
PAIRS_PER_BLOCK = 2_000_000
POPULARITY_WEIGHT = 0.5


def build_interactions(
    orders: DataFrame, web: DataFrame, mobile: DataFrame, before: date
) -> DataFrame:
    """Return the interaction ``strength`` and ``ordered`` flag per user and product, from activity before a date."""
    purchases = (
        ordered_products(orders)
        .filter(F.col("order_date") < utc_midnight(before))
        .drop("order_date")
    )
    browse_events = product_events(web, mobile, "product_view", "add_to_cart").filter(
        F.col("event_timestamp") < utc_midnight(before)
    )
    return (
        union_all(
            [purchases, browse_events.select("user_id", "product_id", "event_id")]
        )
        .distinct()
        .groupBy("user_id", "product_id")
        .agg(
            F.log1p(2 * F.count("order_id") + F.count("event_id")).alias("strength"),
            (F.count("order_id") > 0).alias("ordered"),
        )
    )


def _build_index(interactions: DataFrame, key: str, index_col: str) -> DataFrame:
    counts = interactions.groupBy(key).agg(
        F.count("*").alias("partners"), F.lit(1).alias("one")
    )
    return materialize(
        add_prefix_sum(counts, [F.asc(key)], "one", index_col).select(
            key, F.col(index_col).cast("int"), "partners"
        )
    )


def _top_products_per_shard(
    users: DataFrame, catalog: DataFrame, num_groups: int, num_shards: int, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` unpurchased products per shard by cogrouping every user group with every shard."""

    def score_shard(group: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("item")
        items = shard["item"].to_numpy()
        bias = shard["bias"].to_numpy()
        item_factors = np.vstack(shard["features"].to_numpy()).astype(float)
        results = [
            pa.record_batch({"user": items[:0], "item": items[:0], "score": bias[:0]})
        ]
        for batch in group.to_batches(max(SCORES_PER_STEP // len(items), 1)):
            user_factors = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, item_factors.shape[1])
            )
            scaled_scores = np.rint(
                (user_factors @ item_factors.T + bias) * SCORE_UNITS
            )
            user_indices = np.repeat(
                np.arange(len(batch)), batch["owned"].value_lengths().to_numpy()
            )
            item_offsets, shard_ids = np.divmod(
                batch["owned"].flatten().to_numpy(), num_shards
            )
            scaled_scores[
                user_indices[shard_ids == items[0]], item_offsets[shard_ids == items[0]]
            ] = -np.inf
            k = min(top_k, len(items))
            # Scaled scores are integers, so a fraction that increases with the item index only breaks ties.
            top_indices = np.argpartition(
                np.arange(len(items)) / len(items) - scaled_scores, k - 1, axis=1
            )[:, :k]
            columns = {
                "user": np.repeat(batch["user"].to_numpy(), k),
                "item": items[top_indices.ravel()],
                "score": np.take_along_axis(scaled_scores, top_indices, axis=1).ravel()
                / SCORE_UNITS,
            }
            results.append(
                pa.record_batch(columns).filter(np.isfinite(columns["score"]))
            )
        return pa.Table.from_batches(results)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    users = users.withColumn("group", F.col("user") % num_groups).withColumn(
        "shard", explode_range(num_shards)
    )
    catalog = catalog.withColumn("shard", F.col("item") % num_shards).withColumn(
        "group", explode_range(num_groups)
    )
    keys = ["group", "shard"]
    left, right = (
        df.repartition(num_groups * num_shards, *keys).groupBy(*keys)
        for df in (users, catalog)
    )
    return left.cogroup(right).applyInArrow(
        score_shard, "user int, item int, score double"
    )


def recommend(
    interactions: DataFrame,
    top_k: int = 10,
    products_per_shard: int = PRODUCTS_PER_SHARD,
) -> DataFrame:
    """Rank the ``top_k`` unpurchased products across the whole catalog for every user in ``interactions``."""
    interactions = materialize(interactions)
    pair_count = interactions.count()
    if not pair_count:
        return interactions.select(
            "user_id",
            F.lit(1).alias("position"),
            "product_id",
            F.col("strength").alias("score"),
        )
    users = _build_index(interactions, "user_id", "user")
    products = _build_index(interactions, "product_id", "item")
    ratings = salted_join(
        interactions, products.drop("partners"), ["product_id"], ["user_id"]
    ).join(users, "user_id")
    ratings = materialize(
        ratings.select("user", "item", "strength", "ordered").sortWithinPartitions(
            "user", "item"
        )
    )

    num_blocks = max(pair_count // PAIRS_PER_BLOCK, 4)
    als = ALS(
        rank=16,
        maxIter=8,
        regParam=0.3,
        alpha=2.0,
        implicitPrefs=True,
        ratingCol="strength",
        seed=0,
    )
    model = als.setNumBlocks(num_blocks).setCheckpointInterval(3).fit(ratings)

    purchased = ratings.groupBy("user").agg(
        F.collect_list(F.when(F.col("ordered"), F.col("item"))).alias("owned")
    )
    user_factors = materialize(
        model.userFactors.toDF("user", "features").join(purchased, "user")
    )
    user_count = users.count()
    bias = (F.col("partners") * (POPULARITY_WEIGHT / user_count)).alias("bias")
    catalog = model.itemFactors.toDF("item", "features").join(
        products.select("item", bias), "item"
    )
    num_groups = max(
        -(-user_count // USERS_PER_GROUP), shuffle_partitions(interactions.sparkSession)
    )
    candidates = _top_products_per_shard(
        user_factors,
        catalog,
        num_groups,
        -(-products.count() // products_per_shard),
        top_k,
    )
    position = F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("score"), "item")
    )
    top_items = candidates.withColumn("position", position).filter(
        F.col("position") <= top_k
    )
    return (
        top_items.join(users, "user")
        .join(products, "item")
        .select("user_id", "position", "product_id", "score")
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Recommend ten unpurchased products per customer, training on all interactions before the cutoff."""
    return recommend(
        build_interactions(
            *load_all(spark, data_dir, "shop_orders", "web_events", "mobile_events"),
            cutoff,
        )
    )
