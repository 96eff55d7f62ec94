"""K-means customer segmentation on order, web, mobile and marketing response counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.analytics.customers import aggregate_per_account
from kinloom.operators.activity import is_click, union_touchpoints
from kinloom.session import run_concurrently
from kinloom.sources.tables import EVENT_TABLES, load_all
from kinloom.sources.workspace import materialize, materialize_counted

# Maps each measure to the source whose distinct IDs it counts.
MEASURES = {
    "order_count": "orders",
    "web_count": "web",
    "mobile_count": "mobile",
    "response_count": "responses",
}


def _log_scaled_features() -> list[Column]:
    return [F.log1p(name) for name in MEASURES]


def _nearest(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""
    point = _log_scaled_features()
    distances = (
        F.struct(
            sum((x - mean) ** 2 for x, mean in zip(point, centroid)).alias("distance"),
            F.lit(i).alias("segment"),
        )
        for i, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))


def fit_centroids(
    points: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Run k-means concurrently with several seeds and return the centroids of the lowest-cost run.

    K-means can leave a cluster empty; it is then reseeded with the point farthest from its nearest centroid.
    """
    vectors = points.select(
        array_to_vector(F.array(*_log_scaled_features())).alias("features"), "count"
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            maxIter=60,
            tol=1e-3,
            solver="row",
        ).fit(vectors)

    best_model = min(
        run_concurrently(points.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    while True:
        assigned = points.select(
            F.array(*_log_scaled_features()).alias("point"),
            _nearest(centroids).alias("nearest"),
        )
        farthest = dict(
            assigned.groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centroids, outlier = [centroids[segment] for segment in farthest], max(
            farthest.values()
        )
        if len(centroids) == num_segments or outlier.distance < 1e-12:
            return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
        centroids.append(outlier.point)


def assign_segments(
    accounts: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster accounts on log-scaled ``MEASURES`` and add their ``segment``, numbered from least to most active.

    Identical points are deduplicated before clustering and weighted by their count.
    """
    points, point_count = materialize_counted(
        accounts.groupBy(*MEASURES).count().sortWithinPartitions(*MEASURES)
    )
    segment = (
        _nearest(fit_centroids(points, num_segments, num_runs))["segment"]
        if point_count
        else F.lit(0)
    )
    return accounts.withColumn("segment", segment)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity counts and its assignment to one of five k-means segments."""
    crm, orders, web, mobile, marketing = load_all(
        spark, data_dir, "crm_profiles", "shop_orders", *EVENT_TABLES.values()
    )
    responses = marketing.filter(is_click() | (F.col("event_type") == "email_open"))
    activity = union_touchpoints(
        orders, web=web, mobile=mobile, responses=responses
    ).select("user_id", "source_name", "source_id")
    counts = (
        F.count_if(F.col("source_name") == source).alias(name)
        for name, source in MEASURES.items()
    )
    return assign_segments(
        materialize(aggregate_per_account(crm, [activity.dropna().distinct()], *counts))
    )
