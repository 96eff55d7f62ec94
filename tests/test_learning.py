"""Evaluate the machine learning models against held-out outcomes."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinloom.learning import linkage, matching, recommend
from kinloom.learning.segments import MEASURES, assign_segments
from kinloom.sources.tables import load_all
from tests.support import QUERIES, assert_rows_equal, collect_rows, sql_rows, table

APRIL, MAY, JULY = (datetime(2025, month, 1, tzinfo=UTC) for month in (4, 5, 7))
ACTIVITY_TIMES = {
    "shop_orders": "order_date",
    "web_events": "event_timestamp",
    "mobile_events": "event_timestamp",
}


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    assert ((scores >= 0) & (scores <= 1)).all()
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def load_activity_times(data_dir):
    events_by_user = defaultdict(list)
    for table_name, time_col in ACTIVITY_TIMES.items():
        for row in table(data_dir, table_name):
            if row["user_id"] is not None and row[time_col]:
                events_by_user[row["user_id"]].append(
                    (row[time_col], row.get("order_id"))
                )
    return events_by_user


def write_history_before_cutoff(data_dir, cutoff, output_dir):
    for table_name, time_col in ACTIVITY_TIMES.items():
        history = pq.read_table(f"{data_dir}/{table_name}.parquet").filter(
            pc.field(time_col) < cutoff
        )
        pq.write_table(history, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def test_churn_labels(spark, data_dir):
    expected = [
        {
            "user_id": user_id,
            "last_active_at": max(past_times),
            "churned": not any(MAY <= time < JULY for time, _ in events),
        }
        for user_id, events in load_activity_times(data_dir).items()
        if (past_times := [time for time, _ in events if time < MAY])
    ]
    assert_rows_equal(
        QUERIES["predict_churn"](spark, data_dir)
        .filter("churn_score BETWEEN 0 AND 1")
        .drop("churn_score"),
        expected,
    )


def test_high_value_labels(spark, data_dir):
    expected = [
        {
            "user_id": user_id,
            "became_high_value": len(
                {
                    order_id
                    for time, order_id in events
                    if order_id and APRIL <= time < JULY
                }
            )
            > 2,
        }
        for user_id, events in load_activity_times(data_dir).items()
        if any(time < APRIL for time, _ in events)
    ]
    predictions_df = QUERIES["predict_high_value"](spark, data_dir)
    assert_rows_equal(
        predictions_df.filter("high_value_score BETWEEN 0 AND 1").drop(
            "high_value_score"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "cutoff", "score", "outcome", "floor"),
    [
        ("predict_churn", MAY, "churn_score", "churned", 0.6),
        ("predict_high_value", APRIL, "high_value_score", "became_high_value", 0.7),
    ],
)
def test_scores_meet_auc_threshold_without_data_leakage(
    spark, sample_dir, tmp_path, name, cutoff, score, outcome, floor
):
    predictions = collect_rows(QUERIES[name](spark, sample_dir))
    assert (
        compute_roc_auc(
            [row[score] for row in predictions], [row[outcome] for row in predictions]
        )
        >= floor
    )
    history_only_df = QUERIES[name](
        spark, write_history_before_cutoff(sample_dir, cutoff, tmp_path)
    ).select("user_id", score)
    assert_rows_equal(
        history_only_df,
        [{"user_id": row["user_id"], score: row[score]} for row in predictions],
    )


def test_matcher_meets_auc_threshold_on_held_out_reviews(spark, sample_dir):
    labels = {
        row["review_id"]: row["same_person"]
        for row in table(sample_dir, "match_reviews")
    }
    predictions = collect_rows(QUERIES["learned_profile_matching"](spark, sample_dir))
    labeled_scores = [
        (row["match_score"], labels[row["review_id"]])
        for row in predictions
        if labels[row["review_id"]] is not None
    ]
    assert compute_roc_auc(*zip(*labeled_scores)) >= 0.78


def test_saved_matcher_scores_pairs_symmetrically(spark, awkward_dir, tmp_path):
    model_path = str(tmp_path / "model")
    pairs_path = str(tmp_path / "pairs")
    scored_df = matching.learned_profile_matching(
        spark, awkward_dir, model_path=model_path
    )
    held_out_reviews = [
        row for row in table(awkward_dir, "match_reviews") if row["reviewed_at"] >= MAY
    ]
    assert scored_df.filter("is_match = (match_score >= 0.5)").count() == len(
        held_out_reviews
    )
    scored_df.selectExpr(
        "review_id", "user_id_b AS user_id_a", "user_id_a AS user_id_b"
    ).write.parquet(pairs_path)
    rescored_df = matching.run_score_pairs(
        spark,
        pairs_path,
        f"{awkward_dir}/crm_profiles.parquet",
        model_path,
        str(tmp_path / "scores"),
    )
    assert_rows_equal(
        rescored_df.select("review_id", "match_score"),
        collect_rows(scored_df.select("review_id", "match_score")),
    )


def test_unsupervised_linkage_precision_and_recall_against_manual_reviews(
    spark, sample_dir
):
    resolved_rows = collect_rows(
        QUERIES["probabilistic_identity_resolution"](spark, sample_dir)
    )
    person_id_by_user = {row["user_id"]: row["person_id"] for row in resolved_rows}
    confusion_matrix = Counter(
        (
            person_id_by_user[row["user_id_a"]] == person_id_by_user[row["user_id_b"]],
            row["same_person"],
        )
        for row in table(sample_dir, "match_reviews")
        if row["user_id_a"] in person_id_by_user
        and row["user_id_b"] in person_id_by_user
    )
    assert (
        confusion_matrix[True, True]
        / (confusion_matrix[True, True] + confusion_matrix[True, False])
        >= 0.9
    )
    assert (
        confusion_matrix[True, True]
        / (confusion_matrix[True, True] + confusion_matrix[False, True])
        >= 0.75
    )


def test_linkage_ignores_id_order_and_does_not_merge_on_name_alone(spark, sample_dir):
    [crm_df] = load_all(spark, sample_dir, "crm_profiles")
    # Synthetic accounts: a duplicate pair, plus a different person with the same name and postal code.
    synthetic_accounts = [
        (
            "one",
            "Quill",
            "Varnabee",
            "quill@example.com",
            "555 010 7001",
            ("4 Reed Walk", "Ayr", "Q1Q 1Q1", "CA"),
        ),
        (
            "again",
            "Quil",
            "Varnabee",
            "qv@example.com",
            "(555) 010-7001",
            ("4 Reed Walk", "Ayr", "Q1Q 1Q1", "CA"),
        ),
        (
            "namesake",
            "Quill",
            "Varnabee",
            "zed9@example.org",
            "555 019 2468",
            ("913 Mill End", "Ayr", "Q1Q 1Q1", "CA"),
        ),
    ]
    schema = crm_df.select(
        "user_id", "first_name", "last_name", "email", "phone", "address"
    ).schema
    crm_df = crm_df.unionByName(
        spark.createDataFrame(synthetic_accounts, schema), allowMissingColumns=True
    )

    def resolve_clusters(accounts_df, original_id_col):
        clusters_df = (
            linkage.resolve_people(accounts_df)
            .groupBy("person_id")
            .agg(F.collect_set(original_id_col).alias("ids"))
        )
        return {frozenset(row["ids"]) for row in collect_rows(clusters_df)}

    clusters = resolve_clusters(crm_df, "user_id")
    assert clusters >= {frozenset({"one", "again"}), frozenset({"namesake"})}
    assert (
        resolve_clusters(
            crm_df.withColumn("user_id", F.reverse("user_id")), F.reverse("user_id")
        )
        == clusters
    )


@pytest.fixture(scope="module")
def people_in_crowds(spark, sample_dir):
    """Map each user ID to the IDs in its cluster, for data with high-frequency contact values.

    Groups of 20 accounts with different last names share a building, an email local part, or a placeholder email
    and phone.
    """

    def make_address(street, postal_code):
        return street, "Ayr", postal_code, "CA"

    # All of these accounts are synthetic.
    synthetic_accounts = [
        (
            "flat",
            "Quill",
            "Varnabee",
            "quill@example.com",
            "555 010 7001",
            make_address("4 Reed Rd, Apt 77", "Q1Q 1Q1"),
        ),
        (
            "flat again",
            "Quill",
            "Varnabe",
            "zed9@example.org",
            "416 892 2468",
            make_address("77-4 Reed Road", "Q1Q 1Q1"),
        ),
        ("mail", "Ysolde", "Pennywhistle", "info@pennywhistle.example", None, None),
        (
            "mail again",
            "Ysolde",
            "Pennywistle",
            "INFO@pennywhistle.example",
            None,
            None,
        ),
        (
            "filler",
            "Ambrose",
            "Tuckett",
            "nobody@example.com",
            "555 017 3311",
            make_address("9 Kiln Row", "Q2Q 2Q2"),
        ),
        (
            "namesake",
            "Ambrose",
            "Tuckett",
            "nobody@example.com",
            "604 928 4650",
            make_address("713 Mill End", "Q3Q 3Q3"),
        ),
    ]
    rng = np.random.default_rng(0)
    for n in range(20):
        words = ["".join(rng.choice(list("abcdefghiklmnoprstu"), 8)) for _ in range(7)]
        synthetic_accounts += [
            (
                f"resident {n}",
                *words[:2],
                f"{words[6]}@example.com",
                None,
                make_address(f"4 Reed Rd, Apt {n}", "Q1Q 1Q1"),
            ),
            (f"shop {n}", *words[2:4], f"info@{words[3]}.example", None, None),
            (f"guest {n}", *words[4:6], "nobody@example.com", "111 111 1111", None),
        ]
    [crm_df] = load_all(spark, sample_dir, "crm_profiles")
    schema = crm_df.select(
        "user_id", "first_name", "last_name", "email", "phone", "address"
    ).schema
    crm_df = crm_df.unionByName(
        spark.createDataFrame(synthetic_accounts, schema), allowMissingColumns=True
    )
    clusters = collect_rows(
        linkage.resolve_people(crm_df)
        .groupBy("person_id")
        .agg(F.collect_set("user_id").alias("ids"))
    )
    return {
        user_id: set(cluster["ids"])
        for cluster in clusters
        for user_id in cluster["ids"]
    }


def test_linkage_finds_duplicate_in_building_with_many_last_names(people_in_crowds):
    assert people_in_crowds["flat"] == {"flat", "flat again"}


def test_linkage_finds_duplicate_by_email_with_common_local_part(people_in_crowds):
    assert people_in_crowds["mail"] == {"mail", "mail again"}


def test_high_frequency_contacts_do_not_cause_false_merges(people_in_crowds):
    singleton_ids = [
        "filler",
        "namesake",
        *(f"{kind} {n}" for kind in ("resident", "shop", "guest") for n in range(20)),
    ]
    assert [
        user_id for user_id in singleton_ids if people_in_crowds[user_id] != {user_id}
    ] == []


def test_every_account_belongs_to_one_person(spark, awkward_dir):
    resolved_rows = collect_rows(
        QUERIES["probabilistic_identity_resolution"](spark, awkward_dir)
    )
    assert sorted(row["user_id"] for row in resolved_rows) == sorted(
        {row["user_id"] for row in table(awkward_dir, "crm_profiles")}
    )
    cluster_sizes = Counter(row["person_id"] for row in resolved_rows)
    for row in resolved_rows:
        assert (
            row["account_count"] == cluster_sizes[row["person_id"]]
            and row["person_id"] <= row["user_id"]
        )
        assert (row["match_probability"] is None) == (row["account_count"] == 1)


def test_segments_have_low_inertia_and_converge(spark, data_dir):
    segments_df = QUERIES["customer_segments"](spark, data_dir)
    counts_query = """
        SELECT user_id, (SELECT count(DISTINCT order_id) FROM shop_orders WHERE user_id = c.user_id) AS order_count,
          (SELECT count(DISTINCT event_id) FROM web_events WHERE user_id = c.user_id) AS web_count,
          (SELECT count(DISTINCT event_id) FROM mobile_events WHERE user_id = c.user_id) AS mobile_count,
          (SELECT count(DISTINCT event_id) FROM marketing_events
           WHERE user_id = c.user_id AND event_type IN ('email_open', 'email_click', 'sms_click')) AS response_count
        FROM (SELECT DISTINCT user_id FROM crm_profiles) c"""
    assert_rows_equal(segments_df.drop("segment"), sql_rows(data_dir, counts_query))
    values = np.array([list(row.values())[1:] for row in collect_rows(segments_df)])
    points = np.log1p(values[:, :4])
    segments = values[:, 4]
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.4 * ((points - points.mean(0)) ** 2).sum()
    )
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct):
    points = [
        (0, 0, 0, 0),
        *((9000 + n, 9000, 9000, 9000) for n in range(distinct - 1)),
    ]
    assignments = collect_rows(
        assign_segments(spark.createDataFrame(points * 2, list(MEASURES)))
    )
    assert sorted(row["segment"] for row in assignments) == sorted(
        [*range(distinct)] * 2
    )


def load_product_history(data_dir):
    query = """
        SELECT * FROM (
          SELECT user_id, unnest(items).product_id AS product, order_date AS time, true AS ordered FROM shop_orders
          UNION ALL
          SELECT user_id, CASE WHEN json_type(p, '$.product_id') = 'VARCHAR' THEN p ->> 'product_id' END,
          event_timestamp, false
          FROM (SELECT *, try_cast(properties AS JSON) AS p FROM (FROM web_events UNION ALL BY NAME FROM mobile_events))
          WHERE event_type IN ('product_view', 'add_to_cart'))
        WHERE user_id IS NOT NULL AND product IS NOT NULL AND time IS NOT NULL"""
    interactions = defaultdict(set)
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    for row in sql_rows(data_dir, query):
        if row["time"] < MAY:
            interactions[row["user_id"]].add(row["product"])
        if row["ordered"]:
            (past_purchases if row["time"] < MAY else future_purchases)[
                row["user_id"]
            ].add(row["product"])
    return interactions, past_purchases, future_purchases


def collect_recommendations(recommendations_df):
    rows_by_user = defaultdict(list)
    for row in sorted(
        collect_rows(recommendations_df), key=lambda row: row["position"]
    ):
        rows_by_user[row["user_id"]].append(row)
    return rows_by_user


def test_recommends_unpurchased_products_in_score_order_for_each_user(spark, data_dir):
    interactions, past_purchases, _ = load_product_history(data_dir)
    catalog = set().union(*interactions.values())
    recommendations = collect_recommendations(
        QUERIES["recommend_products"](spark, data_dir)
    )
    assert recommendations.keys() == {
        user_id for user_id in interactions if catalog - past_purchases[user_id]
    }
    for user_id, ranked_rows in recommendations.items():
        eligible_products = catalog - past_purchases[user_id]
        scores = [row["score"] for row in ranked_rows]
        assert [row["position"] for row in ranked_rows] == list(
            range(1, min(10, len(eligible_products)) + 1)
        )
        assert len(
            {row["product_id"] for row in ranked_rows} & eligible_products
        ) == len(ranked_rows)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    interactions, past_purchases, future_purchases = load_product_history(sample_dir)
    user_counts = Counter(
        product for products in interactions.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    recommendations = collect_recommendations(
        QUERIES["recommend_products"](spark, sample_dir)
    )
    model_hits = sum(
        any(
            row["product_id"] in future_purchases[user_id]
            for row in recommendations[user_id]
        )
        for user_id in interactions
    )
    baseline_hits = sum(
        not future_purchases[user_id].isdisjoint(
            [p for p in popular_products if p not in past_purchases[user_id]][:10]
        )
        for user_id in interactions
    )
    assert model_hits > baseline_hits


def test_recommendations_have_no_data_leakage(spark, sample_dir, tmp_path):
    history_only_df = QUERIES["recommend_products"](
        spark, write_history_before_cutoff(sample_dir, MAY, tmp_path)
    )
    assert_rows_equal(
        history_only_df, collect_rows(QUERIES["recommend_products"](spark, sample_dir))
    )


def test_catalog_sharding_does_not_change_recommendations(spark, awkward_dir):
    interactions_df = recommend.build_interactions(
        *load_all(spark, awkward_dir, *ACTIVITY_TIMES), MAY.date()
    )
    assert_rows_equal(
        recommend.recommend(interactions_df, products_per_shard=6),
        collect_rows(recommend.recommend(interactions_df)),
    )
