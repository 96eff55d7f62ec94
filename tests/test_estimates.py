"""Test sketch estimates and Markov attribution against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from kinloom.analytics.attribution import compute_removal_effects
from kinloom.sources.tables import EVENT_TABLES
from tests.support import QUERIES, assert_rows_equal, collect_rows, table


def stream_events(data_dir):
    return table(data_dir, "web_events") + table(data_dir, "mobile_events")


def is_within_tolerance(estimate, exact, tolerance):
    return abs(estimate - exact) <= max(2, tolerance)


def test_approx_active_users(spark, data_dir):
    users_by_day = defaultdict(list)
    for event in stream_events(data_dir):
        if event["user_id"] is not None and event["event_timestamp"]:
            users_by_day[event["event_timestamp"].date()].append(event["user_id"])
    actual = collect_rows(QUERIES["approx_active_users"](spark, data_dir))
    assert sorted(row["activity_date"] for row in actual) == sorted(users_by_day)
    for row in actual:
        daily_users = users_by_day[row["activity_date"]]
        monthly_users = {
            user
            for day, users in users_by_day.items()
            if 0 <= (row["activity_date"] - day).days < 30
            for user in users
        }
        assert row["row_count"] == len(daily_users)
        assert is_within_tolerance(
            row["daily_users"], len(set(daily_users)), 0.05 * len(set(daily_users))
        )
        assert is_within_tolerance(
            row["monthly_users"], len(monthly_users), 0.05 * len(monthly_users)
        )


def test_approx_source_overlap(spark, data_dir):
    source_tables = {"crm": "crm_profiles", "orders": "shop_orders", **EVENT_TABLES}
    users_by_source = {
        source: {row["user_id"] for row in table(data_dir, name)} - {None}
        for source, name in source_tables.items()
    }
    actual = collect_rows(QUERIES["approx_source_overlap"](spark, data_dir))
    assert (
        len(
            {
                (row["source_a"], row["source_b"])
                for row in actual
                if row["source_a"] < row["source_b"]
            }
        )
        == len(actual)
        == 10
    )
    for row in actual:
        a = users_by_source[row["source_a"]]
        b = users_by_source[row["source_b"]]
        for column, expected_users in (
            ("users_a", a),
            ("users_b", b),
            ("users_either", a | b),
        ):
            assert is_within_tolerance(
                row[column], len(expected_users), 0.03 * len(expected_users)
            )
        assert is_within_tolerance(row["users_both"], len(a & b), 0.05 * len(a | b))


def test_approx_ingestion_lag(spark, data_dir):
    lags_by_source_month = defaultdict(list)
    for source, name in {**EVENT_TABLES, "orders": "shop_orders"}.items():
        for row in table(data_dir, name):
            event_time = row.get("event_timestamp") or row.get("order_date")
            ingestion_time = row["ingestion_timestamp"]
            if event_time and ingestion_time:
                lags_by_source_month[
                    source, ingestion_time.date().replace(day=1)
                ].append((ingestion_time - event_time) // ingestion_time.resolution)
    actual = collect_rows(QUERIES["approx_ingestion_lag"](spark, data_dir))
    assert len(actual) == len(lags_by_source_month)
    for row in actual:
        lags = sorted(lags_by_source_month[row["source_name"], row["arrival_month"]])
        assert (row["row_count"], row["max_lag_us"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_lag_us"]
            rank_tolerance = 0.005 * len(lags) + 1
            assert estimate in lags
            assert (
                bisect_left(lags, estimate) + 1 - rank_tolerance
                <= percentile / 100 * len(lags)
                <= bisect_right(lags, estimate) + rank_tolerance
            )


def test_hot_stream_keys(spark, data_dir):
    counts = Counter(
        event["user_id"] or event["event_id"] for event in stream_events(data_dir)
    )
    total = counts.total()
    expected = [
        {"partition_key": key, "estimated_rows": n, "total_rows": total}
        for key, n in counts.items()
        if n * 1000 >= total
    ]
    assert_rows_equal(QUERIES["hot_stream_keys"](spark, data_dir), expected)


def expected_removal_effects(data_dir):
    first_order_times = {}
    clicks_by_user = defaultdict(set)
    transitions = Counter()
    for order in table(data_dir, "shop_orders"):
        if time := order["order_date"]:
            first_order_times[order["user_id"]] = min(
                time, first_order_times.get(order["user_id"], time)
            )
    for event in table(data_dir, "marketing_events"):
        user, time, campaign = (
            event["user_id"],
            event["event_timestamp"],
            event["campaign_id"],
        )
        if event["event_type"] in ("email_click", "sms_click") and None not in (
            user,
            time,
            campaign,
        ):
            if time <= first_order_times.get(user, time):
                clicks_by_user[user].add((time, campaign))
    start, converted, lost = range(3)
    touch_counts = Counter(
        campaign for journey in clicks_by_user.values() for _, campaign in journey
    )
    states = {campaign: state for state, campaign in enumerate(touch_counts, 3)}
    for user, journey in clicks_by_user.items():
        transitions.update(
            pairwise(
                [
                    start,
                    *(states[c] for _, c in sorted(journey)),
                    converted if user in first_order_times else lost,
                ]
            )
        )

    def conversion_probability(removed_state):
        counts = np.zeros((len(states) + 3, len(states) + 3))
        for (src, dst), count in transitions.items():
            counts[src, lost if dst == removed_state else dst] += count
        return np.linalg.inv(
            np.eye(len(counts)) - counts / np.maximum(counts.sum(1, keepdims=True), 1)
        )[start, converted]

    return [
        {
            "campaign_id": c,
            "touch_count": n,
            "base_probability": conversion_probability(None),
            "removed_probability": conversion_probability(states[c]),
        }
        for c, n in touch_counts.items()
    ]


def test_markov_attribution(spark, data_dir):
    assert_rows_equal(
        QUERIES["markov_attribution"](spark, data_dir),
        expected_removal_effects(data_dir),
    )


def test_markov_attribution_with_thousands_of_campaigns(spark):
    # Each campaign starts two journeys: one converts immediately, the other drops off after the next campaign.
    transitions_df = spark.range(3000).selectExpr(
        "string(id) AS campaign_id",
        "stack(2, string((id + 1) % 3000), 1, 1, 0, NULL, 2, 1, 1) AS (next_campaign, steps, firsts, conversions)",
    )
    probabilities = [
        row["removed_probability"]
        for row in collect_rows(compute_removal_effects(transitions_df))
    ]
    assert len(probabilities) == 3000 and np.allclose(
        probabilities, 0.5 - 0.5 * 1.5 / 3000, rtol=0, atol=1e-12
    )


def test_markov_attribution_does_not_solve_chain_in_a_single_task(spark):
    # One journey clicks campaign a one million times, moves to b and converts. Another drops off at b.
    transitions = [("a", "a", 999_999, 1, 0), ("a", "b", 1, 0, 0), ("b", None, 2, 1, 1)]
    schema = "campaign_id string, next_campaign string, steps bigint, firsts bigint, conversions bigint"
    effects_df = compute_removal_effects(spark.createDataFrame(transitions, schema))
    assert {
        row["campaign_id"]: row["removed_probability"]
        for row in collect_rows(effects_df)
    } == {"a": 0.25, "b": 0.0}
    assert (
        "FlatMapGroups"
        not in effects_df._jdf.queryExecution().executedPlan().toString()
    )
