"""Test identity clustering and graph operators against a plain Python breadth-first search."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from kinloom.operators import graph
from kinloom.operators.graph import (
    connected_components,
    shortest_distances,
    assign_nested_regions,
)
from tests.support import (
    QUERIES,
    assert_rows_equal,
    digits,
    trim_and_lower,
    collect_rows,
    table,
)


def build_adjacency(groups):
    adjacency = defaultdict(set)
    for group in groups:
        for node in group:
            adjacency[node].update(group)
    return adjacency


def hop_distances(adjacency, origin):
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_components(adjacency):
    unvisited = set(adjacency)
    while unvisited:
        component = set(hop_distances(adjacency, unvisited.pop()))
        unvisited -= component
        yield component


def build_account_adjacency(data_dir):
    users_by_contact = defaultdict(set)
    for row in table(data_dir, "crm_profiles"):
        for contact in (
            ("email", trim_and_lower(row["email"])),
            ("phone", digits(row["phone"] or "")),
        ):
            users_by_contact[contact if contact[1] else row["user_id"]].add(
                row["user_id"]
            )
    return build_adjacency(users_by_contact.values())


def test_identity_clusters(spark, data_dir):
    expected = [
        {"user_id": user, "cluster_id": min(cluster), "cluster_size": len(cluster)}
        for cluster in find_components(build_account_adjacency(data_dir))
        for user in cluster
    ]
    assert_rows_equal(QUERIES["identity_clusters"](spark, data_dir), expected)


def test_profile_id_merges(spark, data_dir):
    adjacency = build_account_adjacency(data_dir)
    profiles = table(data_dir, "profile_store")
    expected = []
    for cluster in find_components(adjacency):
        ids = sorted(
            (item["profile_id"], item["user_id"])
            for item in profiles
            if item["user_id"] in cluster
        )
        for retired_id, user in ids[1:]:
            expected.append(
                {
                    "retired_id": retired_id,
                    "surviving_id": ids[0][0],
                    "hops": hop_distances(adjacency, ids[0][1])[user],
                }
            )
    assert_rows_equal(QUERIES["profile_id_merges"](spark, data_dir), expected)


def test_cross_device_graph(spark, data_dir):
    def extract_identifiers(row):
        device_id = (
            None
            if row.get("device_id") == "device-000000000000"
            else row.get("device_id")
        )
        identifiers = {
            "user": row["user_id"],
            "email": trim_and_lower(row.get("email")),
            "session": row.get("session_id"),
            "device": device_id,
        }
        return {
            (id_type, value)
            for id_type, value in identifiers.items()
            if value is not None
        }

    table_names = (
        "crm_profiles",
        "shop_orders",
        "marketing_events",
        "web_events",
        "mobile_events",
    )
    expected = []
    for cluster in find_components(
        build_adjacency(
            extract_identifiers(row)
            for name in table_names
            for row in table(data_dir, name)
        )
    ):
        cluster_fields = {
            "cluster_id": min(map(":".join, cluster)),
            "user_count": sum(id_type == "user" for id_type, _ in cluster),
        }
        expected += [
            {"id_type": id_type, "id_value": value, **cluster_fields}
            for id_type, value in cluster
        ]
    assert_rows_equal(QUERIES["cross_device_graph"](spark, data_dir), expected)


def test_connected_components_when_graph_exceeds_edges_per_task(spark):
    rng = random.Random(3)
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(3000)]
    star_edges = [("hub", f"h{n}") for n in range(2500)]
    random_edges = [
        (f"r{rng.randrange(4000)}", f"r{rng.randrange(4000)}") for _ in range(2000)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, ("alone", "alone"), ("", "é")]
    components = defaultdict(list)
    for row in collect_rows(
        connected_components(
            spark.createDataFrame(edges, "src string, dst string"), edges_per_task=400
        )
    ):
        components[row["component"]].append(row["node"])
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_components(build_adjacency(edges)))
    )


@pytest.mark.parametrize("edges_per_task", [300, 100_000])
def test_shortest_distances_converge_in_few_iterations_on_long_chain(
    spark, edges_per_task
):
    ring_edges = [(f"r{n}", f"r{(n + 1) % 77}", "r0") for n in range(77)] + [
        ("r3", f"leaf{n}", "r0") for n in range(500)
    ]
    chain_edges = [
        (f"c{n * 7919 % 2003}", f"c{(n + 1) * 7919 % 2003}", "c0") for n in range(2000)
    ]
    edges = [
        *ring_edges,
        *chain_edges,
        ("a", "b", "a"),
        ("c", "b", "a"),
        ("z", "z", "z"),
    ]
    adjacency = build_adjacency(edge[:2] for edge in edges)
    origins = {origin for *_, origin in edges}
    expected = [
        {"node": n, "distance": d}
        for origin in origins
        for n, d in hop_distances(adjacency, origin).items()
    ]
    edges = spark.createDataFrame(edges, "src string, dst string, origin string")
    edges_with_regions_df = edges.join(
        assign_nested_regions(edges, edges_per_task).withColumnRenamed("node", "src"),
        "src",
    )
    with patch.object(
        graph, "materialize_counted", wraps=graph.materialize_counted
    ) as materialize_spy:
        assert_rows_equal(
            shortest_distances(edges_with_regions_df, edges_per_task), expected
        )
    assert materialize_spy.call_count < 50
