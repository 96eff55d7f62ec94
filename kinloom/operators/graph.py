"""Connected components and shortest distances in identity graphs, scalable to long chains and high-degree nodes."""

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.operators.skew import salt, salted_join, salts_per_key
from kinloom.session import shuffle_partitions
from kinloom.sources.workspace import materialize, materialize_counted

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the edges, returning the distinct nodes and the ``src`` and ``dst`` indices into them."""
    endpoints = pa.chunked_array(
        edges["src"].chunks + edges["dst"].chunks, edges["src"].type
    )
    encoded = endpoints.cast(pa.large_string()).combine_chunks().dictionary_encode()
    return encoded.dictionary, *np.split(encoded.indices.to_numpy(), 2)


def local_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of the ``size`` nodes of an in-memory graph with the lowest node index in its component."""
    root = np.arange(size)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _bfs_order(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's position in breadth-first order, which keeps chain segments and their branches together."""
    tails = np.concatenate([src, dst])
    heads = np.concatenate([dst, src])
    by_tail = np.argsort(tails, kind="stable")
    heads = heads[by_tail].tolist()
    offsets = np.searchsorted(tails[by_tail], np.arange(size + 1)).tolist()
    positions = {}
    for start in range(size):
        queue = [start]
        for node in queue:
            if node not in positions:
                positions[node] = len(positions)
                queue += heads[offsets[node] : offsets[node + 1]]
    return np.argsort(list(positions))


def _find_roots(edges: pa.Table, walk: bool) -> list[pa.RecordBatch]:
    """Label each node with the lowest-ranked node in its local component, and its BFS position if ``walk`` is set."""
    nodes, src, dst = _index_nodes(edges)
    rank = np.empty(len(nodes), np.int64)
    rank[src], rank[dst] = edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()
    by_rank = np.argsort(rank, kind="stable")
    nodes = nodes.take(by_rank).cast(pa.string())
    endpoints = np.argsort(by_rank)[np.stack([src, dst])]
    positions = (
        _bfs_order(len(nodes), *endpoints) if walk else np.zeros(len(nodes), np.int64)
    )
    labels = pa.table(
        {
            "node": nodes,
            "root": nodes.take(local_connected_components(len(nodes), *endpoints)),
            "place": positions,
        }
    )
    return labels.to_batches(65_536)


def _contract_partition(
    batches: Iterator[pa.RecordBatch], walk: bool
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, processing an oversized partition in bounded chunks."""
    buffer, size = [], 0
    for batch in batches:
        if size >= 2 * EDGES_PER_TASK:
            yield from _find_roots(pa.Table.from_batches(buffer), walk)
            buffer, size = [], 0
        buffer.append(batch)
        size += len(batch)
    if buffer:
        yield from _find_roots(pa.Table.from_batches(buffer), walk)


def _build_contraction_steps(
    edges: DataFrame, edges_per_task: int, walk: bool = False
) -> list[DataFrame]:
    """Contract the graph iteratively and return one ``node`` to ``component`` mapping per step.

    In each step, tasks contract their local components onto the lowest-ranked nodes. When tasks
    assign a node different roots, edges between those roots form the next, much smaller graph.
    Ranks are rehashed in each step, so long chains shrink geometrically.
    A high-degree node's edges are salted across tasks, and a node has at most one label row per task.
    Edges are sorted within partitions so that task retries are deterministic.
    """
    edges, size = materialize_counted(edges.select("src", "dst").dropna().distinct())
    steps = []
    for step in count():
        arcs = edges.union(edges.select("dst", "src"))
        num_partitions = max(
            -(-2 * size // edges_per_task),
            1 if steps else shuffle_partitions(edges.sparkSession),
        )
        ranks = {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(step))
            for endpoint in ("src", "dst")
        }
        labels = (
            arcs.repartition(
                num_partitions,
                ranks["src_rank"],
                salt(["dst"], salts_per_key(arcs, ["src"])),
            )
            .withColumns(ranks)
            .sortWithinPartitions(*ranks)
            .mapInArrow(
                lambda batches: _contract_partition(batches, walk),
                "node string, root string, place bigint",
            )
            .withColumn(
                "component",
                F.min_by("root", F.xxhash64("root", F.lit(step))).over(
                    Window.partitionBy("node")
                ),
            )
            .groupBy("node", "root", "component")
            .agg(F.min("place").alias("place"))
        )
        is_conflict = F.col("root") != F.col("component")
        labels, size = materialize_counted(labels, is_conflict)
        steps.append(labels.filter(~is_conflict).drop("root"))
        if not size:
            return steps
        edges = (
            labels.filter(is_conflict)
            .select(F.col("root").alias("src"), F.col("component").alias("dst"))
            .distinct()
        )


def _propagate_labels(
    steps: list[DataFrame], label_fn: Callable[[Column], Column]
) -> DataFrame:
    """Propagate labels from the last contraction step back to the original nodes.

    ``label_fn`` derives a node's label from its component's label in the next step, which is null if there is none.
    """
    labels = steps[-1].select("node", label_fn(F.lit(None)))
    for step_df in reversed(steps[:-1]):
        joined = salted_join(
            step_df, labels.toDF("component", "later"), ["component"], ["node"], "left"
        )
        labels = joined.select("node", label_fn(F.col("later")))
    return materialize(labels) if len(steps) > 1 else labels


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a member node. ``src`` and ``dst`` must be strings."""
    steps = _build_contraction_steps(edges, edges_per_task)
    return _propagate_labels(
        steps,
        lambda parent_label: F.coalesce(parent_label, "component").alias("component"),
    )


def assign_nested_regions(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the nested connected ``regions`` that contain it, starting with its component.

    Sorting by ``regions`` preserves graph locality.
    """
    region_id = F.format_string("%07d:%s", "place", "node")

    def append_region(parent_regions: Column) -> Column:
        return F.array_append(
            F.coalesce(parent_regions, F.array("component")), region_id
        ).alias("regions")

    return _propagate_labels(
        _build_contraction_steps(edges, edges_per_task, walk=True), append_region
    )


def _relax_block_distances(key: tuple, edges: pa.Table, known: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm in one block from its updated nodes (``news``). Unreached nodes get infinity."""
    distance = dict(zip(known["node"].to_pylist(), known["distance"].to_pylist()))
    heap = sorted(
        (distance[node], node)
        for node in known["node"].filter(known["news"]).to_pylist()
    )
    adjacency = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    distance = dict.fromkeys(adjacency, math.inf) | distance
    while heap:
        node_distance, node = heapq.heappop(heap)
        for neighbour in adjacency.pop(node, ()):
            if node_distance + 1 < distance[neighbour]:
                distance[neighbour] = node_distance + 1
                heapq.heappush(heap, (node_distance + 1, neighbour))
    block = pa.repeat(key[0], len(distance))
    return pa.table(
        {"block": block, "node": list(distance), "distance": list(distance.values())}
    )


def shortest_distances(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each ``node``'s ``distance`` in hops from the ``origin`` of its component.

    Every edge carries that origin, which must be the ``src`` of some edge, and the ``regions`` of its own ``src``.
    Edges are range-partitioned by ``regions`` into blocks of bounded size. Each iteration relaxes distances within
    every block, then takes the minimum for nodes shared between blocks. The number of iterations for a chain
    therefore depends on how many blocks it spans, not on how many edges it has.
    """
    edges, num_edges = materialize_counted(edges)
    num_blocks = max(
        -(-num_edges // edges_per_task), shuffle_partitions(edges.sparkSession)
    )
    partitioned = edges.repartitionByRange(num_blocks, "regions", "src", "dst").drop(
        "regions"
    )
    edges = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    known = edges.filter("src = origin").selectExpr(
        "block", "src AS node", "0D AS distance", "true AS news"
    )
    min_distance = F.min("distance").over(Window.partitionBy("node"))
    num_updated = num_edges
    while num_updated:
        grouped = (
            edges.select("block", "src", "dst")
            .groupBy("block")
            .cogroup(known.toDF(*known.columns).groupBy("block"))
        )
        relaxed = grouped.applyInArrow(
            _relax_block_distances, "block int, node string, distance double"
        )
        merged = relaxed.select(
            "block", "node", min_distance, min_distance < F.col("distance")
        ).toDF(*known.columns)
        known, num_updated = materialize_counted(merged, F.col("news"))
    return known.select("node", F.col("distance").cast("int")).distinct()
