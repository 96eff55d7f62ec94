"""Pair generation within groups of any size. Pairs are filtered in-task, so only matches are shuffled or stored."""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.operators.skew import explode_salts, salt
from kinloom.session import shuffle_partitions
from kinloom.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_ROWS = 1_024
ROWS_PER_TASK = 1_000_000
PAIRS_PER_TASK = 10_000_000
PAIRS_PER_BATCH = 16_384

# Takes a table and returns a predicate that maps two arrays of row indices to a boolean mask of pairs to keep.
PairFilter = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``_tile`` so that no tile is split across output tables."""
    buffer = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        tiles = table["_tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        buffer = table.slice(last_tile_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_pair_indices(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's pairs in batches. Side -1 is paired with side 1, and side 0 with itself."""
    tiles = table["_tile"].to_numpy()
    sides = table["_side"].to_numpy()
    ends = np.searchsorted(tiles, tiles, "right")
    row_indices = np.arange(len(table))
    right_starts = np.where(
        sides == 0,
        row_indices + 1,
        np.searchsorted(3 * ends + sides, 3 * ends + sides, "right"),
    )
    pair_counts = ends - right_starts
    pair_offsets = np.concatenate([[0], np.cumsum(pair_counts)])
    batch_starts = np.flatnonzero(
        np.diff(pair_offsets[:-1] // PAIRS_PER_BATCH, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, len(table)]):
        left = np.repeat(row_indices[start:stop], pair_counts[start:stop])
        yield left, np.arange(pair_offsets[start], pair_offsets[stop]) - pair_offsets[
            left
        ] + right_starts[left]


def generate_filtered_pairs(
    df: DataFrame,
    key: str,
    id_col: str,
    pair_filter: PairFilter,
    rows_per_part: int = PART_ROWS,
) -> DataFrame:
    """Return the distinct pairs of rows that share a non-null ``key`` and pass a symmetric ``pair_filter``.

    ``df`` should be materialized. The output has ``<id_col>_a`` and the higher ``<id_col>_b``. Large groups are
    salted into parts of about ``rows_per_part`` rows, and each pair of parts is compared in its own tile, so every
    pair is covered without loading a large group into one task. The partition count is based on pairs as well as
    rows, because Spark sizes partitions by bytes, which is a poor estimate of pairwise comparison cost.
    """
    df = df.dropna(subset=key)
    group_sizes = df.groupBy(key).agg(F.count("*").cast("double").alias("_size"))
    large_groups = materialize(group_sizes.filter(F.col("_size") > rows_per_part))
    estimated_pairs = large_groups.agg(F.sum(F.col("_size") ** 2 / 2)).first()[0] or 0
    num_partitions = math.ceil(
        df.count() / ROWS_PER_TASK + estimated_pairs / PAIRS_PER_TASK
    )

    num_parts = F.coalesce(F.ceil(F.col("_size") / rows_per_part).cast("int"), F.lit(1))
    row_part = salt([id_col], num_parts)
    other_part = F.col("_other")
    tiles = (
        df.join(large_groups, key, "left")
        .withColumn("_other", explode_salts(num_parts))
        .select(
            F.xxhash64(
                key, F.least(row_part, other_part), F.greatest(row_part, other_part)
            ).alias("_tile"),
            F.signum(row_part - other_part).cast("int").alias("_side"),
            *df.drop(key).columns,
        )
        .repartition(max(num_partitions, shuffle_partitions(df.sparkSession)), "_tile")
        .sortWithinPartitions("_tile", "_side")
    )

    def find_matching_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            predicate = pair_filter(table)
            ids = table[id_col].combine_chunks()
            for left, right in _iter_pair_indices(table):
                if (mask := predicate(left, right)).any():
                    yield pa.record_batch(
                        {"a": ids.take(left[mask]), "b": ids.take(right[mask])}
                    )

    pairs = tiles.mapInArrow(
        find_matching_pairs, df.select(id_col, id_col).toDF("a", "b").schema
    )
    return (
        pairs.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF(f"{id_col}_a", f"{id_col}_b")
        .distinct()
    )
