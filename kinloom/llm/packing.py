"""Bulk-synchronous best-fit bin packing of tokenized documents into training sequences.

Each round range-partitions the pending pieces together with the gaps (the free space in open sequences) and sorts
them by descending size. Conceptually, each gap is pushed onto a stack and each piece pops the smallest gap that
fits it. The stack is never built: its depth is a distributed prefix sum, and each piece is matched to the preceding
gap at the same depth. Pieces that compete for a gap are therefore assigned in rank order. The gap sizes are then
updated for the next round.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.functions.json_values import typed_literal
from kinloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    segment_ids,
)
from kinloom.llm.columns import map_text_batches, unique_column_name
from kinloom.llm.tokens import TOKEN_ID, Encoding
from kinloom.session import shuffle_partitions
from kinloom.sources.tables import union_all
from kinloom.sources.workspace import materialize

CAPACITY = 2048
MIN_ROWS_PER_RANGE = 64
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    encoding: Encoding = Encoding(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per ``piece``, with its ``start`` and ``length`` in tokens and its ``ids``.

    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full.
    ``ids`` holds little-endian uint32 values. A null or empty text produces only the end id. Each row is treated
    as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    encode = encoding.encoder(docs.sparkSession)

    def tokenize_and_split(texts: list[bytes]) -> pa.ListArray:
        ids, token_offsets = encode(texts)
        piece_offsets = sizes_to_offsets(-(-np.diff(token_offsets) // capacity))
        doc_idx = segment_ids(piece_offsets)
        piece_idx = np.arange(piece_offsets[-1])
        boundaries = np.concatenate(
            [
                [0],
                token_offsets[doc_idx + 1]
                - (piece_offsets[doc_idx + 1] - 1 - piece_idx) * capacity,
            ]
        )
        fields = to_struct_array(
            piece=(piece_idx - piece_offsets[doc_idx]).astype(np.int32),
            start=boundaries[:-1] - token_offsets[doc_idx],
            length=np.diff(boundaries),
            ids=to_binary_array(ids, boundaries * TOKEN_ID.itemsize).cast(pa.binary()),
        )
        return to_list_array(fields, piece_offsets)

    return docs.select(
        id_column, map_text_batches(tokenize_and_split, PIECES, text).alias("pieces")
    ).select(id_column, F.inline("pieces"))


def _counts_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pending pieces and open gaps by size. At most about ``2 * capacity`` counts are collected."""
    gap_counts, piece_counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in state.groupBy("is_piece", "size").count().collect():
        (piece_counts if is_piece else gap_counts)[size] = count
    return piece_counts, gap_counts


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the largest size class, from token and piece counts.

    Smaller classes open no sequences until they become the largest, so they first fill the gaps left by longer pieces.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    max_size = np.flatnonzero(piece_counts)[-1]
    in_largest_class = sizes > min(
        capacity // (capacity // max_size + 1), 3 * max_size // 4
    )
    lower_bound = 0
    for size in np.flatnonzero(piece_counts * in_largest_class):
        excess_tokens = ((piece_counts - gap_counts) * sizes)[size:].sum()
        excess_pieces = piece_counts[size:].sum() - (gap_counts * (sizes // size)).sum()
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(lower_bound)


def _max_pieces_per_gap(piece_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Return the maximum number of pieces that a gap of each size can accept in one round.

    The limit is the number of times the longest pending piece fits in the gap, capped at the gap's share of all
    pieces. This keeps the number of rounds low even when many small pieces share a sequence.
    """
    max_size = np.flatnonzero(piece_counts)[-1]
    return np.clip(
        np.arange(len(gap_counts)) // max_size,
        1,
        -(-piece_counts.sum() // gap_counts[max_size:].sum()),
    )


def _at(values: np.ndarray, place: Column) -> Column:
    return typed_literal(values.tolist(), "array<bigint>")[place]


def _with_stack_levels(entries: DataFrame, run_counts: np.ndarray) -> DataFrame:
    """Add each entry's ``range`` partition in the sort order and the stack ``level`` that it pushes or pops.

    ``run_counts`` holds the row count of each ``run`` of equal-sized entries; even runs are gaps and odd runs are
    pieces. Each run maps to one range, or is split by hash into several if it is large. Range boundaries therefore
    need no sampling and are deterministic across task retries.
    """
    run = F.col("run")
    range_col = F.col("range")
    key_hash = F.shiftrightunsigned(F.xxhash64("key"), 32)
    rows_per_range = max(
        run_counts.sum() // (4 * shuffle_partitions(entries.sparkSession)),
        MIN_ROWS_PER_RANGE,
    )
    splits = -(-run_counts // rows_per_range)
    range_offsets = sizes_to_offsets(splits)
    with_range = entries.withColumn(
        "range", _at(range_offsets, run) + F.shiftright(key_hash * _at(splits, run), 32)
    )
    range_counts = np.repeat(run_counts * (splits == 1), splits)
    if splits.max() > 1:
        for range_id, count in (
            with_range.filter(_at(splits, run) > 1).groupBy("range").count().collect()
        ):
            range_counts[range_id] = count
    depths = sizes_to_offsets(
        np.where(segment_ids(range_offsets) % 2, -range_counts, range_counts)
    )
    rank = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_hash, "key", "seat")
    )
    return with_range.withColumn(
        "level",
        _at(depths, range_col) + F.when(F.col("is_piece"), 1 - rank).otherwise(rank),
    )


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Run one matching round, setting ``host`` to each piece's assigned sequence, or null if it is unmatched."""
    is_piece = F.col("is_piece")
    size = F.col("size")
    slots_per_gap = _max_pieces_per_gap(piece_counts, gap_counts)
    entries = state.select(
        "*",
        F.explode(
            F.sequence(
                F.lit(1), F.when(is_piece, 1).otherwise(_at(slots_per_gap, size))
            )
        ).alias("seat"),
        (2 * (len(piece_counts) - 1 - size) + is_piece.cast("int")).alias("run"),
    )
    with_levels = _with_stack_levels(
        entries,
        np.column_stack([gap_counts * slots_per_gap, piece_counts])[::-1].ravel(),
    )
    # Each run crosses a level at most once, so a window partition has at most ``2 * capacity`` rows.
    level_window = Window.partitionBy("level").orderBy("range")
    return with_levels.withColumn(
        "host", F.when(is_piece, F.lag("key").over(level_window))
    ).filter(F.col("seat") == 1)


def _apply_matches(matched: DataFrame) -> DataFrame:
    """Return the unmatched pieces and the remaining size of each gap, with its newly assigned pieces in ``taken``."""
    is_placed = F.isnotnull("host")
    return matched.groupBy(
        (F.col("is_piece") & ~is_placed).alias("is_piece"),
        F.coalesce("host", "key").alias("key"),
    ).agg(
        F.sum(F.when(is_placed, -F.col("size")).otherwise(F.col("size"))).alias("size"),
        F.collect_list(F.when(is_placed, F.struct("key", "size"))).alias("taken"),
    )


def _compute_placements(pending: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each piece, given its ``key`` and ``size``."""
    spark = pending.sparkSession
    state = pending.withColumn("is_piece", F.lit(True))
    num_sequences = 0
    placements = [pending.limit(0).withColumn("sequence_id", F.lit(0).cast("long"))]
    while True:
        piece_counts, gap_counts = _counts_by_size(state, capacity)
        if not piece_counts.any():
            break
        min_size = int(np.flatnonzero(piece_counts)[0])
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        new_gaps = spark.range(num_sequences, num_sequences + num_new).select(
            "id", F.lit(capacity).cast("long"), F.lit(False)
        )
        num_sequences += num_new
        gap_counts[:min_size] = 0
        gap_counts[capacity] += num_new
        candidates = state.filter(F.col("size") >= min_size).union(new_gaps)
        round_result = materialize(
            _apply_matches(_match_pieces_to_gaps(candidates, piece_counts, gap_counts))
        )
        placements.append(
            round_result.select(F.col("key").alias("sequence_id"), F.inline("taken"))
        )
        state = round_result.select("key", "size", "is_piece")
    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "key")
    return union_all(placements).select(
        "key",
        "sequence_id",
        (F.sum("size").over(window) - F.col("size")).alias("offset"),
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int = CAPACITY, length: str = "length"
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and a contiguous ``offset`` using best-fit bin packing.

    Each row is placed once, including duplicates; ties are broken by a hash of its input position. Rows whose
    ``length`` is null or outside ``[1, capacity]`` get nulls. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and empty input gives empty output. Each round handles at least one size class, so a corpus takes
    ten to twenty rounds over progressively fewer rows.
    """
    key = unique_column_name(pieces, "key")
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key, F.monotonically_increasing_id()
        )
    )
    pending = keyed.select(
        F.col(key).alias("key"), F.col(length).cast("long").alias("size")
    )
    placements = _compute_placements(
        pending.filter(F.col("size").between(1, capacity)), capacity
    )
    return keyed.join(placements.withColumnRenamed("key", key), key, "left").drop(key)


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and ``pieces`` metadata for attention masks."""
    metadata = F.struct("offset", "length", id_column, "piece", "start")
    parts = F.array_sort(F.collect_list(F.struct(metadata.alias("piece"), "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.piece").alias("pieces"),
        )
    )
