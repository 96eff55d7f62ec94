"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most k bits differ in at most k blocks. Each distinct fingerprint is bucketed by
every combination of all but k blocks, each bucket is self-joined, and candidates are verified by Hamming distance.
Oversized buckets are not truncated. They are split in the same way, on the bits where their members still differ.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.llm.columns import map_text_batches, document_join_keys, unique_column_name
from kinloom.llm.staging import releasing_shuffles, stage
from kinloom.llm.words import WHITESPACE, make_translation_table, split_words
from kinloom.operators.graph import connected_components, local_connected_components
from kinloom.operators.skew import salted_join
from kinloom.sources.tables import union_all
from kinloom.sources.workspace import materialize, materialize_counted

FINGERPRINT_BITS = 64
SHINGLE_SIZE = 3
SEED = 42
MAX_DISTANCE = 3
# Choosing 3 of 6 blocks gives 20 keys of about 32 bits, so unrelated documents rarely collide, even among billions.
BLOCKS_PER_KEY = 3
BUCKET_LIMIT = 2_048
TRANSLATION_TABLE = make_translation_table(WHITESPACE, lower_case=True)
BUCKET_COLUMNS = ["mask", "key"]


def _compute_fingerprints(texts: list[bytes], shingle: int) -> pa.Array:
    words = split_words(texts, TRANSLATION_TABLE)
    shingle_starts = np.flatnonzero(
        words.starts_window(shingle) | (words.positions() == 0)
    )
    doc_indices = words.owner[shingle_starts]
    starts = words.offsets[shingle_starts]
    stops = (
        words.offsets[
            np.minimum(shingle_starts + shingle, words.bounds[doc_indices + 1])
        ]
        - 1
    )
    shingles = map(
        words.data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingle_starts)
    )
    # Count bit votes by byte value first, which takes 8 counts per shingle instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts))
        for byte in hash_bytes
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    majority = 2 * votes > np.bincount(doc_indices, minlength=len(texts))[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column | str, shingle: int = SHINGLE_SIZE) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    A-Z is lowercased and every occurrence of a shingle counts. A text with fewer than ``shingle`` words forms one
    shingle; a text that is null or has no words has fingerprint 0.
    """
    return map_text_batches(
        lambda texts: _compute_fingerprints(texts, shingle), "bigint", text
    )


def to_hex(value: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(value), FINGERPRINT_BITS // 4, "0"))


def _split_into_block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of a long round-robin across an array of ``num_blocks`` masks."""
    bit_masks = F.transform(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda n: F.call_function("shiftleft", _long_literal(1), n),
    )
    set_bits = F.filter(bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, index: index % num_blocks == block_index
        )
        return F.aggregate(
            block_bits, _long_literal(0), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_block_mask)


def _long_literal(bits: int) -> Column:
    return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")


def _initial_masks(max_distance: int, blocks_per_key: int) -> Column:
    num_blocks = max_distance + blocks_per_key
    blocks = [
        sum(1 << bit for bit in range(block_index, FINGERPRINT_BITS, num_blocks))
        for block_index in range(num_blocks)
    ]
    return F.array(
        *(
            _long_literal(sum(key_blocks))
            for key_blocks in combinations(blocks, blocks_per_key)
        )
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_spanning_edges(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Merge-join sorted (mask, key, fingerprint) rows with themselves and link each match to its component's root."""
    masks, keys, fingerprints = rows
    bucket_ids = np.cumsum((masks != np.roll(masks, 1)) | (keys != np.roll(keys, 1)))
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, "right")
        - np.arange(len(fingerprints))
        - 1
    )
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(fingerprints))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        left = left[remaining_in_bucket[left] >= offset]
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"src": nodes[roots != nodes], "dst": roots[roots != nodes]})


def _find_verified_edges(bucketed: DataFrame, max_distance: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [
                    rows,
                    [
                        batch.column(name).to_numpy()
                        for name in [*BUCKET_COLUMNS, "fingerprint"]
                    ],
                ]
            )
            in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
            yield _find_spanning_edges(rows[:, ~in_last_bucket], max_distance)
            rows = rows[:, in_last_bucket]
        yield _find_spanning_edges(rows, max_distance)

    return (
        bucketed.repartition(*BUCKET_COLUMNS)
        .sortWithinPartitions(*BUCKET_COLUMNS)
        .mapInArrow(verify_candidates, "src bigint, dst bigint")
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    blocks_per_key: int = BLOCKS_PER_KEY,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Build ``src``-``dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    Buckets larger than ``bucket_limit`` are split before comparison; the limit does not affect the result.
    Each split fixes at least one more bit, so the loop terminates. A bucket that differs in ``max_distance`` bits
    or fewer cannot be split, but is small.
    """
    bucketed = _assign_buckets(
        distinct_fingerprints, _initial_masks(max_distance, blocks_per_key)
    )
    edge_dfs = []
    while True:
        differing_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        refined_masks = F.transform(
            _split_into_block_masks(F.col("differing"), max_distance + 1),
            lambda block: block.bitwiseOR(F.col("mask")),
        )
        oversized_buckets, num_oversized = materialize_counted(
            bucketed.groupBy(*BUCKET_COLUMNS)
            .agg(F.count("*").alias("size"), differing_bits.alias("differing"))
            .filter(F.col("size") > max(bucket_limit, 2**max_distance))
            .select(*BUCKET_COLUMNS, refined_masks.alias("finer"))
        )
        if not num_oversized:
            return union_all([*edge_dfs, _find_verified_edges(bucketed, max_distance)])
        flagged = materialize(
            salted_join(
                bucketed, oversized_buckets, BUCKET_COLUMNS, ["fingerprint"], "left"
            )
        )
        edge_dfs.append(
            _find_verified_edges(
                flagged.filter(F.isnull("finer")).drop("finer"), max_distance
            )
        )
        bucketed = materialize(_assign_buckets(flagged, F.col("finer")).distinct())


def _select_group_representatives(
    fingerprints: DataFrame,
    order_by: Sequence[str],
    max_distance: int,
    bucket_limit: int,
) -> DataFrame:
    """Map each distinct ``fingerprint`` of a materialized input to its group's ``first`` row by ``order_by``, nulls last."""
    sort_key = F.struct(F.isnull(order_by[0]).alias("unnamed"), *order_by)
    with releasing_shuffles(fingerprints.sparkSession):
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = build_fingerprint_edges(
            distinct_fingerprints, max_distance, bucket_limit=bucket_limit
        )
        components = connected_components(
            edges.select(
                *(F.col(endpoint).cast("string") for endpoint in ("src", "dst"))
            )
        )
        members = materialize(
            distinct_fingerprints.join(
                components.withColumn("fingerprint", F.col("node").cast("long")),
                "fingerprint",
            )
        )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    reassigned = salted_join(
        members.drop("first"), representatives, ["component"], ["fingerprint"]
    ).select("fingerprint", "first")
    return (
        distinct_fingerprints.unionByName(reassigned)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate component.

    Texts that are null or have no words share fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            fingerprint(text_column, shingle).alias("fingerprint"),
        )
    )
    grouped = salted_join(
        fingerprints,
        _select_group_representatives(fingerprints, ["id"], max_distance, bucket_limit),
        ["fingerprint"],
        ["id"],
    )
    return grouped.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the smallest id (nulls last), then the smallest text hash."""
    join_keys = document_join_keys(docs, id_column, text_column)
    key_columns = [
        F.col(id_column).alias("id"),
        *(key.alias(name) for name, key in join_keys.items()),
    ]
    fingerprints = materialize(
        docs.select(
            *key_columns, fingerprint(text_column, shingle).alias("fingerprint")
        )
    )
    representatives = _select_group_representatives(
        fingerprints, ["id", *join_keys], max_distance, BUCKET_LIMIT
    )
    retained_keys = stage(
        representatives.select(*(f"first.{name}" for name in join_keys)).distinct()
    )
    row_number_column = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy(*join_keys).orderBy(*join_keys)
    ranked = (
        docs.withColumns(join_keys)
        .join(retained_keys, list(join_keys), "left_semi")
        .withColumn(row_number_column, F.row_number().over(dedup_window))
    )
    return ranked.filter(F.col(row_number_column) == 1).drop(
        row_number_column, *join_keys
    )
