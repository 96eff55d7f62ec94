"""Text similarity joins that use signature-based blocking to avoid comparing all pairs."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.operators.pairs import generate_filtered_pairs
from kinloom.operators.skew import salted_join
from kinloom.session import shuffle_partitions
from kinloom.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trigram bitmap sizes, in 64-bit words. Every text gets a narrow bitmap; texts that would saturate it also get a wide one.
NARROW_WORDS = 2
WIDE_WORDS = 32
WIDE_FROM_TRIGRAMS = 64


def edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the Levenshtein distance normalized by the length of the longer text."""
    return 1 - F.try_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )


def match_by_edit_distance(
    texts: DataFrame, blocking_keys: Sequence[str], characters_per_edit: int = 5
) -> DataFrame:
    """Find text pairs in each block with at most one edit per ``characters_per_edit`` characters of the longer text.

    Returns the blocking keys, ``text_a``, ``text_b`` and ``score``, including self-pairs. The candidate filter has no
    false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011): if k edits are allowed and the longer text is
    split into k + 1 segments, the shorter text contains at least one segment unchanged, near its original position.
    """
    texts = materialize(texts.select(*blocking_keys, "text").distinct())
    size = F.col("size")
    segment_index = F.col("piece")
    max_edits = F.floor(size / characters_per_edit).cast("int")

    def segment_start(index: Column) -> Column:
        return F.floor(index * size.cast("long") / (max_edits + 1)).cast("int")

    def extract_segment(text_col: str, shift: Column) -> Column:
        return F.substr(
            text_col,
            segment_start(segment_index) + shift + 1,
            segment_start(segment_index + 1) - segment_start(segment_index),
        )

    def hash_segment(text_col: str, shift: Column) -> Column:
        return F.xxhash64(
            *blocking_keys, size, segment_index, extract_segment(text_col, shift)
        ).alias("signature")

    segment_indices = F.explode(F.sequence(F.lit(0), max_edits))
    longer_texts = texts.select(
        *blocking_keys, F.col("text").alias("text_a"), F.length("text").alias("size")
    )
    indexed = longer_texts.withColumn("piece", segment_indices).select(
        *blocking_keys, "text_a", hash_segment("text_a", F.lit(0))
    )

    # Probe only the lengths of other texts in the same block, so most texts generate no probes.
    probe_length = F.length("text_b")
    max_length = F.floor(
        probe_length * characters_per_edit / (characters_per_edit - 1)
    ).cast("int")
    target_lengths = texts.select(
        *blocking_keys, F.col("text").alias("text_b")
    ).withColumn("size", F.explode(F.sequence(probe_length, max_length)))
    target_lengths = salted_join(
        target_lengths,
        longer_texts.groupBy(*blocking_keys, "size").count(),
        [*blocking_keys, "size"],
        ["text_b"],
    )
    target_lengths = target_lengths.filter((size > probe_length) | (F.col("count") > 1))
    segments_after = max_edits - segment_index
    min_shift = F.greatest(-segment_index, probe_length - size - segments_after)
    max_shift = F.least(segment_index, probe_length - size + segments_after)
    probes = (
        target_lengths.withColumn("piece", segment_indices)
        .withColumn(
            "shift",
            F.explode(F.when(min_shift <= max_shift, F.sequence(min_shift, max_shift))),
        )
        .select(*blocking_keys, "text_b", hash_segment("text_b", F.col("shift")))
    )

    a, b = F.col("text_a"), F.col("text_b")
    candidates = (
        salted_join(
            probes,
            indexed,
            [*blocking_keys, "signature"],
            ["text_b"],
            keys_from=indexed,
        )
        .filter((F.length(a) > probe_length) | (a < b))
        .filter(F.levenshtein(a, b) * characters_per_edit <= F.length(a))
    )
    fuzzy_matches = (
        candidates.select(*blocking_keys, a, b)
        .distinct()
        .withColumn("score", edit_similarity(a, b))
    )
    return fuzzy_matches.union(texts.select(*blocking_keys, "text", "text", F.lit(1.0)))


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def _band_signatures(hashes: Column, num_bands: int, rows_per_band: int) -> Column:
    """Compute MinHash signatures of non-empty sets of 64-bit hashes, combined into one value per LSH band."""
    multipliers, xor_masks = np.random.default_rng(0).integers(
        1, 2**64, (2, num_bands, rows_per_band), np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_minhash(hash_sets: pa.Array) -> pa.Array:
        values = hash_sets.flatten().to_numpy().view(np.uint64)
        input_offsets = hash_sets.offsets.to_numpy()
        signatures = np.zeros((len(hash_sets), num_bands), np.uint64)
        for band in range(num_bands):
            for multiplier, xor_mask in zip(multipliers[band], xor_masks[band]):
                min_hashes = np.minimum.reduceat(
                    (values ^ xor_mask) * multiplier,
                    input_offsets[:-1] - input_offsets[0],
                )
                signatures[:, band] = signatures[:, band] * multiplier + min_hashes
        output_offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            output_offsets, signatures.ravel().view(np.int64)
        )

    return compute_minhash(hashes)


def _bitmap(hashes: Column, num_words: int) -> Column:
    """Build a bitmap of ``num_words`` 64-bit words in which each hash sets one bit."""

    @F.arrow_udf("array<bigint>")
    def build_bitmaps(hash_sets: pa.Array) -> pa.Array:
        word_index, bit_index = np.divmod(
            hash_sets.flatten().to_numpy() % (64 * num_words), 64
        )
        output_offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_words
        flat_indices = (
            np.repeat(output_offsets[:-1], np.diff(hash_sets.offsets.to_numpy()))
            + word_index
        )
        bitmaps = np.zeros(len(hash_sets) * num_words, np.int64)
        np.bitwise_or.at(bitmaps, flat_indices, 1 << bit_index)
        return pa.ListArray.from_arrays(output_offsets, bitmaps)

    return build_bitmaps(hashes)


def compute_text_signatures(
    texts: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Materialize each distinct ``text`` with an ``id``, its trigrams, trigram count, bitmaps and band signatures."""
    distinct_texts = (
        texts.select("text")
        .repartition(shuffle_partitions(texts.sparkSession), "text")
        .distinct()
    )
    trigram_sets = materialize(
        distinct_texts.withColumns(
            {"id": F.monotonically_increasing_id(), "grams": trigrams("text")}
        )
    )
    hashes = F.transform("grams", lambda gram: F.xxhash64(gram))
    size = F.array_size("grams")
    signature_columns = {
        "size": size,
        "signatures": _band_signatures(hashes, num_bands, rows_per_band),
        "narrow": _bitmap(hashes, NARROW_WORDS),
        "wide": F.when(size >= WIDE_FROM_TRIGRAMS, _bitmap(hashes, WIDE_WORDS)),
    }
    return materialize(trigram_sets.withColumns(signature_columns))


def find_lsh_candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the ``id_a``, ``id_b`` pairs that share an LSH bucket and whose Jaccard upper bound meets ``threshold``.

    Common words, such as "street" or those in delivery notes, make a fixed fraction of unrelated pairs collide.
    Each differing bitmap bit implies a trigram in only one text, so these pairs are pruned per bucket with no loss of recall.
    """
    narrow_cols = [f"narrow_{word}" for word in range(NARROW_WORDS)]
    unpacked = signatures.withColumns(
        {name: F.col("narrow")[word] for word, name in enumerate(narrow_cols)}
    )
    bands = unpacked.select(
        "id", "size", *narrow_cols, "wide", F.explode("signatures").alias("signature")
    )

    def can_meet_threshold(
        total_sizes: np.ndarray, hamming_distances: np.ndarray
    ) -> np.ndarray:
        return (total_sizes - hamming_distances) / (
            total_sizes + hamming_distances
        ) >= threshold

    def build_bitmap_filter(table: pa.Table) -> Callable:
        size = table["size"].to_numpy()
        words = [table[name].to_numpy().view(np.uint64) for name in narrow_cols]
        has_wide = table["wide"].is_valid().to_numpy()
        wide = (
            table["wide"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, WIDE_WORDS)
        )
        wide_index = np.cumsum(has_wide) - 1

        def is_candidate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            mask = can_meet_threshold(
                size[a] + size[b],
                sum(np.bitwise_count(word[a] ^ word[b]).astype(int) for word in words),
            )
            to_recheck = np.flatnonzero(mask & has_wide[a] & has_wide[b])
            a, b = a[to_recheck], b[to_recheck]
            mask[to_recheck] = can_meet_threshold(
                size[a] + size[b],
                np.bitwise_count(wide[wide_index[a]] ^ wide[wide_index[b]]).sum(1, int),
            )
            return mask

        return is_candidate

    return generate_filtered_pairs(bands, "signature", "id", build_bitmap_filter)


def find_similar_texts(
    texts: DataFrame,
    threshold: float = 0.7,
    num_bands: int = 48,
    rows_per_band: int = 7,
) -> DataFrame:
    """Find pairs of texts (three or more code points each) with a trigram Jaccard similarity of at least ``threshold``.

    Returns ``text_a``, ``text_b`` and the exact ``score``, including self-pairs. Candidates come from
    MinHash LSH; the defaults give 98% recall at a similarity of 0.7 and nearly 100% at 0.8 and above.
    Band rows carry trigram bitmaps, so texts are shuffled only for the few candidates that pass the bitmap filter.
    """
    signatures = compute_text_signatures(texts, num_bands, rows_per_band)
    pairs = find_lsh_candidates(signatures, threshold)
    for side in "ab":
        side_columns = (
            F.col(name).alias(f"{name}_{side}")
            for name in ("id", "text", "grams", "size")
        )
        pairs = pairs.join(signatures.select(*side_columns), f"id_{side}")
    intersection_size = F.array_size(F.array_intersect("grams_a", "grams_b"))
    jaccard = intersection_size / (
        F.col("size_a") + F.col("size_b") - intersection_size
    )
    matches = pairs.select("text_a", "text_b", jaccard.alias("score")).filter(
        F.col("score") >= threshold
    )
    return matches.union(signatures.select("text", "text", F.lit(1.0)))


def expand_to_account_pairs(
    text_pairs: DataFrame, account_texts: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Expand matching text pairs into pairs of different accounts, keeping the highest ``score`` for each pair."""
    pairs = text_pairs
    for side in "ab":
        side_accounts = account_texts.select(
            *blocking_keys,
            F.col("text").alias(f"text_{side}"),
            F.col("user_id").alias(side),
        )
        pairs = salted_join(
            side_accounts, pairs, [*blocking_keys, f"text_{side}"], [side]
        )
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .groupBy(
            F.least("a", "b").alias("user_id_a"),
            F.greatest("a", "b").alias("user_id_b"),
        )
        .agg(F.max("score").alias("score"))
    )
