"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every residue. Any two
word positions can therefore be shifted onto the cover by a common offset smaller than the period. If ``window`` words
match at both positions, so do the ``window - period + 1`` words after the shift: the two share an aligned anchor.

Only anchors, about a quarter of all positions, are counted across the corpus. Each shared anchor is then extended to
the full windows that contain it, and only those windows are counted. Both passes look for hashes that occur once.
This allows map-side aggregation, so even a passage in a third of all documents causes no skew or pairwise matching.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.arrays import (
    to_struct_array,
    coverage_mask,
    segment_sums,
    window_hashes,
)
from kinloom.llm.columns import (
    map_text_batches,
    iter_text_batches,
    document_join_keys,
    unique_column_name,
    with_struct_fields,
)
from kinloom.llm.staging import stage
from kinloom.llm.words import (
    SPACE,
    SPANS_TYPE,
    WHITESPACE,
    Words,
    make_translation_table,
    split_words,
)

WINDOW = 35
TRANSLATION_TABLE = make_translation_table(WHITESPACE)
RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)

# An anchor hash collision only costs an unnecessary extension, so a shorter hash is enough.
ANCHOR_HASH = {"hash": "bigint"}
WINDOW_HASH = {"hash": "bigint", "check": "int"}
BITS_BY_TYPE = {"bigint": 64, "int": 32}

# Perfect difference sets keyed by period; these are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor positions for a window length. Anchors span over a third of the window to limit chance matches."""

    window: int

    @property
    def period(self) -> int:
        return max(
            (period for period in DIFFERENCE_COVERS if 3 * period <= 2 * self.window),
            default=1,
        )

    @property
    def width(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return a mask of the words that start an anchor."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return in_cover[words.positions() % self.period] & words.starts_window(
            self.width
        )

    def extensions(self, words: Words, unique_anchors: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that start a full window containing a non-unique anchor."""
        is_shared = self.anchors(words)
        is_shared[words.numbers(unique_anchors)] = False
        shared_anchors = np.flatnonzero(is_shared)
        earliest_starts = np.maximum(
            shared_anchors - self.period + 1, words.bounds[words.owner[shared_anchors]]
        )
        return coverage_mask(
            len(words), earliest_starts, shared_anchors + 1
        ) & words.starts_window(self.window)


def _find_unique_window_positions(
    docs: DataFrame,
    key_names: list[str],
    text_column: str,
    select_starts: Callable[[Words, pa.RecordBatch], np.ndarray],
    width: int,
    hash_types: dict[str, str],
) -> DataFrame:
    """Collect, per document key, the selected positions whose ``width``-word window is unique among all selected."""

    def emit_window_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, batch in iter_text_batches(batches, text_column):
            words = split_words(texts, TRANSLATION_TABLE)
            starts = np.flatnonzero(select_starts(words, batch))
            columns = {
                key: batch.column(key).take(words.owner[starts]) for key in key_names
            }
            columns["place"] = words.positions()[starts].astype(np.int32)
            for (name, sql_type), word_hashes in zip(
                hash_types.items(), words.hashes()
            ):
                columns[name] = (
                    window_hashes(word_hashes, starts, width)
                    >> (64 - BITS_BY_TYPE[sql_type])
                ).astype(f"int{BITS_BY_TYPE[sql_type]}")
            yield pa.record_batch(columns)

    schema = ", ".join(
        map(
            " ".join,
            [*docs.select(*key_names).dtypes, ("place", "int"), *hash_types.items()],
        )
    )
    hash_counts = (
        docs.mapInArrow(emit_window_hashes, schema)
        .groupBy(*hash_types)
        .agg(
            F.count("*").alias("times"),
            *(F.max(name).alias(name) for name in [*key_names, "place"]),
        )
    )
    return (
        hash_counts.filter(F.col("times") == 1)
        .repartition(*key_names)
        .groupBy(*key_names)
        .agg(F.collect_list("place"))
    )


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the flagged words, and the whitespace after each, from a text."""
    in_word = np.frombuffer(b" " + text.translate(TRANSLATION_TABLE), np.uint8) != SPACE
    word_numbers = np.cumsum(in_word[1:] & ~in_word[:-1])
    return (
        np.frombuffer(text, np.uint8)[
            np.concatenate([[True], ~is_removed])[word_numbers]
        ]
        .tobytes()
        .rstrip()
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that occurs more than once, within or across documents.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (in word positions) and ``kept_text``, overwriting columns with
    those names. Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    so duplicate rows lose all their words. Remaining text keeps its formatting; texts without repeats are unchanged.
    Null text is treated as empty; ids may be null or duplicated. Windows are compared by 96-bit hashes.
    """
    layout = AnchorLayout(window)
    join_keys = document_join_keys(docs, id_column, text_column)
    unique_anchors_column = unique_column_name(docs, "lone_anchors")
    unique_windows_column = unique_column_name(docs, "lone_windows")

    def deduplicate_batch(
        texts: list[bytes], unique_anchors: pa.ListArray, unique_windows: pa.ListArray
    ) -> pa.StructArray:
        words = split_words(texts, TRANSLATION_TABLE)
        is_repeat_start = layout.extensions(words, unique_anchors)
        is_repeat_start[words.numbers(unique_windows)] = False
        starts = np.flatnonzero(is_repeat_start)
        is_removed = coverage_mask(len(words), starts, starts + window)
        removed_counts = segment_sums(is_removed, words.bounds)
        for row in np.flatnonzero(removed_counts):
            texts[row] = _remove_words(
                texts[row], is_removed[words.bounds[row] : words.bounds[row + 1]]
            )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            n_removed=removed_counts,
            removed_spans=words.spans(is_removed),
            kept_text=pa.array(texts, pa.binary()).view(pa.string()),
        )

    def select_anchors(words: Words, _: pa.RecordBatch) -> np.ndarray:
        return layout.anchors(words)

    def select_candidate_windows(words: Words, batch: pa.RecordBatch) -> np.ndarray:
        return layout.extensions(words, batch.column(unique_anchors_column))

    keyed_docs = docs.withColumns(join_keys)
    key_names = list(join_keys)
    unique_positions = _find_unique_window_positions(
        keyed_docs.select(*key_names, text_column),
        key_names,
        text_column,
        select_anchors,
        layout.width,
        ANCHOR_HASH,
    )
    docs_with_anchors = keyed_docs.join(
        stage(unique_positions.toDF(*key_names, unique_anchors_column)),
        key_names,
        "left",
    )
    # Both uses of docs_with_anchors have the same columns, so Spark shuffles the texts only once.
    unique_positions = _find_unique_window_positions(
        docs_with_anchors,
        key_names,
        text_column,
        select_candidate_windows,
        window,
        WINDOW_HASH,
    ).toDF(*key_names, unique_windows_column)
    result = with_struct_fields(
        docs_with_anchors.join(unique_positions, key_names, "left"),
        map_text_batches(
            deduplicate_batch,
            RESULT_SCHEMA,
            text_column,
            unique_anchors_column,
            unique_windows_column,
        ),
    )
    return result.drop(*key_names, unique_anchors_column, unique_windows_column)
