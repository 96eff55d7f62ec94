"""Detect benchmark contamination in a corpus using word-level Wu-Manber multi-pattern search.

At each position, the last block of words in the window is looked up in a shift table, which gives the distance to
the next possible match. When the shift is zero, the block's hash selects a bucket of benchmark windows, a prefix
hash filters those candidates, and a word-by-word comparison verifies the match.

Spark tasks index the benchmark in shards of bounded size and write them to the shared folder, from which the
search tasks read them one at a time. The corpus is scanned once and never shuffled.
"""

import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.arrays import (
    HASH_MULTIPLIER,
    to_struct_array,
    coverage_mask,
    dictionary_encode,
    concat_ranges,
    segment_sums,
)
from kinloom.llm.columns import iter_text_batches, to_utf8_bytes, with_struct_fields
from kinloom.llm.words import (
    NOT_ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    make_translation_table,
    split_words,
)
from kinloom.sources.objects import arrow_uri
from kinloom.sources.workspace import new_folder

WINDOW_SIZE = 10
BLOCK_SIZE = 2
SHARD_BYTES = 8 << 20
# The scan of a batch is vectorized across cursors, each covering a segment of this many words.
SCAN_SEGMENT_SIZE = 256
TRANSLATION_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower_case=True)
MATCH_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, hit_spans: {SPANS_TYPE}, item_ids: array<string>>"


def _hash_rows(rows: np.ndarray, bits: int) -> np.ndarray:
    """Hash each row of word codes to a ``bits``-bit integer."""
    hashes = np.zeros(len(rows), np.uint64)
    for codes in rows.T:
        hashes = (hashes + codes.astype(np.uint64)) * np.uint64(HASH_MULTIPLIER)
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class WuManber:
    """Wu-Manber matcher for distinct, equal-width ``patterns``, given as rows of word codes."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.width = patterns.shape[1]
        self.block = min(BLOCK_SIZE, self.width)
        self.bits = max(16, len(patterns).bit_length() + 3)
        max_shift = self.width - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for stop in range(self.block, self.width + 1):
            self.shifts[
                _hash_rows(patterns[:, stop - self.block : stop], self.bits)
            ] = (self.width - stop)
        keys = self._bucket_keys(patterns)
        self.by_bucket = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_bucket]

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Return sort keys with the suffix hash (the bucket) in the high bits and the prefix hash in the low bits."""
        return _hash_rows(windows[:, -self.block :], self.bits) << 32 | _hash_rows(
            windows[:, : -self.block], 32
        )

    def _possible_starts(self, windows: np.ndarray) -> np.ndarray:
        cursors = np.arange(0, len(windows), SCAN_SEGMENT_SIZE)
        limits = np.minimum(cursors + SCAN_SEGMENT_SIZE, len(windows))
        candidates = []
        while len(cursors):
            shifts = self.shifts[_hash_rows(windows[cursors, -self.block :], self.bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        if len(codes) < self.width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(codes, self.width)
        starts = self._possible_starts(windows)
        keys = self._bucket_keys(windows[starts])
        key_offsets = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - key_offsets
        starts = np.repeat(starts, counts)
        pattern_ids = self.by_bucket[concat_ranges(key_offsets, counts)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index of a shard's windows of one width. Pattern n occurs in ``items[bounds[n]:bounds[n + 1]]``."""

    searcher: WuManber
    items: np.ndarray
    bounds: np.ndarray


class BenchmarkShard:
    """Searchable benchmark items, indexed per window width so that short items do not reduce the others' shifts."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window: int
    ) -> None:
        words = split_words(texts, TRANSLATION_TABLE)
        codes, vocab = dictionary_encode(words.as_array())
        self.item_ids = item_ids
        self.codes = {word: code for code, word in enumerate(vocab.to_pylist())}
        self.windows = []
        widths = np.minimum(np.diff(words.bounds), window)[words.owner]
        for width in np.unique(widths).tolist():
            starts = np.flatnonzero((widths == width) & words.starts_window(width))
            rows = sliding_window_view(codes.astype(np.int32), width)[starts]
            patterns, pattern_ids = np.unique(rows, axis=0, return_inverse=True)
            pattern_ids, items = np.divmod(
                np.unique(pattern_ids * len(texts) + words.owner[starts]), len(texts)
            )
            offsets = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
            self.windows.append(
                _WindowIndex(WuManber(patterns), items.astype(np.int32), offsets)
            )

    def search(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the matched words and the ids of the items matched in each text."""
        batch_codes, vocab = dictionary_encode(words.as_array())
        codes = np.array(
            [self.codes.get(word, -1) for word in vocab.to_numpy(zero_copy_only=False)],
            int,
        )[batch_codes]
        hit_mask = np.zeros(len(words), bool)
        matched_items = [set() for _ in words.bounds[1:]]
        for index in self.windows:
            width = index.searcher.width
            stride = len(index.bounds)
            starts, pattern_ids = index.searcher.search(codes)
            in_same_text = words.owner[starts] == words.owner[starts + width - 1]
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            hit_mask |= coverage_mask(len(words), starts, starts + width)
            for row, pattern_id in zip(
                *np.divmod(
                    np.unique(words.owner[starts] * stride + pattern_ids), stride
                )
            ):
                matched_items[row].update(
                    index.items[
                        index.bounds[pattern_id] : index.bounds[pattern_id + 1]
                    ].tolist()
                )
        return hit_mask, [
            {self.item_ids[item] for item in items} - {None} for items in matched_items
        ]


def _build_shards(
    items: Iterable[tuple], window: int, shard_bytes: int
) -> Iterator[BenchmarkShard]:
    """Group items into shards of at most ``shard_bytes`` of text. An oversized item gets its own shard."""
    item_ids, texts, buffered_bytes = [], [], 0
    for item_id, text in items:
        if texts and buffered_bytes + len(text) > shard_bytes:
            yield BenchmarkShard(item_ids, texts, window)
            item_ids, texts, buffered_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        buffered_bytes += len(text) + 1
    if texts:
        yield BenchmarkShard(item_ids, texts, window)


def _write_shards(
    benchmark: DataFrame, uri: str, window: int, shard_bytes: int
) -> list[str]:
    """Build and write the shards on executors and return their file names, which are unique per task attempt."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base_path)
        partition_items = (
            (item["item_id"], item["text"])
            for batch in batches
            for item in batch.to_pylist()
        )
        for shard in _build_shards(partition_items, window, shard_bytes):
            name = f"shard-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(f"{base_path}/{name}") as file:
                file.write(cloudpickle.dumps(shard))
            yield pa.record_batch({"name": [name]})

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        to_utf8_bytes("text").alias("text"),
    )
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    # Target 80% of a shard per partition, so that few partitions overflow into a tiny second shard.
    num_partitions = total_bytes * 5 // (4 * shard_bytes) + 1
    shard_names = (
        items.repartition(num_partitions, "item_id", "text")
        .distinct()
        .mapInArrow(write_partition, "name string")
    )
    return [row.name for row in shard_names.collect()]


def _read_shard(uri: str, name: str) -> BenchmarkShard:
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{base_path}/{name}") as file:
        return pickle.loads(file.read())


def _search_shard(
    texts: list[bytes], shard: BenchmarkShard, previous: pa.StructArray | None
) -> pa.StructArray:
    """Search the texts against one shard and merge the matches with the ``previous`` results."""
    words = split_words(texts, TRANSLATION_TABLE)
    hit_mask, matched_ids = shard.search(words)
    if previous is not None:
        spans = previous.field("hit_spans")
        hit_mask |= coverage_mask(
            len(words), words.numbers(spans, "start"), words.numbers(spans, "stop")
        )
        matched_ids = [
            new.union(old)
            for new, old in zip(matched_ids, previous.field("item_ids").to_pylist())
        ]
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=segment_sums(hit_mask, words.bounds),
        hit_spans=words.spans(hit_mask),
        item_ids=pa.array(
            [sorted(item_ids) for item_ids in matched_ids], pa.list_(pa.string())
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark ``text``.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), ``item_ids`` (sorted strings) and ``contaminated``,
    replacing existing columns with those names. A-Z is lowercased, and non-alphanumeric ASCII separates words.

    An item shorter than ``window`` is matched as a single window; null texts and texts without words never match.
    Items with a null ``item_id`` count towards hits but are omitted from ``item_ids``, which is deduplicated.
    Documents are searched independently, including duplicates. They are read once, and each batch is searched
    against every shard.
    """
    spark = docs.sparkSession
    uri = arrow_uri(spark, new_folder(spark, "benchmark"))
    shard_names = _write_shards(benchmark, uri, window, shard_bytes)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_cached = lru_cache(maxsize=1)(_read_shard)
        for batch in batches:
            text_batches = [texts for texts, _ in iter_text_batches([batch], "text")]
            results = [None] * len(text_batches)
            shards = (
                (read_cached(uri, name) for name in shard_names)
                if shard_names
                else [BenchmarkShard([], [], window)]
            )
            for shard in shards:
                results = [
                    _search_shard(texts, shard, previous)
                    for texts, previous in zip(text_batches, results)
                ]
            yield from results

    # Marked nondeterministic only to stop the optimizer from copying the UDF into a filter and running it twice.
    matches = F.arrow_udf(search, MATCH_SCHEMA).asNondeterministic()(
        F.struct(to_utf8_bytes(text).alias("text"))
    )
    return with_struct_fields(docs, matches).withColumn(
        "contaminated", F.col("n_hit") > 0
    )
