"""Brute-force reference implementations used to verify the operators."""

import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash

from tests.llm.support import token_ids, split_words


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(words, window_size):
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def deduplicate_words(texts, window_size):
    word_lists = [split_words(text) for text in texts]
    counts = Counter(
        ngram for words in word_lists for ngram in windows(words, window_size)
    )
    deduplicated = []
    for words in word_lists:
        starts = [
            start
            for start, ngram in enumerate(windows(words, window_size))
            if counts[ngram] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = windows(words, min(3, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def fingerprint_groups(fingerprints, max_distance=3):
    groups = []
    for value in set(fingerprints):
        neighbors = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            frozenset({value}).union(*neighbors)
        ]
    return groups


def benchmark_hits(texts, items, window_size=10):
    """Yield the word count, matched word positions and sorted matching benchmark item IDs for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item in items:
        if words := tokenize(item["text"]):
            for ngram in windows(words, min(window_size, len(words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        yield len(words), hit_positions, sorted(map(str, item_ids - {None}))


def chunk_documents(docs, capacity=2048):
    for doc, ids in zip(docs, token_ids(doc["text"] for doc in docs)):
        stops = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, stop in enumerate(stops):
            start = max(0, stop - capacity)
            crc = checksum(ids[start:stop])
            yield {
                "doc_id": doc["doc_id"],
                "piece": chunk_index,
                "start": start,
                "length": stop - start,
                "ids_crc32": crc,
            }


def best_fit_decreasing(lengths, capacity):
    bins_by_free_space, num_bins = Counter(), 0
    for length in sorted(lengths, reverse=True):
        free_space = next(
            (size for size in range(length, capacity) if bins_by_free_space[size]),
            capacity,
        )
        num_bins += free_space == capacity
        bins_by_free_space[free_space] -= 1
        bins_by_free_space[free_space - length] += 1
    return num_bins


def sequence_count(packed_chunks, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)
