"""Batch tokenization that produces the same ids as calling the tokenizer directly, but several times faster.

A byte-level BPE never merges a visible character with the whitespace after it, or a letter with punctuation.
Texts are split at those boundaries, and frequent chunks are tokenized once per worker instead of once per occurrence.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from kinloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    dictionary_encode,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# Limits on the per-worker token id cache: number of chunks and bytes per chunk.
MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 32
WORDS_PER_CALL = 100

# UTF-8 lead bytes of all non-ASCII whitespace, grouped by encoded length.
TWO_BYTE_SPACE_LEAD = 0xC2
THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)
PUNCTUATION = ".,"

type Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Encoding:
    """A ``tokenizers`` JSON file (default: the 50k byte-level BPE in ``$TOKENIZER_DIR``) and the end token id."""

    path: str | None = None
    end_id: int = 0

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(
            self.path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def largest_id(self) -> int:
        return max(self.end_id, *self.load().get_vocab().values())

    def encoder(self, spark: SparkSession) -> Encode:
        """Build a task-side function mapping texts to concatenated token ids and offsets; ``end_id`` ends each text."""
        tokenizer, end_id = self.load(), self.end_id
        use_chunking = _supports_chunked_encoding(tokenizer)
        # Workers reuse broadcast values across tasks, so the empty dict becomes a per-worker chunk cache.
        broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

        def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            token_ids, offsets = _encode(texts, *broadcast_state.value, use_chunking)
            return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether chunks encode the same alone as in context. If not, the tokenizer is given whole texts."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or set(token.content) & set(f" \n{PUNCTUATION}")
            for token in added_tokens
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines known not to follow whitespace, and of punctuation after a-z."""
    previous, current = data[:-1], data[1:]
    spaces = (
        np.flatnonzero(
            ((current == ord(" ")) | (current == ord("\n"))) & (previous > ord(" "))
        )
        + 1
    )
    two_back = data.take(spaces - 2, mode="clip")
    three_back = data.take(spaces - 3, mode="clip")
    spaces = spaces[
        (two_back != TWO_BYTE_SPACE_LEAD) & ~np.isin(three_back, THREE_BYTE_SPACE_LEADS)
    ]
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    return np.concatenate(
        [
            spaces,
            *(
                np.flatnonzero(after_letter & (current == ord(char))) + 1
                for char in PUNCTUATION
            ),
        ]
    )


def _is_space_prefixed_word(chunk: str) -> bool:
    """Return whether a chunk starts with whitespace and ends in a visible character, making it safe to concatenate."""
    return chunk[0] in " \n" and chunk[-1] != " " and chunk[-1].isprintable()


def _tokenize_joined(chunks: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Return each chunk's token ids using one tokenizer call. Chunk boundaries must be safe split points."""
    encoded = tokenizer.encode("".join(chunks), add_special_tokens=False)
    token_ids = np.array(encoded.ids, TOKEN_ID).tobytes()
    if len(chunks) == 1:
        return [token_ids]
    split_points = (
        np.searchsorted(
            [start for start, _ in encoded.offsets], sizes_to_offsets(map(len, chunks))
        )
        * TOKEN_ID.itemsize
    )
    return [token_ids[start:stop] for start, stop in pairwise(split_points.tolist())]


def _encode_chunks(
    chunks: list[bytes],
    tokenizer: Tokenizer,
    cache: dict[bytes, bytes],
    use_chunking: bool,
) -> list[bytes]:
    encoded_chunks = list(map(cache.get, chunks))
    if len(cache) > MAX_CACHED_CHUNKS:
        # Frequent chunks tend to be cached early, so evict the newest entries.
        for _ in range(len(cache) // 4):
            cache.popitem()
    cache_misses = {
        index: chunks[index].decode(errors="replace")
        for index, token_ids in enumerate(encoded_chunks)
        if token_ids is None
    }
    word_indices = [
        index
        for index, text in cache_misses.items()
        if use_chunking and _is_space_prefixed_word(text)
    ]
    for indices in (
        *batched(word_indices, WORDS_PER_CALL),
        *batched(cache_misses.keys() - word_indices, 1),
    ):
        for index, token_ids in zip(
            indices,
            _tokenize_joined([cache_misses[index] for index in indices], tokenizer),
        ):
            encoded_chunks[index] = token_ids
            if len(chunks[index]) <= MAX_CACHED_CHUNK_BYTES:
                cache[chunks[index]] = token_ids
    return encoded_chunks


def _encode(
    texts: list[bytes],
    tokenizer: Tokenizer,
    cache: dict[bytes, bytes],
    use_chunking: bool,
) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets(map(len, texts))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[text_offsets] = True
    if use_chunking:
        is_split_point[_find_safe_split_points(data)] = True
    split_points = np.flatnonzero(is_split_point)
    codes, chunks = dictionary_encode(to_binary_array(data, split_points))
    encoded_chunks = _encode_chunks(
        chunks.to_numpy(zero_copy_only=False).tolist(), tokenizer, cache, use_chunking
    )
    chunk_offsets = sizes_to_offsets(map(len, encoded_chunks)) // TOKEN_ID.itemsize
    token_counts = np.diff(chunk_offsets)[codes]
    token_ids = np.frombuffer(b"".join(encoded_chunks), TOKEN_ID)[
        concat_ranges(chunk_offsets[codes], token_counts)
    ]
    return (
        token_ids,
        sizes_to_offsets(token_counts)[np.searchsorted(split_points, text_offsets)],
    )
