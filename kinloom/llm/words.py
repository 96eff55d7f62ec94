"""Vectorized word tokenization. Separators are ASCII, so texts are processed directly as UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from kinloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    dictionary_encode,
    segment_ids,
)

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def make_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are indexed across the batch, each followed by one space in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    """The byte offset of each word in ``data``."""
    bounds: np.ndarray
    """The index of each text's first word."""
    owner: np.ndarray
    """The index of the text that contains each word."""

    def __len__(self) -> int:
        return len(self.owner)

    def as_array(self) -> pa.LargeBinaryArray:
        return to_binary_array(self.data, self.offsets)

    def positions(self) -> np.ndarray:
        """Return each word's position within its text."""
        return np.arange(len(self)) - self.bounds[self.owner]

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words within their text."""
        return np.arange(len(self)) + width <= self.bounds[1:][self.owner]

    def hashes(self) -> np.ndarray:
        """Return two independent unsigned 64-bit hashes per word, with shape ``(2, n_words)``."""
        codes, vocabulary = dictionary_encode(self.as_array())
        digests = b"".join(
            map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(codes, axis=1)

    def numbers(self, lists: pa.ListArray, field: str | None = None) -> np.ndarray:
        """Convert per-text lists of positions to batch-wide word indices. For lists of structs, read ``field``."""
        positions = lists.flatten() if field is None else lists.flatten().field(field)
        return positions.to_numpy() + np.repeat(
            self.bounds[:-1], lists.value_lengths().fill_null(0).to_numpy()
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words set in ``mask``, as ``start`` and ``stop`` (exclusive) positions."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:])
        base = self.bounds[self.owner[starts]]
        return to_list_array(
            to_struct_array(start=starts - base, stop=ends + 1 - base),
            np.searchsorted(starts, self.bounds),
        )


def split_words(texts: list[bytes], table: bytes) -> Words:
    """Apply a ``table`` from ``make_translation_table`` to the texts and split them on spaces."""
    raw = np.frombuffer(b" ".join([*texts, b""]).translate(table), np.uint8)
    in_word = raw != SPACE
    is_terminator = np.roll(in_word, 1) & ~in_word
    data = raw[in_word | is_terminator]
    bounds = np.searchsorted(
        np.flatnonzero(is_terminator), sizes_to_offsets(len(text) + 1 for text in texts)
    )
    return Words(
        data,
        np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
        bounds,
        segment_ids(bounds),
    )
