"""Language identification using hyperdimensional computing.

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by binding (multiplying elementwise) its
letter vectors, each rotated by its distance from the end to preserve order. A text vector bundles (sums) its n-gram
vectors, and a language prototype bundles its text vectors. Texts are classified by cosine similarity to the
prototypes.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.arrays import (
    to_struct_array,
    sizes_to_offsets,
    dictionary_encode,
    segment_ids,
)
from kinloom.llm.columns import (
    broadcast_object,
    map_text_batches,
    iter_text_batches,
    to_utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
NGRAM_SIZE = 3
CODE_POINT_BITS = 21
# Block sizes for building and bundling n-gram vectors.
NGRAMS_PER_BLOCK = 1_024
TEXTS_PER_BLOCK = 512


def _normalize_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased, space-padded texts.

    Characters other than letters and combining marks are replaced with spaces.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lookup = np.full(int(code_points.max()) + 1, ord(" "))
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = code_point
    return lookup[code_points], sizes_to_offsets(map(len, padded))


@dataclass(frozen=True)
class _NgramMatrix:
    """A sparse matrix of texts by distinct n-grams in COO format, sorted by n-gram, with L2-normalized rows."""

    text: np.ndarray
    gram: np.ndarray
    weight: np.ndarray
    letters: np.ndarray


def _build_ngram_matrix(texts: list[bytes]) -> _NgramMatrix:
    """Build the matrix of trigrams centred on each letter.

    Weights are the square root of the relative frequency, so that repeated words do not dominate.
    """
    code_points, offsets = _normalize_code_points(texts)
    packed = (
        code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
    ) << CODE_POINT_BITS | code_points[2:]
    is_letter = code_points[1:-1] != ord(" ")
    codes, vocab = dictionary_encode(packed[is_letter])
    cells, counts = np.unique(
        codes * len(texts) + segment_ids(offsets)[1:-1][is_letter], return_counts=True
    )
    ngram_ids, text_ids = np.divmod(cells, len(texts))
    letters = (
        vocab.to_numpy()[:, None] >> CODE_POINT_BITS * np.arange(NGRAM_SIZE)[::-1]
        & (1 << CODE_POINT_BITS) - 1
    )
    return _NgramMatrix(
        text_ids,
        ngram_ids,
        np.sqrt(counts / np.bincount(text_ids, counts)[text_ids]),
        letters,
    )


@dataclass(frozen=True)
class HypervectorEncoder:
    """Text encoder whose random letter vectors derive from the seed, so they match across tasks for any alphabet."""

    dimensions: int = 2_048
    seed: int = 0

    def letter_signs(self, code_points: np.ndarray) -> np.ndarray:
        """Return a row of sign bits per code point, set where its vector is -1, so that binding reduces to XOR."""
        num_bytes = -(-self.dimensions // 8)
        digests = b"".join(
            hashlib.shake_128(f"{self.seed}:{point}".encode()).digest(num_bytes)
            for point in code_points
        )
        return np.unpackbits(
            np.frombuffer(digests, np.uint8).reshape(-1, num_bytes),
            axis=1,
            count=self.dimensions,
        )

    def bundle(self, texts: list[bytes], group_ids: np.ndarray) -> np.ndarray:
        """Sum the weighted n-gram vectors of the texts in each group. ``group_ids`` are zero-based."""
        ngrams = _build_ngram_matrix(texts)
        code_points, letter_ids = np.unique(ngrams.letters, return_inverse=True)
        signs = self.letter_signs(code_points)
        rotated = [
            np.packbits(np.roll(signs, NGRAM_SIZE - 1 - pos, axis=1), axis=1)
            for pos in range(NGRAM_SIZE)
        ]
        bundles = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        for start in range(0, len(letter_ids), NGRAMS_PER_BLOCK):
            block = letter_ids[start : start + NGRAMS_PER_BLOCK]
            ngram_bits = np.bitwise_xor.reduce(
                [rotated[pos][block[:, pos]] for pos in range(NGRAM_SIZE)]
            )
            vectors = (
                1
                - 2
                * np.unpackbits(ngram_bits, axis=1, count=self.dimensions).view(np.int8)
            ).astype(np.float32)
            cells = slice(
                *np.searchsorted(ngrams.gram, [start, start + NGRAMS_PER_BLOCK])
            )
            rows, block_groups = dictionary_encode(group_ids[ngrams.text[cells]])
            flat_indices = rows * len(block) + ngrams.gram[cells] - start
            weights = np.bincount(
                flat_indices, ngrams.weight[cells], len(block_groups) * len(block)
            ).astype(np.float32)
            bundles[block_groups.to_numpy()] += (
                weights.reshape(len(block_groups), -1) @ vectors
            )
        return bundles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one L2-normalized prototype for each of the sorted ``languages``."""

    space: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def _nearest(self, texts: list[bytes]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = [
            row
            for row, text in enumerate(texts)
            if any(map(str.isalpha, text.decode(errors="replace")))
        ]
        for start in range(0, len(rows) if self.languages else 0, TEXTS_PER_BLOCK):
            block = rows[start : start + TEXTS_PER_BLOCK]
            vectors = self.space.bundle(
                [texts[row] for row in block], np.arange(len(block))
            )
            cosines = _l2_normalize(vectors) @ self.prototypes.T
            labels[block], scores[block] = np.take(
                self.languages, cosines.argmax(axis=1)
            ), cosines.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()), score=scores.clip(0, 1)
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` (cosine similarity, clipped at 0) columns.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was learned.
        Ties resolve to the first language. Each row is classified independently on its full text, including duplicates.
        """
        profiles_bc = broadcast_object(docs.sparkSession, self)
        prediction = map_text_batches(
            lambda texts: profiles_bc.value._nearest(texts),
            "lang_pred string, score double",
            text,
        )
        return with_struct_fields(docs, prediction)


def train_language_profiles(
    docs: DataFrame,
    encoder: HypervectorEncoder = HypervectorEncoder(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageProfiles:
    """Train one prototype per language from the rows with a non-null ``lang``, weighting all rows equally.

    Vectors are pre-aggregated per partition, so even a heavily skewed language costs one vector per task. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` labels, which bounds the data collected and broadcast.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang} has more than {MAX_LANGUAGES} values, so it cannot hold languages"
        )
    lang_ids = {language: lang_id for lang_id, language in enumerate(languages)}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions))
        for texts, rows in iter_text_batches(batches, "text"):
            group_ids, batch_languages = dictionary_encode(rows.column("lang"))
            for language, vector in zip(
                batch_languages.to_pylist(), encoder.bundle(texts, group_ids)
            ):
                sums[lang_ids[language]] += vector
        for lang_id, vector in sums.items():
            yield pa.record_batch(
                {
                    "cell": lang_id * encoder.dimensions
                    + np.arange(encoder.dimensions),
                    "value": vector,
                }
            )

    totals = (
        labelled.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    is_nonzero = prototypes.any(axis=1)
    return LanguageProfiles(
        encoder,
        tuple(np.compress(is_nonzero, languages).tolist()),
        _l2_normalize(prototypes[is_nonzero]),
    )
