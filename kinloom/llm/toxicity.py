"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Spark draws a bounded sample of labelled texts, hashes their features and counts them by class. FTRL-proximal
(McMahan et al., 2013) then fits every feature found in at least two texts, with per-coordinate learning rates. L1
regularization sets most weights to exactly zero, and only the nonzero weights are broadcast for scoring.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.arrays import HASH_MULTIPLIER, to_list_array, dictionary_encode
from kinloom.llm.columns import broadcast_object, map_text_batches
from kinloom.llm.staging import releasing_shuffles
from kinloom.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    make_translation_table,
    split_words,
)
from kinloom.sources.workspace import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
# A feature with this log odds ratio (about 20 to 1) is scaled to a value of 1.
UNIT_LOG_ODDS = 3.0
TRANSLATION_TABLE = make_translation_table(NOT_ALPHANUMERIC)
# Latin-1, general and CJK punctuation and spaces.
UNICODE_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")

# Word offsets for each feature type: unigram, bigram and 1-skip bigram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Word prefixes of these lengths act as stems, so inflected forms of an insult share features.
STEM_LENGTHS = (4, 6)


def _hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_hashes = words.hashes()[0]
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        starts = np.flatnonzero(words.starts_window(offsets[-1] + 1))
        ngram_hashes = np.uint64(ngram_type)
        for offset in offsets:
            ngram_hashes = (ngram_hashes + word_hashes[starts + offset]) * np.uint64(
                HASH_MULTIPLIER
            )
        yield words.owner[starts], (ngram_hashes >> np.uint64(32)).astype(np.int64)


def _hash_stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_codes, vocabulary = dictionary_encode(words.as_array())
    trimmed = pc.ascii_rtrim_whitespace(vocabulary.view(pa.large_string()))
    lengths = pc.utf8_length(trimmed).to_numpy()[word_codes]
    for stem_length in STEM_LENGTHS:
        stem_codes, stems = dictionary_encode(
            pc.utf8_slice_codeunits(trimmed, 0, stem_length).view(pa.large_binary())
        )
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, stems.to_numpy(zero_copy_only=False)),
            np.int64,
            len(stems),
        )
        has_stem = lengths >= stem_length
        yield words.owner[has_stem], hashes[stem_codes][word_codes[has_stem]]


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of every feature occurrence."""
    normalized = [
        UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace")).lower().encode()
        for text in texts
    ]
    words = split_words(normalized, TRANSLATION_TABLE)
    rows, hashes = zip(*_hash_ngrams(words), *_hash_stems(words))
    return np.concatenate(rows), np.concatenate(hashes)


def _distinct_per_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    packed = np.sort(rows << 32 | values)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return to_list_array(
        packed & 0xFFFFFFFF, np.searchsorted(packed >> 32, np.arange(n_rows + 1))
    )


def _known_feature_indices(
    texts: list[bytes], known_features: np.ndarray
) -> pa.ListArray:
    """Return the indices of each text's features in the sorted ``known_features`` array."""
    rows, hashes = _extract_features(texts)
    # Sort the hashes first, which makes searching a large feature array much faster.
    packed = np.sort(hashes << 31 | rows)
    hashes, rows = packed >> 31, packed & 0x7FFFFFFF
    indices = np.searchsorted(known_features, hashes)
    found = indices < len(known_features)
    found[found] = known_features[indices[found]] == hashes[found]
    return _distinct_per_row(rows[found], indices[found], len(texts))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` applies per pass.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.03
    l2: float = 0.0
    passes: int = 10

    def _weights(self, z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit the weights and bias. Each example lists its active feature indices; feature j has value ``values[j]``."""
        bias_index = len(values)
        values = np.append(values, 1.0)
        l1 = np.append(np.full(bias_index, self.l1), 0.0)
        z, n = np.zeros((2, bias_index + 1))
        rng = np.random.default_rng(0)
        for epoch in range(1, self.passes + 1):
            for row in rng.permutation(len(examples)):
                indices = np.append(examples[row], bias_index)
                x, n_old = values[indices], n[indices]
                weights = self._weights(z[indices], n_old, epoch * l1[indices])
                gradient = (_sigmoid(weights @ x) - labels[row]) * x
                n[indices] = n_new = n_old + gradient**2
                z[indices] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        weights = self._weights(z, n, self.passes * l1)
        return weights[:bias_index], float(weights[bias_index])


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model with sorted, hashed binary ``features``, their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def _probabilities(self, texts: list[bytes]) -> pa.Array:
        indices = _known_feature_indices(texts, self.features)
        margins = np.bincount(
            indices.value_parent_indices(),
            self.weights[indices.values.to_numpy()],
            len(texts),
        )
        return pa.array(_sigmoid(margins + self.bias))

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Add or replace ``score``, computed on the full text, and ``predicted``, 1 if ``score >= threshold``.

        Null or empty texts are scored using only the bias. Rows are scored independently, including duplicates.
        """
        model_bc = broadcast_object(docs.sparkSession, self)
        scored = docs.withColumn(
            "score",
            map_text_batches(
                lambda texts: model_bc.value._probabilities(texts), "double", text
            ),
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts by id hash, with their majority ``label``. Ties count as toxic."""
    majority_labels = (
        labels.dropna().groupBy("id").agg(F.round(F.avg("label")).alias("label"))
    )
    sampled_labels = majority_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = (
        docs.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    return texts.groupBy("text").agg(F.round(F.avg("label")).alias("label"))


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that occur in at least two texts, and their log odds ratios."""
    n_texts, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    prior = (n_toxic + 1) / (n_texts + 2)
    features = map_text_batches(
        lambda batch: _distinct_per_row(*_extract_features(batch), len(batch)),
        "array<bigint>",
        "text",
    )
    counts = (
        sample.select("label", features.alias("features"))
        .select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter(F.col("texts") > 1)
    )
    posterior = (F.col("toxic") + 2 * prior) / (F.col("texts") + 2)
    toxic_log_ratio = F.log(posterior / prior)
    clean_log_ratio = F.log((1 - posterior) / (1 - prior))
    table = (
        counts.select("feature", toxic_log_ratio - clean_log_ratio)
        .toArrow()
        .sort_by("feature")
    )
    return table[0].to_numpy(), table[1].to_numpy()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_examples`` documents, joined by id to 0/1 ``labels``.

    Every feature found in at least two texts is passed to the optimizer, which stores one number per text and feature.
    Features are scaled by their squared log odds ratio, so discriminative words are learned from few examples.
    Null ids and labels are dropped. Duplicate ids or texts become one example with the majority label, toxic
    on a tie. With no examples, every text scores 0.5. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
    )
    with releasing_shuffles(docs.sparkSession):
        sample = materialize(_sample_training_examples(texts, doc_labels, max_examples))
        features, log_odds = _select_features(sample)
    values = (log_odds / UNIT_LOG_ODDS) ** 2
    features_bc = broadcast_object(docs.sparkSession, features)
    feature_indices = map_text_batches(
        lambda batch: _known_feature_indices(batch, features_bc.value),
        "array<int>",
        "text",
    )
    table = sample.select(feature_indices, "label", F.xxhash64("text")).toArrow()
    features_bc.destroy()
    examples = [indices.values.to_numpy() for indices in table[0]]
    order = np.argsort(table[2].to_numpy())
    weights, bias = optimizer.fit(
        [examples[row] for row in order], table[1].to_numpy()[order], values
    )
    return ToxicityModel(features[weights != 0], (weights * values)[weights != 0], bias)
