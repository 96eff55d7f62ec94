"""Tests for language identification and toxicity classification. All inline texts are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest

from kinloom.llm import language, queries, toxicity
from tests.llm.support import make_documents_df, random_text
from tests.support import assert_rows_equal, collect_rows, table


def in_fold(doc_id, fold, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.document_languages, (2, 4)), (queries.toxicity_scores, (1, 3))],
)
def test_scores_every_document(spark, corpus, query, fold):
    doc_ids = [doc["doc_id"] for doc in table(corpus, "documents")]
    expected = [
        {"doc_id": doc_id, "held_out": in_fold(doc_id, *fold)} for doc_id in doc_ids
    ]
    assert_rows_equal(
        query(spark, corpus)
        .filter("score BETWEEN 0 AND 1")
        .select("doc_id", "held_out"),
        expected,
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(sample_dir, "documents")}
    held_out = collect_rows(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)


def test_text_vector_is_weighted_sum_of_trigram_hypervectors():
    encoder = language.HypervectorEncoder(dimensions=200)
    text = f" {random_text(0, 600)} 日本 "
    char_vectors = {
        char: 1 - 2 * encoder.letter_signs([ord(char)])[0].astype(int)
        for char in set(text)
    }
    trigrams = Counter(
        text[start : start + 3]
        for start in range(len(text) - 2)
        if text[start + 1] != " "
    )
    expected = sum(
        np.sqrt(count / trigrams.total())
        * np.roll(char_vectors[a], 2)
        * np.roll(char_vectors[b], 1)
        * char_vectors[c]
        for (a, b, c), count in trigrams.items()
    )
    assert encoder.bundle([b"other", text.upper().encode()], np.arange(2))[
        1
    ] == pytest.approx(expected, abs=1e-4)


def test_language_is_undetermined_without_letters_or_training_data(spark):
    examples = [
        ("the cat", "en"),
        ("кошка спит", "ru"),
        ("the cat", "same"),
        ("12", "none"),
        ("x", None),
    ]
    labeled_df = spark.createDataFrame(examples, "text string, lang string")
    docs_df = make_documents_df(
        spark, [None, "", "12 ?", "The cat!", "Кошка"]
    ).selectExpr("*", "'old' score")

    def train_and_predict(train_df):
        return [
            row["lang_pred"]
            for row in collect_rows(
                language.train_language_profiles(train_df)
                .identify(docs_df)
                .orderBy("doc_id")
            )
        ]

    assert train_and_predict(labeled_df) == ["und", "und", "und", "en", "ru"]
    assert train_and_predict(labeled_df.limit(0)) == ["und"] * 5


def test_toxicity_recall_and_precision_on_held_out_documents(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {
        label["doc_id"]: label["toxic"] for label in table(large_sample_dir, "labels")
    }
    held_out = collect_rows(
        queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in held_out)


def test_learns_word_order_from_skip_grams(spark):
    def make_text(seed, is_toxic):
        return f"{random_text(seed, 20)} " + (
            "you {} fool" if is_toxic else "fool {} you"
        ).format(random_text(f"gap{seed}", 1))

    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(80)], "doc_id bigint, toxic int"
    )
    model = toxicity.train_toxicity_model(
        make_documents_df(spark, [make_text(seed, seed % 2) for seed in range(80)]),
        labels_df,
    )
    test_df = make_documents_df(
        spark,
        [
            make_text(100, True),
            make_text(101, False),
            f"{random_text(0, 50_000)} «You utter FOOL»",
        ],
    )
    assert [
        row["predicted"] for row in collect_rows(model.score(test_df).orderBy("doc_id"))
    ] == [1, 0, 1]


def test_detects_unseen_form_of_toxic_term_by_stem(spark):
    texts = [
        f"{random_text(seed, 20)} {f'crétin{seed}' if seed % 2 else 'ami'}"
        for seed in range(80)
    ]
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(80)], "doc_id bigint, toxic int"
    )
    model = toxicity.train_toxicity_model(make_documents_df(spark, texts), labels_df)
    test_df = make_documents_df(
        spark,
        [f"{random_text(100, 20)} CRÉTINES", f"{random_text(100, 20)} crème", "", None],
    )
    assert [
        row["predicted"] for row in collect_rows(model.score(test_df).orderBy("doc_id"))
    ] == [1, 0, 0, 0]


def test_learns_rare_toxic_term_among_frequent_features(spark):
    frequent_toxic_texts = [
        f"{random_text(f'rant{seed % 10}', 200)} {seed}" for seed in range(100)
    ]
    rare_toxic_texts = [f"{random_text(f'rare{seed}', 5)} zzyzx" for seed in range(5)]
    texts = [
        *frequent_toxic_texts,
        *rare_toxic_texts,
        *(random_text(seed, 20) for seed in range(1500)),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 105)) for n in range(len(texts))], "doc_id bigint, toxic int"
    )
    model = toxicity.train_toxicity_model(make_documents_df(spark, texts), labels_df)
    test_df = make_documents_df(
        spark, [f"{random_text('unseen', 5)} zzyzx", random_text("unseen", 5)]
    )
    assert [
        row["predicted"] for row in collect_rows(model.score(test_df).orderBy("doc_id"))
    ] == [1, 0]


def test_l1_regularization_zeroes_uninformative_weights():
    features = np.random.default_rng(0).random((400, 50)) < 0.3
    examples = [np.flatnonzero(row) for row in features]
    weights, _ = toxicity.Ftrl(alpha=1.0, l1=2.0).fit(
        examples, features[:, 7].astype(float), np.ones(50)
    )
    assert weights.argmax() == 7
    assert np.count_nonzero(weights) <= 10
