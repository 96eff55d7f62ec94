"""Tests for substring deduplication and benchmark decontamination."""

import hashlib
import random

import duckdb
import numpy as np
import pytest

from kinloom.llm import decontamination, equivalent_sql, queries, substrings
from tests.llm import brute_force
from tests.llm.support import make_documents_df, random_text, split_words
from tests.support import assert_rows_equal, collect_rows, table


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_texts(seed, count, max_words, vocabulary="abc"):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, equivalent_sql.REPEATED_PASSAGES),
        (queries.benchmark_overlap, equivalent_sql.BENCHMARK_OVERLAP),
    ],
    ids=["repeated_passages", "benchmark_overlap"],
)
def test_queries_match_equivalent_sql(spark, corpus, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        assert_rows_equal(
            query(spark, corpus), connection.sql(statement).to_arrow_table().to_pylist()
        )


def test_difference_covers_generate_all_residues():
    for period, cover in substrings.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_match_brute_force(spark, odd_corpus):
    docs = table(odd_corpus, "documents")
    expected = []
    for doc, retained_words in zip(
        docs, brute_force.deduplicate_words([doc["text"] for doc in docs], 35)
    ):
        num_words = len(split_words(doc["text"]))
        counts = {"n_words": num_words, "n_removed": num_words - len(retained_words)}
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "kept_sha256": sha256(" ".join(retained_words)),
            }
        )
    assert_rows_equal(queries.repeated_passages(spark, odd_corpus), expected)


def test_removes_only_full_window_duplicates_at_every_alignment(spark):
    period = substrings.AnchorLayout(35).period
    alignments = [
        (length, a, b)
        for length in (34, 35)
        for a in range(period)
        for b in range(period)
    ]
    cases = [
        (offset, alignment[0], random_text(str(alignment), alignment[0]))
        for alignment in alignments
        for offset in alignment[1:]
    ]
    texts = [
        f"own{doc_id} " * offset + passage
        for doc_id, (offset, _, passage) in enumerate(cases)
    ]
    for row in collect_rows(substrings.remove_repeats(make_documents_df(spark, texts))):
        offset, length, _ = cases[row["doc_id"]]
        assert row["removed_spans"] == (
            [{"start": offset, "stop": offset + 35}] if length == 35 else []
        )


@pytest.mark.parametrize("window", [1, 8, 12])
def test_custom_window_sizes_match_brute_force_on_repetitive_texts(spark, window):
    texts = random_texts(window, 60, 90, "ab" if window > 10 else "abc")
    deduplicated = collect_rows(
        substrings.remove_repeats(make_documents_df(spark, texts), window).orderBy(
            "doc_id"
        )
    )
    assert [
        split_words(row["kept_text"]) for row in deduplicated
    ] == brute_force.deduplicate_words(texts, window)


def test_deduplication_preserves_whitespace_and_passthrough_columns(spark):
    docs_df = make_documents_df(
        spark, ["Title\n\nx y z\tend  é\n", "x y z", " as  it\nwas "]
    )
    docs_df = docs_df.selectExpr("*", "7 AS _id_key", "'old' AS n_words")
    deduplicated = collect_rows(
        substrings.remove_repeats(docs_df, window=3).orderBy("doc_id")
    )
    assert [row["kept_text"] for row in deduplicated] == [
        "Title\n\nend  é",
        "",
        " as  it\nwas ",
    ]
    assert [(row["_id_key"], row["n_words"]) for row in deduplicated] == [
        (7, 6),
        (7, 3),
        (7, 3),
    ]


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 100])
def test_contamination_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    texts = random_texts(1, 40, 700, "abcdefgh")
    items = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(random_texts(2, 24, 9, "abcdefgh"))
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    result_df = decontamination.find_contamination(
        make_documents_df(spark, texts), benchmark_df, window=4, shard_bytes=shard_bytes
    )
    expected = brute_force.benchmark_hits(texts, items, 4)
    for row, (num_words, hit_positions, item_ids) in zip(
        collect_rows(result_df.orderBy("doc_id")), expected, strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            num_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            position
            for span in row["hit_spans"]
            for position in range(span["start"], span["stop"])
        } == hit_positions


def test_builds_shards_on_executors_without_rewriting_corpus(
    spark, tmp_path, monkeypatch
):
    texts = [random_text(seed, 12) for seed in range(6)]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = make_documents_df(spark, texts[:4]).toDF("item_id", "text")
    monkeypatch.setattr(
        type(benchmark_df),
        "toLocalIterator",
        lambda *_: pytest.fail("The benchmark left the tasks"),
    )
    result_df = decontamination.find_contamination(
        docs_df, benchmark_df, shard_bytes=100
    )
    assert sorted(result_df.inputFiles()) == sorted(docs_df.inputFiles())
    assert [row["item_ids"] for row in collect_rows(result_df.orderBy("doc_id"))] == [
        ["0"],
        ["1"],
        ["2"],
        ["3"],
        [],
        [],
    ]


def test_wu_manber_shifts_do_not_skip_matches():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 500, 20_000)
    starts = np.unique(
        np.append(rng.integers(0, len(codes) - 9, 300), [0, len(codes) - 10])
    )
    match_starts, pattern_ids = decontamination.WuManber(
        codes[starts[:, None] + np.arange(10)]
    ).search(codes)
    assert sorted(zip(match_starts, pattern_ids)) == list(
        zip(starts, range(len(starts)))
    )
