import corpus_pipeline
from kinloom.llm import queries
from kinloom.llm.staging import stage
from tests.llm import brute_force
from tests.llm.support import random_text, split_words, write_tables
from tests.llm.test_simhash import expected_groups
from tests.support import assert_rows_equal, collect_rows, table


def ids(docs):
    return [{"doc_id": doc["doc_id"]} for doc in docs]


def check_quality(spark, corpus, before, after):
    assert_rows_equal(
        queries.quality_verdicts(spark, corpus).filter("kept").select("doc_id"),
        ids(after),
    )
    assert all(doc in before for doc in after)


def check_near_duplicates(spark, corpus, before, after):
    assert_rows_equal(
        ids(after),
        [{"doc_id": canonical_id} for canonical_id, _ in expected_groups(before)],
    )


def check_repeats(spark, corpus, before, after):
    expected = list(
        zip(before, brute_force.deduplicate_words([doc["text"] for doc in before], 35))
    )
    assert_rows_equal(
        [{"doc_id": doc["doc_id"], "words": split_words(doc["text"])} for doc in after],
        [
            {"doc_id": doc["doc_id"], "words": words}
            for doc, words in expected
            if words or not split_words(doc["text"])
        ],
    )
    assert all(
        doc in after for doc, words in expected if words == split_words(doc["text"])
    )
    assert all(doc in before or doc["n_chars"] == len(doc["text"]) for doc in after)


def check_contamination(spark, corpus, before, after):
    hits = brute_force.benchmark_hits(
        [doc["text"] for doc in before], table(corpus, "benchmark")
    )
    assert_rows_equal(
        after,
        [doc for doc, (_, hit_positions, _) in zip(before, hits) if not hit_positions],
    )


def check_packing(spark, corpus, before, after):
    brute_force.sequence_count(after, 2048)
    chunks = [
        {name: row[name] for name in row if name not in ("sequence_id", "offset")}
        for row in after
    ]
    assert_rows_equal(chunks, list(brute_force.chunk_documents(before)))


CHECKS = (
    check_quality,
    check_near_duplicates,
    check_repeats,
    check_contamination,
    check_packing,
)


def test_each_stage_correctly_transforms_upstream_output(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for (_, transform), check in zip(corpus_pipeline.STAGES, CHECKS, strict=True):
        assert docs_df.dtypes == input_dtypes
        before = collect_rows(docs_df)
        docs_df = stage(transform(spark, docs_df, corpus))
        check(spark, corpus, before, collect_rows(docs_df))


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = random_text("passage", 40)
    clean_texts = [random_text(1, 200), random_text(2, 200)]
    texts = [
        f"{clean_texts[0]} {passage}",
        f"{passage} {clean_texts[1]}",
        f"{passage} {clean_texts[1]}",
        "short",
        random_text(3, 200),
    ]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    corpus = write_tables(
        tmp_path, {"documents": documents, "benchmark": [(1, random_text(3, 10))]}
    )
    expected_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(clean_texts)
    ]
    check_packing(
        spark, corpus, expected_docs, collect_rows(corpus_pipeline.run(spark, corpus))
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd_corpus):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    for (_, transform), check in list(zip(corpus_pipeline.STAGES, CHECKS))[2:4]:
        check(
            spark,
            odd_corpus,
            collect_rows(docs_df),
            collect_rows(transform(spark, docs_df, odd_corpus)),
        )
