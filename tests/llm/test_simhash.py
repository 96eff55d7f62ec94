import random

import pytest

from kinloom.llm import queries, simhash
from kinloom.operators.graph import connected_components
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_rows, table


def expected_groups(docs):
    fingerprints = [brute_force.fingerprint(doc["text"]) for doc in docs]
    group_by_fingerprint = {
        value: group
        for group in brute_force.fingerprint_groups(fingerprints)
        for value in group
    }
    members = {}
    for doc, value in zip(docs, fingerprints):
        members.setdefault(group_by_fingerprint[value], []).append(
            (doc["doc_id"], value)
        )
    for group in members.values():
        yield min(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        ), group


def test_groups_match_brute_force(spark, corpus):
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{value:016x}", "component_id": min_doc_id}
        for min_doc_id, group in expected_groups(table(corpus, "documents"))
        for doc_id, value in group
    ]
    assert_rows_equal(queries.near_duplicates(spark, corpus), expected)


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark, odd_corpus):
    docs = table(odd_corpus, "documents")
    deduplicated = collect_rows(
        simhash.drop_near_duplicates(
            spark.read.parquet(f"{odd_corpus}/documents.parquet")
        )
    )
    assert_rows_equal(
        [{"id": row["doc_id"]} for row in deduplicated],
        [{"id": min_doc_id} for min_doc_id, _ in expected_groups(docs)],
    )
    assert all(row in docs for row in deduplicated)


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"),
    [(3, simhash.BUCKET_LIMIT), (3, 10), (1, 4), (0, 4)],
)
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, bucket_limit
):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 21)]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 7)))
        for _ in range(500)
    }
    fingerprints |= {2**64 - 2 ** (3 * step) for step in range(22)}
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )
    edges_df = simhash.build_fingerprint_edges(
        signed_df, max_distance, bucket_limit=bucket_limit
    )
    components = {}
    for row in collect_rows(
        connected_components(edges_df.selectExpr("string(src) src", "string(dst) dst"))
    ):
        components.setdefault(row["component"], set()).add(int(row["node"]) % 2**64)
    expected = {
        group
        for group in brute_force.fingerprint_groups(fingerprints, max_distance)
        if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected
