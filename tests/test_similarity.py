"""Test similarity joins against brute-force pairwise comparison in plain Python."""

import math
import random
from collections import defaultdict
from itertools import combinations, combinations_with_replacement

from kinloom.operators.similarity import (
    match_by_edit_distance,
    find_lsh_candidates,
    compute_text_signatures,
    find_similar_texts,
)
from tests.support import (
    QUERIES,
    assert_rows_equal,
    trim_and_lower,
    collect_rows,
    table,
)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def test_fuzzy_name_matches(spark, data_dir):
    blocks = defaultdict(set)
    scores = defaultdict(list)
    for row in table(data_dir, "crm_profiles"):
        first_name = trim_and_lower(row["first_name"])
        last_name = trim_and_lower(row["last_name"])
        postal_code = (
            ((row["address"] or {}).get("postal_code") or "").replace(" ", "").upper()
        )
        if first_name and last_name and postal_code:
            blocks[postal_code, last_name[0]].add(
                (row["user_id"], f"{first_name} {last_name}")
            )
    for block in blocks.values():
        for (a, name_a), (b, name_b) in combinations(sorted(block), 2):
            distance = edit_distance(name_a, name_b)
            max_length = max(len(name_a), len(name_b))
            if a != b and 5 * distance <= max_length:
                scores[a, b].append(1 - distance / max_length)
    expected = [
        {"user_id_a": a, "user_id_b": b, "match_score": max(pair_scores)}
        for (a, b), pair_scores in scores.items()
    ]
    assert_rows_equal(QUERIES["fuzzy_name_matches"](spark, data_dir), expected)


def test_match_by_edit_distance_finds_all_pairs_in_dense_block(spark):
    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("a🎁", [3, 1], k=rng.randint(1, 22))) for _ in range(260)}
    )
    pairs = combinations_with_replacement(texts, 2)
    expected = [
        (a, b) for a, b in pairs if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    actual = collect_rows(
        match_by_edit_distance(
            spark.createDataFrame(
                [("k", text) for text in texts], "k string, text string"
            ),
            ["k"],
        )
    )
    assert (
        sorted(tuple(sorted((row["text_a"], row["text_b"]))) for row in actual)
        == expected
    )


def test_approx_similar_profiles(spark, data_dir):
    profiles, scores = set(), defaultdict(set)
    for row in table(data_dir, "crm_profiles"):
        parts = [
            row["first_name"] or "",
            row["last_name"],
            (row["address"] or {}).get("line1"),
        ]
        if trim_and_lower(parts[1]) and trim_and_lower(parts[2]):
            text = " ".join(filter(None, " ".join(parts).lower().split(" ")))
            profiles.add(
                (
                    row["user_id"],
                    frozenset(
                        text[start : start + 3] for start in range(len(text) - 2)
                    ),
                )
            )
    for (a, trigrams_a), (b, trigrams_b) in combinations(profiles, 2):
        intersection_size = len(trigrams_a & trigrams_b)
        if (
            a != b
            and (
                score := intersection_size
                / (len(trigrams_a) + len(trigrams_b) - intersection_size)
            )
            >= 0.7
        ):
            scores[min(a, b), max(a, b)].add(score)
    result_rows = collect_rows(QUERIES["approx_similar_profiles"](spark, data_dir))
    actual = {
        (row["user_id_a"], row["user_id_b"]): row["similarity"] for row in result_rows
    }
    assert len(actual) == len(result_rows)
    assert all(score in scores.get(pair, ()) for pair, score in actual.items())
    false_negatives = scores.keys() - actual.keys()
    assert len(false_negatives) <= math.ceil(0.1 * len(scores))
    assert not any(1.0 in scores[pair] for pair in false_negatives)


def test_lsh_prunes_common_word_candidates_without_losing_matches(spark):
    # Generate synthetic address lines whose delivery notes share a small vocabulary.
    rng = random.Random(2)

    def generate_word(length):
        return "".join(rng.choices("abcdefghiklmnoprstuvwé🎁", k=length))

    vocabulary = [generate_word(5) for _ in range(22)]
    note_word_counts = [0, 3, 4, 5, 6] * 8 + [100] * 200
    texts = [
        " ".join(
            [
                generate_word(12),
                generate_word(14),
                "street",
                *rng.choices(vocabulary, k=count),
            ]
        )
        for count in note_word_counts
    ]
    texts += [f"{text} {generate_word(5)}" for text in texts[:60]]
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    signatures_df = compute_text_signatures(texts_df, 48, 7)
    bands = {row["text"]: set(row["signatures"]) for row in collect_rows(signatures_df)}
    colliding_pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if bands[a] & bands[b]
    ]
    scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in colliding_pairs
    }
    expected = {pair: score for pair, score in scores.items() if score >= 0.7}

    assert len(expected) >= 60 and len(colliding_pairs) > 2_000
    assert find_lsh_candidates(signatures_df, 0.7).count() < 2 * len(expected)
    actual = find_similar_texts(texts_df).filter("text_a != text_b").collect()
    assert {tuple(sorted((a, b))): score for a, b, score in actual} == expected
