"""Test record linkage when hundreds of accounts share placeholder contact details. All accounts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinloom.learning import comparison, linkage
from tests.support import assert_rows_equal, collect_rows

GUEST_COUNT = 300
CRM = """user_id string, first_name string, last_name string, email string, phone string,
    address struct<line1: string, postal_code: string>, updated_at timestamp"""


@pytest.fixture(scope="module")
def crm(spark):
    rng = random.Random(3)

    def random_word(alphabet="abcdefghiklmnoprstuvwz"):
        return "".join(rng.choices(alphabet, k=10))

    def make_account(
        user_id, first, last, street, email="none@example.com", phone="000-000-0000"
    ):
        return user_id, first, last, email, phone, (street, random_word()), None

    def maybe_add_typo(text):
        return rng.choice([text, text, text[:-1] + "x"])

    accounts = []
    for n in range(200):
        details, contacts = (random_word(), random_word(), random_word()), (
            f"{random_word()}@example.com",
            random_word("23456789"),
        )
        accounts += [
            make_account(
                f"member {n} {copy_index}", *map(maybe_add_typo, details), *contacts
            )
            for copy_index in range(2)
        ]
    for n in range(GUEST_COUNT):
        first, last, street = random_word(), random_word(), random_word()
        accounts.append(make_account(f"guest {n}", first, last, street))
        duplicate_variants = {
            "typos": [(first[1:], last + "x", street + "x")],
            "swapped": [(last, first, street + "x")],
            "short form": [(first[:3], last, street + "x")],
            "no first name": [(None, last, street + "x")],
            "renamed": [(first, last, street + "x"), (first, "aaaaaa", street + "x")],
            "same street": [(first + "x", last + "x", street)],
        }
        if n < len(duplicate_variants):
            user_id = list(duplicate_variants)[n]
            accounts += [
                make_account(user_id, *details)
                for details in duplicate_variants[user_id]
            ]
    return spark.createDataFrame(accounts, CRM)


def test_prunes_placeholder_contact_pairs_without_losing_matches(crm, monkeypatch):
    pair_counts = []
    models = []
    original_fit = linkage.LinkageModel.fit

    def compare_pairs_spy(pairs_df, *args, **kwargs):
        pair_counts.append(pairs_df.count())
        return comparison.compare_pairs(pairs_df, *args, **kwargs)

    def fit_once(*args):
        models.append(models[0] if models else original_fit(*args))
        return models[0]

    monkeypatch.setattr(linkage, "compare_pairs", compare_pairs_spy)
    monkeypatch.setattr(linkage.LinkageModel, "fit", fit_once)
    matches = collect_rows(linkage.find_likely_duplicates(crm))
    assert sum(pair_counts) < 3 * GUEST_COUNT
    assert {(row["user_id_a"], row["user_id_b"]) for row in matches} >= {
        ("guest 0", "typos"),
        ("guest 1", "swapped"),
        ("guest 2", "short form"),
        ("guest 3", "no first name"),
        ("guest 4", "renamed"),
        ("guest 5", "same street"),
    }
    assert_rows_equal(
        linkage.find_likely_duplicates(crm, crowd_above=10 * GUEST_COUNT), matches
    )
    assert pair_counts[-1] > GUEST_COUNT**2 / 2


def test_character_count_prefilter_has_no_false_negatives(spark):
    rng = random.Random(4)
    names = {
        "".join(rng.choices("aq1ж𝒜", [6, 2, 1, 1, 1], k=rng.randint(1, 14)))
        for _ in range(300)
    }
    names = spark.createDataFrame([(name,) for name in names], "name string").coalesce(
        1
    )
    names = names.select(
        "name",
        comparison.character_count_bitmask("name"),
        comparison.max_edit_distance("name"),
    )
    pairs_df = names.toDF("a", "counts_a", "edits_a").crossJoin(
        names.toDF("b", "counts_b", "edits_b")
    )
    close_pairs_df = pairs_df.filter(
        comparison.name_similarity(F.col("a"), F.col("b"))
        >= comparison.CLOSE_MATCH_THRESHOLD
    )
    columns = (
        close_pairs_df.select("counts_a", "counts_b", F.greatest("edits_a", "edits_b"))
        .toArrow()
        .columns
    )
    candidate_mask = comparison.may_be_close(
        *(column.to_numpy().view(np.uint64) for column in columns)
    )
    assert len(candidate_mask) > 1_000 and candidate_mask.all()
