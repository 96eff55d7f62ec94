"""Test within-group pair generation against a brute-force Python reference."""

from itertools import combinations

import pytest

from kinloom.operators.pairs import generate_filtered_pairs


@pytest.mark.parametrize("part_rows", [7, 1_000])
def test_filtered_pairs_match_brute_force_regardless_of_chunk_size(spark, part_rows):
    groups = {
        "large": range(400),
        "overlapping": range(390, 410),
        "two": [500, 502],
        "one": [600],
        None: [700, 704],
    }
    members = [
        (group, number) for group, numbers in groups.items() for number in numbers
    ]

    def make_pair_filter(rows):
        numbers = rows["number"].to_numpy()
        return lambda i, j: (numbers[i] + numbers[j]) % 3 == 0

    pairs_df = generate_filtered_pairs(
        spark.createDataFrame(members, "k string, number int"),
        "k",
        "number",
        make_pair_filter,
        part_rows,
    )
    all_pairs = {
        pair
        for group, numbers in groups.items()
        if group
        for pair in combinations(numbers, 2)
    }
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        pair for pair in all_pairs if sum(pair) % 3 == 0
    )
