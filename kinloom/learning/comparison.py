"""Pairwise comparison of account names, contacts and addresses, shared by supervised and unsupervised matching."""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.functions.text import (
    blank_to_null,
    normalize_phone,
    postal_key,
    strip_accents,
)
from kinloom.operators.activity import latest_non_null
from kinloom.operators.similarity import edit_similarity
from kinloom.operators.skew import salted_join
from kinloom.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COLUMNS = ("user_id_a", "user_id_b")
NAME_FIELDS = ("first_name", "last_name")
FIELDS = (*NAME_FIELDS, "email", "mailbox", "phone", "street", "postal_code")

# Inconsistently formatted parts of a street line: a leading or trailing unit number, a delivery
# note, and the street suffix.
STREET_NOISE = (
    r"(?is)^\s*\d+-|,?\s(apt|unit)\s.*|\(.*"
    r"|\s(street|st|avenue|ave|road|rd|lane|ln|crescent|cres|drive|dr|boulevard|blvd|court|ct)\b"
)
UNIT = r"(?i)^\s*\d+(?=-)|(?<=\sapt\s|\sunit\s)[^(]*"

# Minimum similarity for two values to count as a close match.
CLOSE_MATCH_THRESHOLD = 0.7

# Similarity floor for a name and its variant, regardless of name length.
VARIANT_SIMILARITY = 0.8


class Accounts(NamedTuple):
    """Each account's latest value per field (``newest``) and all of its historical values (``history``)."""

    newest: DataFrame
    history: DataFrame


def _normalize_for_matching(text: Column | str) -> Column:
    return blank_to_null(
        strip_accents(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")))
    )


def name_similarity(a: Column, b: Column) -> Column:
    """Return edit similarity, with a floor for name variants: a prefix, a single typo, or two transposed letters."""
    edit_distance = F.levenshtein(a, b)
    is_anagram = F.sort_array(F.split(a, "")) == F.sort_array(F.split(b, ""))
    is_variant = (
        a.startswith(b)
        | b.startswith(a)
        | (edit_distance == 1)
        | ((edit_distance == 2) & is_anagram)
    )
    has_min_length = F.least(F.length(a), F.length(b)) >= 3
    return F.greatest(
        edit_similarity(a, b), F.when(has_min_length & is_variant, VARIANT_SIMILARITY)
    )


def similarity(field: str, a: Column, b: Column) -> Column:
    return (name_similarity if field in NAME_FIELDS else edit_similarity)(a, b)


def character_count_bitmask(text: Column | str) -> Column:
    """Return a 64-bit mask of which of 32 character buckets occur at least once (low bits) and twice (high bits)."""

    def add_character(mask: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.ascii(character) % 32
        )
        return mask.bitwiseOR(bit).bitwiseOR(F.shiftleft(mask.bitwiseAND(bit), 32))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), add_character)


def max_edit_distance(text: Column | str) -> Column:
    """Return the maximum edit distance for a close match with a string of equal or shorter length, at least 1."""
    return F.greatest(
        F.floor(F.length(text) * (1 - CLOSE_MATCH_THRESHOLD) + 1e-9), F.lit(1)
    )


def may_be_close(
    mask_a: np.ndarray, mask_b: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Prefilter close matches on unsigned ``character_count_bitmask`` values: no false negatives, few false positives.

    Each edit removes at most one character from either string. For a prefix or a transposition, one string has
    no characters that the other lacks.
    """
    only_a = np.bitwise_count(mask_a & ~mask_b)
    only_b = np.bitwise_count(mask_b & ~mask_a)
    return (np.maximum(only_a, only_b) <= max_edits) | (np.minimum(only_a, only_b) == 0)


def street_unit() -> Column:
    """Extract the apartment or unit number, if any, that ``street`` omits from a CRM row's address."""
    return _normalize_for_matching(F.regexp_extract("address.line1", UNIT, 0))


def normalize_crm_rows(crm: DataFrame, *extra_columns: Column) -> DataFrame:
    """Normalize case, accents, whitespace and punctuation in the CRM ``FIELDS`` and append ``extra_columns``.

    Phone numbers are also stripped of extensions, and of country code 1 before a ten-digit number.
    """
    email = blank_to_null(F.lower(F.regexp_replace("email", r"[\s\p{Z}]+", "")))
    digits = normalize_phone(F.regexp_replace("phone", r"(?i)(x|ext).*", ""))
    return crm.select(
        "user_id",
        "updated_at",
        *(_normalize_for_matching(name).alias(name) for name in NAME_FIELDS),
        email.alias("email"),
        blank_to_null(F.regexp_replace(email, r"[+@].*|[._-]", "")).alias("mailbox"),
        blank_to_null(F.regexp_replace(digits, r"^1(?=\d{10}$)", "")).alias("phone"),
        _normalize_for_matching(
            F.regexp_replace("address.line1", STREET_NOISE, "")
        ).alias("street"),
        postal_key("address.postal_code").alias("postal_code"),
        *extra_columns,
    )


def build_accounts_from_crm(crm: DataFrame) -> Accounts:
    return build_accounts(materialize(normalize_crm_rows(crm)))


def build_accounts(rows: DataFrame) -> Accounts:
    """Build ``Accounts`` from the materialized output of ``normalize_crm_rows``."""
    latest = rows.groupBy("user_id").agg(
        F.count("*").alias("exports"),
        *(latest_non_null(F.col(field)).alias(field) for field in FIELDS),
    )
    return Accounts(
        materialize(latest),
        rows.unpivot("user_id", list(FIELDS), "field", "value").dropna().distinct(),
    )


def _find_shared_history_fields(
    pairs: DataFrame, history: DataFrame, aggregations: dict[str, Column]
) -> DataFrame:
    """Return each pair's ``shared`` fields: those with a value that appears in both accounts' histories.

    The account with fewer exports probes the other's history, so a very large account adds no extra cost.
    """
    a_is_smaller = F.col("a.exports") <= F.col("b.exports")
    probes = pairs.select(
        *PAIR_COLUMNS,
        F.when(a_is_smaller, F.col(PAIR_COLUMNS[0]))
        .otherwise(F.col(PAIR_COLUMNS[1]))
        .alias("user_id"),
        F.when(a_is_smaller, F.col(PAIR_COLUMNS[1]))
        .otherwise(F.col(PAIR_COLUMNS[0]))
        .alias("other"),
    )
    values = salted_join(
        probes.distinct(), history, ["user_id"], ["other"], keys_from=probes
    )
    other_history = history.withColumnRenamed("user_id", "other")
    shared = salted_join(
        materialize(values),
        other_history,
        ["other", "field", "value"],
        ["user_id"],
        "left_semi",
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return shared.groupBy(*PAIR_COLUMNS).agg(
        F.collect_set("field").alias("shared"), *agg_exprs
    )


def compare_pairs(
    pairs: DataFrame, accounts: Accounts, **aggregations: Column
) -> DataFrame:
    """Add a similarity score from 0 to 1 per field to each account pair; null if either side is missing the field.

    Compares the latest values, but any value in both accounts' histories counts as an exact match. The result
    is symmetric and tolerates swapped first and last names on one side.
    ``aggregations`` are computed over the history rows common to both accounts and added as named columns.
    """
    enriched = pairs
    for key, side in zip(PAIR_COLUMNS, "ab"):
        profiles = accounts.newest.select(
            F.col("user_id").alias(key), F.struct("exports", *FIELDS).alias(side)
        )
        enriched = salted_join(
            enriched, profiles, [key], pairs.columns, "left", keys_from=pairs
        )
    enriched = materialize(enriched)

    def compare_fields(left: str, right: str) -> Column:
        return similarity(left, F.col(f"a.{left}"), F.col(f"b.{right}"))

    cross_similarity = F.least(
        compare_fields(*NAME_FIELDS), compare_fields(*reversed(NAME_FIELDS))
    )
    swapped = F.when(cross_similarity >= CLOSE_MATCH_THRESHOLD, cross_similarity)
    similarities = {
        field: F.greatest(
            compare_fields(field, field),
            F.when(F.array_contains("shared", field), 1.0),
            *([swapped] if field in NAME_FIELDS else []),
        )
        for field in FIELDS
    }
    compared = enriched.join(
        _find_shared_history_fields(enriched, accounts.history, aggregations),
        list(PAIR_COLUMNS),
        "left",
    )
    return compared.withColumns(similarities).select(
        *pairs.columns, *FIELDS, *aggregations
    )
