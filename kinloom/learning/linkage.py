"""Unsupervised identity resolution, based on Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Each field of a pair has an agreement level: equal, close or different. Expectation maximization (EM) estimates the
level probabilities for the same person and for members of one household, who share a last name, address and
contacts. The probabilities for unrelated people, and the number of them who share a name, are estimated from the
whole CRM: candidate pairs are a biased sample because they were selected for agreeing.

An exact contact match is down-weighted by the number of last names that use the value. An apartment or a full email
address gets full weight, a large building or a common mailbox gets little, and a placeholder such as
none@example.com gets almost none.

Such frequent values produce oversized blocks, whose pairs are nearly all non-matches and too many to materialize.
Only those that also share a rarer value are used for training. The model then computes an upper bound on the odds of
the remaining pairs as they are generated, and every pair that could reach the threshold is compared in full.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom.learning.comparison import (
    CLOSE_MATCH_THRESHOLD,
    FIELDS,
    NAME_FIELDS,
    PAIR_COLUMNS,
    Accounts,
    build_accounts,
    character_count_bitmask,
    normalize_crm_rows,
    compare_pairs,
    max_edit_distance,
    may_be_close,
    similarity,
    street_unit,
)
from kinloom.operators.graph import connected_components
from kinloom.operators.pairs import PairFilter, generate_filtered_pairs
from kinloom.operators.skew import salted_join
from kinloom.sources.tables import load, union_all
from kinloom.sources.workspace import materialize, materialize_counted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPARED = ("first_name", "last_name", "mailbox", "phone", "street")
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
PERSON, HOUSEHOLD, NAMESAKES, STRANGERS = range(4)
LEARNED = slice(NAMESAKES)

# Initial EM values: each compared field's agreement probability for the same person and the same household.
INITIAL_AGREEMENT = (
    (0.9, 0.9, 0.5, 0.5, 0.7),
    (0.02, 0.8, 0.2, 0.3, 0.9),
)

# Maps each contact field to the sets of qualifier fields that narrow its values down to fewer households.
CONTACTS = {
    "mailbox": ((), ("email",)),
    "phone": ((),),
    "street": ((), ("postal_code",), ("unit",), ("postal_code", "unit")),
}
BLOCKS = (
    ("mailbox",),
    ("phone",),
    *(("street", field) for field in ("postal_code", *NAME_FIELDS)),
    ("postal_code", "full_name"),
)
MEETING_GROUPS = 256

# Blocks with more accounts than this are oversized: their pairs are prefiltered before being materialized.
CROWD_ABOVE = 100

# Number of equal-width partitions in the 64-bit Bloom filter. Each name sets one bit per partition.
BITS_PER_NAME = 4


def _agreement_level(score: Column) -> Column:
    return (
        F.when(score.isNull(), MISSING)
        .when(score == 1, EQUAL)
        .when(score >= CLOSE_MATCH_THRESHOLD, CLOSE)
        .otherwise(DIFFERENT)
    )


def _full_name_key() -> Column:
    """Concatenate first and last name in sorted order, so that swapped names match; null if either is missing."""
    sorted_names = F.sort_array(F.array(*NAME_FIELDS))
    return F.concat(sorted_names[0], F.lit(" "), sorted_names[1])


def _key(kind: str, *fields: str) -> Column:
    """Build a composite key from ``fields``, namespaced by ``kind``; null if any field is null."""
    return F.concat(F.lit(kind), *(F.concat(F.lit(":"), field) for field in fields))


def _count_households() -> Column:
    """Return an aggregate that estimates households as the number of distinct last names, at least 1."""
    return (
        F.greatest(F.count_distinct("last_name"), F.lit(1))
        .cast("double")
        .alias("households")
    )


@dataclass(frozen=True)
class Chance:
    """Baseline over all account pairs: total count, same-full-name count, and per-field level probabilities."""

    pairs: float
    namesakes: float
    levels: np.ndarray

    @classmethod
    def measure(cls, accounts: DataFrame) -> "Chance":
        """Estimate exact-match rates from value frequencies and close-match rates from pseudo-random account pairs.

        Contact fields count only within-household pairs. The remainder is covered by the ``crowding`` adjustment of
        the pairs that share the value, so that a placeholder does not down-weight the other values of its field.
        """
        with_keys = accounts.withColumns(
            {"full_name": _full_name_key(), "anyone": F.lit("")}
        )
        values = with_keys.unpivot(
            "last_name", [*COMPARED, "full_name", "anyone"], "field", "value"
        ).dropna(subset="value")
        value_counts = values.groupBy("field", "value").agg(
            F.count("*").alias("count"), _count_households()
        )
        freq = F.col("count").cast("double")
        equal_pairs = (
            freq
            * (freq - 1)
            / 2
            / F.when(F.col("field").isin(*CONTACTS), F.col("households")).otherwise(1)
        )
        totals = value_counts.groupBy("field").agg(
            F.sum(equal_pairs).alias("equal"),
            (F.sum(freq) * (F.sum(freq) - 1) / 2).alias("all"),
        )
        pair_counts = {
            field: (n_equal, n_total) for field, n_equal, n_total in totals.collect()
        }

        row_hash = F.xxhash64(*COMPARED)
        hash_window = Window.partitionBy(
            F.pmod(row_hash, F.lit(MEETING_GROUPS))
        ).orderBy(row_hash, *COMPARED)
        lag_columns = {
            f"other_{field}": F.lag(field).over(hash_window) for field in COMPARED
        }
        levels = [
            _agreement_level(similarity(field, F.col(field), F.col(f"other_{field}")))
            for field in COMPARED
        ]
        random_pairs = accounts.select(*COMPARED).distinct().withColumns(lag_columns)
        p_close = random_pairs.agg(
            *(
                (F.count_if(level == CLOSE) + 1) / (F.count_if(level != MISSING) + 100)
                for level in levels
            )
        )

        p_equal = [
            (n_equal + 1) / (n_total + 10_000)
            for n_equal, n_total in (
                pair_counts.get(field, (0, 0)) for field in COMPARED
            )
        ]
        p_equal = np.array(p_equal)
        p_close = np.array(p_close.first())
        level_probs = np.stack(
            [(1 - p_equal) * (1 - p_close), (1 - p_equal) * p_close, p_equal], axis=-1
        )
        return cls(
            *(
                pair_counts.get(field, (0, 0))[0] + 1
                for field in ("anyone", "full_name")
            ),
            level_probs,
        )


@dataclass(frozen=True)
class LinkageModel:
    """Pair counts for the four latent classes, and agreement level probabilities by class and field."""

    sizes: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        comparisons: DataFrame,
        baseline: Chance,
        iterations: int = 200,
        prior_pairs: float = 20.0,
    ) -> "LinkageModel":
        """Run EM on the counts of the 4**5 ``levels`` patterns, bucketed by each ``crowding``'s order of magnitude."""
        magnitudes = F.transform(
            "crowding", lambda adjustment: F.floor(F.log10(adjustment))
        )
        means = F.array(
            *(F.avg(F.col("crowding")[index]) for index in range(len(COMPARED)))
        )
        pattern_counts = comparisons.groupBy("levels", magnitudes).agg(
            means.alias("means"), F.count("*").alias("count")
        )
        pattern_rows = sorted(
            pattern_counts.select("levels", "means", "count").collect()
        )
        adjustments = np.array([row.means for row in pattern_rows], float).reshape(
            -1, 1, len(COMPARED)
        )
        patterns = np.array([row.levels for row in pattern_rows], int).reshape(
            -1, len(COMPARED)
        )
        counts = np.array([row["count"] for row in pattern_rows], float)
        one_hot = np.eye(4)[patterns][:, :, DIFFERENT:]
        missing = (patterns == MISSING)[:, None]
        p_agree = np.array(INITIAL_AGREEMENT)
        prior = np.stack([1 - p_agree, 0.2 * p_agree, 0.8 * p_agree], axis=-1)
        sizes = np.array(
            [
                counts.sum() / 2 + 1,
                counts.sum() / 2 + 1,
                baseline.namesakes,
                baseline.pairs,
            ]
        )
        probs = np.array([*prior, baseline.levels, baseline.levels])
        first_name, last_name, mailbox = map(COMPARED.index, (*NAME_FIELDS, "mailbox"))
        for _ in range(iterations):
            joint = sizes * (
                np.einsum("pfl,cfl->pcf", one_hot, probs) + missing + adjustments
            ).prod(axis=-1)
            expected_counts = (
                counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
            )[:, LEARNED]
            sizes[LEARNED] = expected_counts.sum(axis=0) + 1
            probs[LEARNED] = (
                np.einsum("pc,pfl->cfl", expected_counts, one_hot) + prior_pairs * prior
            )
            probs /= probs.sum(axis=-1, keepdims=True)
            # Relatives' first names agree only by chance. Unconstrained, this class would absorb matches with typos.
            probs[HOUSEHOLD, first_name] = probs[STRANGERS, first_name]
            # Namesakes agree like true matches on names, and on name-derived mailboxes except for exact equality.
            probs[NAMESAKES, [first_name, last_name]] = probs[
                PERSON, [first_name, last_name]
            ]
            probs[NAMESAKES, mailbox, :-1] = (
                probs[PERSON, mailbox, :-1] / probs[PERSON, mailbox, :-1].sum()
            )
        return cls(sizes, probs)

    def probability(self) -> Column:
        """Return a pair's match probability given its ``levels`` and ``crowding``. Missing fields are neutral."""
        joint = []
        for size, field_probs in zip(self.sizes.tolist(), self.chances.tolist()):
            likelihood = F.lit(size)
            for index, level_probs in enumerate(field_probs):
                likelihood *= (
                    F.lit([1.0, *level_probs])[F.col("levels")[index]]
                    + F.col("crowding")[index]
                )
            joint.append(likelihood)
        return joint[PERSON] / sum(joint)

    def screen(self, threshold: float) -> PairFilter:
        """Build a prefilter over ``_enrich_oversized_blocks`` rows that keeps pairs able to reach ``threshold``.

        Applies to pairs with no rare contact in common. Each field gets its maximum possible weight, giving an upper
        bound: the match odds against ``STRANGERS`` alone are never below those against all other classes, and a
        larger ``crowding`` adjustment only moves an exact match's weight towards 1.
        """
        prior_odds = self.sizes[PERSON] / self.sizes[STRANGERS]
        m_probs, u_probs = (
            dict(zip(COMPARED, self.chances[pair_class]))
            for pair_class in (PERSON, STRANGERS)
        )

        def build_predicate(rows: pa.Table) -> Callable:
            def read_columns(
                suffix: str, fields: tuple[str, ...]
            ) -> dict[str, np.ndarray]:
                return {
                    field: rows[f"{field}_{suffix}"]
                    .fill_null(0)
                    .to_numpy()
                    .view(np.uint64)
                    for field in fields
                }

            masks = read_columns("counts", COMPARED)
            edits = read_columns("edits", COMPARED)
            blooms = read_columns("history", NAME_FIELDS)
            # A null adjustment becomes NaN here: a field with no frequent contact value cannot be an exact match.
            adjustments = dict.fromkeys(NAME_FIELDS, 0.0) | {
                field: rows[f"{field}_crowding"].to_numpy() for field in CONTACTS
            }
            equal_weights = {
                field: np.nan_to_num(
                    np.maximum(
                        (m_probs[field][-1] + adjustment)
                        / (u_probs[field][-1] + adjustment),
                        1,
                    )
                )
                for field, adjustment in adjustments.items()
            }

            def can_reach_threshold(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                def compare_fields(
                    left: str, right: str
                ) -> tuple[np.ndarray, np.ndarray]:
                    mask_a, mask_b = masks[left][a], masks[right][b]
                    max_edits = np.maximum(edits[left][a], edits[right][b])
                    return (mask_a == 0) | (mask_b == 0), may_be_close(
                        mask_a, mask_b, max_edits
                    )

                def may_share_name(left: str, right: str) -> np.ndarray:
                    return (
                        np.bitwise_count(blooms[left][a] & blooms[right][b])
                        >= BITS_PER_NAME
                    )

                missing, close = np.logical_and(
                    compare_fields(*NAME_FIELDS), compare_fields(*reversed(NAME_FIELDS))
                )
                swapped = close & ~missing
                swapped_equal = swapped & (
                    may_share_name(*NAME_FIELDS)
                    | may_share_name(*reversed(NAME_FIELDS))
                )
                odds = prior_odds
                for field in COMPARED:
                    different_weight, close_weight, _ = m_probs[field] / u_probs[field]
                    missing, close = compare_fields(field, field)
                    close &= ~missing
                    if field in NAME_FIELDS:
                        close |= swapped
                        equal_weight = equal_weights[field] * (
                            may_share_name(field, field) | swapped_equal
                        )
                    else:
                        equal_weight = np.minimum(
                            equal_weights[field][a], equal_weights[field][b]
                        )
                    odds = odds * np.maximum(
                        np.where(missing, 1, different_weight),
                        np.maximum(close_weight * close, equal_weight),
                    )
                return odds * (1 - threshold + 1e-9) >= threshold

            return can_reach_threshold

        return build_predicate


def _contact_history(rows: DataFrame) -> DataFrame:
    """Return each account's historical contact values, plain and qualified, with the ``households`` count of each."""
    values = (
        F.struct(
            F.lit(field).alias("field"),
            _key(",".join(qualifiers), field, *qualifiers).alias("value"),
        )
        for field, qualifier_sets in CONTACTS.items()
        for qualifiers in qualifier_sets
    )
    contacts = materialize(
        rows.select("user_id", "last_name", F.inline(F.array(*values))).dropna(
            subset="value"
        )
    )
    household_counts = contacts.groupBy("field", "value").agg(_count_households())
    return salted_join(
        contacts.drop("last_name").distinct(),
        household_counts,
        ["field", "value"],
        ["user_id"],
        keys_from=contacts,
    )


def _crowding(field: str, account_count: int) -> Column:
    """Return an aggregate for the frequency adjustment of a pair's rarest shared value in ``field``.

    The adjustment is added to every class's exact-match probability. A value used by k households belongs to a given
    account with probability 1/k, and any other account has it with probability about (k - 2) / account_count: two of
    the last names may be the pair's own, e.g. after a marriage or a typo. Only ratios between classes matter, so
    both terms are multiplied by k.
    """
    households = F.min(F.when(F.col("field") == field, F.col("households")))
    return households * F.greatest(households - 2, F.lit(0)) / max(account_count, 1)


def _split_blocks_by_size(
    members: DataFrame, crowd_above: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized block members into those of small blocks and those of oversized blocks."""
    oversized = materialize(
        members.groupBy("block")
        .count()
        .filter(F.col("count") > crowd_above)
        .select("block")
    )
    return members.join(oversized, "block", "left_anti"), members.join(
        oversized, "block", "left_semi"
    )


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Self-join small blocks to generate all (``other``, ``user_id``) pairs within each block."""
    others = members.select("block", F.col("user_id").alias("other"))
    return members.join(others, "block").select("other", "user_id")


def candidate_pairs(
    rows: DataFrame,
    latest: DataFrame,
    contacts: DataFrame,
    crowd_above: int = CROWD_ABOVE,
) -> tuple[DataFrame, DataFrame | None]:
    """Generate candidates by blocking on historical mailbox, phone, address, street and name, or name and postal code.

    Exact duplicate accounts are paired with one representative, which replaces them in the blocks.
    For an oversized block, only pairs sharing a contact that is rare within it are returned. The second result covers
    the remaining pairs, or is None if no block is oversized: it has each ``block`` and ``user_id`` once without a
    contact and once per contact that is frequent in that block.
    """
    combined = union_all([rows, latest.withColumn("is_newest", F.lit(True))])
    states = combined.select(
        "user_id", F.to_json(F.struct(*FIELDS, "unit", "is_newest")).alias("state")
    ).distinct()
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "state")) for seed in range(2)]
    fingerprints = materialize(
        states.groupBy("user_id").agg(F.array(*digests).alias("content"))
    )
    representatives = fingerprints.groupBy("content").agg(
        F.min("user_id").alias("other")
    )
    duplicate_pairs = salted_join(
        fingerprints, representatives, ["content"], ["user_id"]
    ).select("other", "user_id")

    blocking_keys = F.array(*(_key(fields[0], *fields) for fields in BLOCKS))
    members = rows.withColumn("full_name", _full_name_key()).select(
        F.explode(blocking_keys).alias("block"), "user_id"
    )
    members = (
        members.dropna()
        .distinct()
        .join(
            representatives.select(F.col("other").alias("user_id")),
            "user_id",
            "left_semi",
        )
    )
    small, oversized = _split_blocks_by_size(materialize(members), crowd_above)
    pairs = _generate_block_pairs(small).union(duplicate_pairs)
    oversized_blocks = None
    oversized, oversized_count = materialize_counted(oversized)
    if oversized_count:
        sub_blocks = oversized.toDF("crowd", "user_id").join(contacts, "user_id")
        sub_blocks = materialize(
            sub_blocks.withColumn("block", _key("contact", "crowd", "field", "value"))
        )
        rare, frequent = _split_blocks_by_size(sub_blocks, crowd_above)
        pairs = pairs.union(_generate_block_pairs(rare))
        oversized_blocks = union_all(
            [oversized, frequent.drop("block").withColumnRenamed("crowd", "block")]
        )
    return (
        pairs.filter("other < user_id").toDF(*PAIR_COLUMNS).distinct(),
        oversized_blocks,
    )


def _enrich_oversized_blocks(
    blocks: DataFrame, rows: DataFrame, latest: DataFrame, account_count: int
) -> DataFrame:
    """Add each member's latest values, minimum ``crowding`` over frequent contacts, and name history Bloom filters."""
    width = 64 // BITS_PER_NAME

    def build_bloom_filter(name: str) -> Column:
        positions = (
            F.pmod(F.hash(F.lit(i), name), F.lit(width)) + i * width
            for i in range(BITS_PER_NAME)
        )
        bits = sum(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.bit_or(F.when(F.isnotnull(name), bits)).alias(f"{name}_history")

    min_adjustments = (
        _crowding(field, account_count).alias(f"{field}_crowding") for field in CONTACTS
    )
    name_blooms = (
        rows.join(blocks, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(*map(build_bloom_filter, NAME_FIELDS))
    )
    members = (
        blocks.groupBy("block", "user_id")
        .agg(*min_adjustments)
        .join(name_blooms, "user_id")
    )
    members = members.join(latest.select("user_id", *COMPARED), "user_id")
    masks = {f"{field}_counts": character_count_bitmask(field) for field in COMPARED}
    return materialize(
        members.withColumns(
            masks | {f"{field}_edits": max_edit_distance(field) for field in COMPARED}
        )
    )


def find_likely_duplicates(
    crm: DataFrame, threshold: float = 0.7, crowd_above: int = CROWD_ABOVE
) -> DataFrame:
    """Return the candidate pairs whose estimated ``match_probability`` is at least ``threshold``."""
    rows = materialize(normalize_crm_rows(crm, street_unit().alias("unit")))
    latest, history = build_accounts(rows)
    contacts = materialize(_contact_history(rows))
    accounts = Accounts(
        latest, union_all([history.filter(F.col("field").isin(*NAME_FIELDS)), contacts])
    )
    account_count = latest.count()
    adjustments = {
        f"{field}_crowding": _crowding(field, account_count) for field in COMPARED
    }

    def build_comparison_vectors(
        pairs: DataFrame, pair_accounts: Accounts
    ) -> DataFrame:
        return materialize(
            compare_pairs(pairs, pair_accounts, **adjustments).select(
                *PAIR_COLUMNS,
                F.array(*(_agreement_level(F.col(name)) for name in COMPARED)).alias(
                    "levels"
                ),
                F.array(*(F.coalesce(name, F.lit(0.0)) for name in adjustments)).alias(
                    "crowding"
                ),
            )
        )

    candidates, oversized_blocks = candidate_pairs(rows, latest, contacts, crowd_above)
    comparisons = build_comparison_vectors(materialize(candidates), accounts)
    model = LinkageModel.fit(comparisons, Chance.measure(latest))
    if oversized_blocks is not None:
        members = _enrich_oversized_blocks(
            oversized_blocks, rows, latest, account_count
        )
        prefiltered = generate_filtered_pairs(
            members, "block", "user_id", model.screen(threshold)
        )
        new_pairs, new_pair_count = materialize_counted(
            prefiltered.join(comparisons, list(PAIR_COLUMNS), "left_anti")
        )
        if new_pair_count:
            user_ids = new_pairs.select(
                F.explode(F.array(*PAIR_COLUMNS)).alias("user_id")
            )
            pair_accounts = Accounts(
                *(df.join(user_ids, "user_id", "left_semi") for df in accounts)
            )
            comparisons = comparisons.union(
                build_comparison_vectors(new_pairs, pair_accounts)
            )
    scored = comparisons.select(
        *PAIR_COLUMNS, model.probability().alias("match_probability")
    )
    return scored.filter(F.col("match_probability") >= threshold)


def resolve_people(crm: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Cluster accounts into people using the connected components of pairs that reach ``threshold``."""
    edges = find_likely_duplicates(crm, threshold).toDF(
        "src", "dst", "match_probability"
    )
    self_loops = crm.select("user_id", "user_id")
    accounts = connected_components(
        edges.select("src", "dst").union(self_loops)
    ).withColumnRenamed("node", "user_id")
    people = accounts.groupBy("component").agg(
        F.min("user_id").alias("person_id"), F.count("*").alias("account_count")
    )
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("user_id"), "match_probability"
    )
    max_probs = endpoints.groupBy("user_id").agg(
        F.max("match_probability").alias("match_probability")
    )
    return (
        salted_join(accounts, people, ["component"], ["user_id"])
        .drop("component")
        .join(max_probs, "user_id", "left")
    )


def probabilistic_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's person ID, that person's account count, and its highest match probability, if any."""
    return resolve_people(load(spark, data_dir, "crm_profiles"))
