"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.functions.json_values import typed_literal
from kinloom.session import shuffle_partitions
from kinloom.sources.workspace import materialize

MAX_HOT_KEYS = 1_000
MAX_SALTS = 1_024
MIN_HOT_PAIRS = 100
MIN_ROWS_PER_SALT = 64


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _count_frequent_keys(
    df: DataFrame, keys: Sequence[str], inverse_support: int
) -> tuple[dict[int, int], int]:
    """Return the approximate row counts of frequent keys, by key hash, and the total row count.

    Includes every key with more than ``1 / inverse_support`` of the rows, and possibly some just below that.
    Uses one pass with a fixed-size frequent-items sketch, which never underestimates counts. Input partitions
    are coalesced first, so the number of sketches to merge scales with cluster size rather than table size.
    """
    spark = df.sparkSession
    num_sketches = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    key_hashes = df.select(F.expr(_key_hash_sql(keys)).alias("digest")).coalesce(
        num_sketches
    )
    total_rows, top_keys = key_hashes.agg(
        F.count("*"),
        F.expr(f"approx_top_k(digest, {2 * inverse_support}, {16 * inverse_support})"),
    ).first()
    return {
        key_hash: count
        for key_hash, count in top_keys or ()
        if count * inverse_support >= total_rows
    }, total_rows


def _key_hash_in(keys: Sequence[str], key_hashes: Collection[int]) -> Column:
    return (
        F.expr(
            f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in key_hashes)})"
        )
        if key_hashes
        else F.lit(False)
    )


def is_frequent(df: DataFrame, keys: Sequence[str], inverse_support: int) -> Column:
    """Return a predicate matching every key with more than ``1 / inverse_support`` of the rows, with a few false positives."""
    return _key_hash_in(keys, _count_frequent_keys(df, keys, inverse_support)[0])


def _count_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[dict[int, int], int]:
    return _count_frequent_keys(
        df, keys, min(2 * shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with more than half the rows of an average shuffle partition."""
    return _key_hash_in(keys, _count_hot_keys(df, keys)[0])


def salt_count(df: DataFrame) -> int:
    return min(4 * shuffle_partitions(df.sparkSession), MAX_SALTS)


def salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count: 1 by default, or for a hot key enough for a quarter of an average partition per salt."""
    hot_key_counts, total_rows = _count_hot_keys(df, keys)
    rows_per_salt = max(
        total_rows / (4 * shuffle_partitions(df.sparkSession)), MIN_ROWS_PER_SALT
    )
    salt_counts = {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in hot_key_counts.items()
        if count > rows_per_salt
    }
    num_salts = typed_literal(salt_counts, "map<string,int>")[
        F.expr(_key_hash_sql(keys)).cast("string")
    ]
    return F.when(_key_hash_in(keys, salt_counts), num_salts).otherwise(1)


def salt(salt_cols: Sequence[str], num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)``. It depends only on the row's values, so task retries are deterministic."""
    return F.when(
        num_salts > 1, F.pmod(F.xxhash64(*salt_cols), num_salts).cast("int")
    ).otherwise(0)


def explode_salts(num_salts: Column) -> Column:
    """Generate one row for each possible salt of the row's key."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an equi-join that salts the fact rows of hot keys and replicates their lookup rows for each salt.

    Hot keys are detected in ``facts``, or in ``keys_from`` if given, which should be a cheaper source of the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot keep unmatched lookup rows: {how}")
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"Equal keys must hash alike, so {list(keys)} need the same types on both sides"
        )
    num_salts = salts_per_key(facts if keys_from is None else keys_from, keys)
    replicated_lookup = lookup.withColumn("_salt", explode_salts(num_salts))
    return (
        facts.withColumn("_salt", salt(salt_cols, num_salts))
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a full outer join that handles skew on either side, which Spark cannot do by itself.

    For the most expensive keys, the larger side is salted and the smaller side is replicated. Unmatched
    replicas are dropped, since the original row has matches under other salts. The broadcast
    table of hot keys has at most ``MAX_HOT_KEYS`` rows. Rows with a null key bypass the join.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    hot_keys = materialize(
        tagged_keys.dropna()
        .groupBy(key)
        .agg(
            ((left_count + 1.0) * (right_count + 1.0)).alias("work"),
            (left_count >= right_count).alias("left_is_larger"),
        )
        .filter(F.col("work") >= MIN_HOT_PAIRS)
        .orderBy(F.desc("work"))
        .limit(MAX_HOT_KEYS)
        .drop("work")
    )
    num_salts = salt_count(left)

    def salt_or_replicate(
        df: DataFrame, is_left: bool, replica_flag_col: str
    ) -> DataFrame:
        is_larger_side = F.col("left_is_larger") == is_left
        single_salt = F.array(salt(df.columns, F.when(is_larger_side, num_salts)))
        salt_values = F.when(
            ~is_larger_side, F.sequence(F.lit(0), F.lit(num_salts - 1))
        ).otherwise(single_salt)
        return (
            df.dropna(subset=[key])
            .join(F.broadcast(hot_keys), key, "left")
            .withColumn("_salt", F.explode(salt_values))
            .select(
                *df.columns,
                "_salt",
                is_larger_side.eqNullSafe(False).alias(replica_flag_col),
            )
        )

    joined = salt_or_replicate(left, True, "_left_copy").join(
        salt_or_replicate(right, False, "_right_copy"), [key, "_salt"], "full"
    )
    is_matched = F.isnotnull("_left_copy") & F.isnotnull("_right_copy")
    result = joined.filter(is_matched | ~F.coalesce("_left_copy", "_right_copy")).drop(
        "_salt", "_left_copy", "_right_copy"
    )
    for df in (left, right):
        result = result.unionByName(df.filter(F.isnull(key)), allowMissingColumns=True)
    return result
