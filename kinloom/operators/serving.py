"""Profile serving layer: build items from the master table, upsert them and look them up in bulk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.functions.text import blank_to_null
from kinloom.operators.identity import PROFILE_ATTRIBUTES
from kinloom.operators.ordering import get_max_row_per_key
from kinloom.operators.skew import salted_join
from kinloom.operators.standardize import ensure_columns
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.workspace import materialize_counted

# Response body for an unknown profile id.
NOT_FOUND = '{"error": "Customer not found"}'


def build_profile_items(
    master: DataFrame, order_by: Sequence[str] = ("ingest_date",), unique: bool = False
) -> DataFrame:
    """Build one row of string columns per profile id, with ``item`` as a JSON object that omits null attributes.

    Rows without an id are dropped. Ids are deduplicated by keeping the last row by ``order_by``; set ``unique``
    to skip that shuffle when they are known to be unique. The ``user_id`` that an id was issued to is stored
    in a separate column and never served.
    """
    df = ensure_columns(
        master, "profile_id", "profile_id_str", "user_id", *PROFILE_ATTRIBUTES
    )
    profile_id = F.coalesce(
        blank_to_null("profile_id_str"),
        blank_to_null(F.col("profile_id").cast("string")),
    )
    sort_cols = list(dict.fromkeys([*order_by, *PROFILE_ATTRIBUTES, "user_id"]))
    keyed_df = df.select(profile_id.alias("profile_id"), *sort_cols).dropna(
        subset=["profile_id"]
    )
    items = (
        keyed_df if unique else get_max_row_per_key(keyed_df, ["profile_id"], sort_cols)
    ).select(
        "profile_id",
        *(F.col(name).cast("string") for name in ("user_id", *PROFILE_ATTRIBUTES)),
    )
    payload = F.struct("profile_id", *PROFILE_ATTRIBUTES)
    return items.withColumn("item", F.to_json(payload, {"ignoreNullFields": "true"}))


def upsert_profiles(store: KeyedTable, items: DataFrame) -> None:
    """Upsert whole items by id, writing only new or changed ones. Stored items absent from ``items`` are retained."""
    if store.version() is not None:
        existing = ensure_columns(store.read(), "user_id").selectExpr(
            "item AS old_item", "user_id AS old_user_id"
        )
        is_unchanged = (F.col("item") == F.col("old_item")) & F.col(
            "user_id"
        ).eqNullSafe(F.col("old_user_id"))
        items, num_changed = materialize_counted(
            items.join(existing, is_unchanged, "left_anti")
        )
        if not num_changed:
            return
    store.upsert(items)


def lookup_in_store(store: KeyedTable, requests: DataFrame) -> DataFrame:
    """Look up profiles in a store, reading buckets and merging versions only for the requested ids."""
    return lookup_profiles(
        store.read(among=requests.select(F.col("path_id").alias("profile_id"))),
        requests,
    )


def lookup_profiles(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a response per ``request_id``: 200 with the item whose id exactly matches ``path_id``, otherwise 404."""
    lookups = requests.select("request_id", "path_id")
    joined = salted_join(
        lookups,
        items.withColumnRenamed("profile_id", "path_id"),
        ["path_id"],
        ["request_id"],
        "left",
    )
    return joined.select(
        "request_id",
        "path_id",
        F.when(F.isnull("item"), 404).otherwise(200).alias("status_code"),
        *PROFILE_ATTRIBUTES,
        F.coalesce("item", F.lit(NOT_FOUND)).alias("body"),
    )
