"""Jobs that detect duplicate accounts by contact, name and address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.text import (
    email_key,
    normalize_text,
    name_block_key,
    phone_key,
    postal_key,
    collapse_spaces,
)
from kinloom.operators.similarity import (
    expand_to_account_pairs,
    match_by_edit_distance,
    find_similar_texts,
)
from kinloom.sources.tables import load
from kinloom.sources.workspace import materialize


def account_contacts(crm: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each CRM row into one row per non-null normalized email or phone."""
    contacts = F.stack(
        F.lit(2), F.lit("email"), email_key(), F.lit("phone"), phone_key()
    )
    return crm.select(
        "user_id", *keep, contacts.alias("contact_type", "contact_value")
    ).dropna(subset=["contact_value"])


def match_names(crm: DataFrame) -> DataFrame:
    """Find account pairs whose full names are within 20% edit distance, blocking on postal code and last initial."""
    blocking_keys = ["postal_code", "initial"]
    names = crm.select(
        "user_id",
        postal_key("address.postal_code").alias("postal_code"),
        F.substring(normalize_text("last_name"), 1, 1).alias("initial"),
        F.concat(
            normalize_text("first_name"), F.lit(" "), normalize_text("last_name")
        ).alias("text"),
    )
    names = materialize(names.dropna().distinct())
    return expand_to_account_pairs(
        match_by_edit_distance(names, blocking_keys), names, blocking_keys
    )


def match_names_and_streets(crm: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find account pairs with a similar name and street address across the entire CRM."""
    match_text = collapse_spaces(
        F.lower(F.concat_ws(" ", "first_name", "last_name", "address.line1"))
    ).alias("text")
    eligible = crm.filter(
        normalize_text("last_name").isNotNull()
        & normalize_text("address.line1").isNotNull()
    )
    profiles = materialize(eligible.select("user_id", match_text).distinct())
    return expand_to_account_pairs(find_similar_texts(profiles, threshold), profiles)


def name_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs per block when blocking only on the last name's initial."""
    blocks = (
        load(spark, data_dir, "crm_profiles")
        .groupBy(name_block_key("last_name").alias("lname_bucket"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    pair_count = F.expr("user_count * (user_count - 1) div 2")
    return blocks.withColumn(
        "candidate_pairs", F.when(F.isnull("lname_bucket"), 0).otherwise(pair_count)
    )


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probable duplicate accounts, scored by the edit distance between their names."""
    return match_names(load(spark, data_dir, "crm_profiles")).withColumnRenamed(
        "score", "match_score"
    )


def approx_similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with a similar name and street address, regardless of contacts and postal codes."""
    return match_names_and_streets(
        load(spark, data_dir, "crm_profiles")
    ).withColumnRenamed("score", "similarity")


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails and phones shared by multiple accounts. Many distinct last names suggest a placeholder value."""
    contact_keys = ["contact_type", "contact_value"]
    contacts = account_contacts(load(spark, data_dir, "crm_profiles"), "last_name")
    stacked_columns = F.stack(
        F.lit(2),
        F.col("user_id"),
        F.lit(None),
        F.lit(None),
        normalize_text("last_name"),
    )
    return (
        contacts.select(*contact_keys, stacked_columns.alias("user_id", "last_name"))
        .distinct()
        .groupBy(*contact_keys)
        .agg(
            F.count("user_id").alias("user_count"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
            F.count("last_name").alias("last_name_count"),
        )
        .filter(F.col("user_count") > 1)
    )
