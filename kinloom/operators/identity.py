"""Profile id assignment for CRM rows, and the crosswalk that maps other sources to those profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinloom.operators.ordering import number_rows
from kinloom.operators.skew import salted_join
from kinloom.operators.standardize import ensure_columns, ensure_match_key
from kinloom.sources.tables import union_all
from kinloom.sources.workspace import materialize

MATCH_KEY = "email_normalized"
PROFILE_ORDER = ("user_id", "email_normalized", "first_name_std", "last_name_std")
PROFILE_ATTRIBUTES = (
    "email_normalized",
    "first_name_std",
    "last_name_std",
    "ingest_date",
)


def assign_profile_ids(
    crm: DataFrame, order_by: Sequence[str] = PROFILE_ORDER
) -> DataFrame:
    """Assign sequential ids from 1 to standardized CRM rows. Ids depend on row values, never on physical order."""
    df = ensure_columns(
        ensure_columns(ensure_match_key(crm), *PROFILE_ORDER),
        "ingest_date",
        kind="date",
    )
    columns = dict.fromkeys([*order_by, "user_id", *PROFILE_ATTRIBUTES])
    return number_rows(df.select(*columns), order_by, "profile_id")


def extend_profile_ids(crm: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each account its lowest ``existing`` profile id, or a new id above all previously issued ids."""
    max_id = existing.agg(F.max("profile_id")).first()[0] or 0
    existing_ids = existing.groupBy("user_id").agg(
        F.min("profile_id").alias("profile_id")
    )
    accounts = crm.select("user_id").distinct()
    new_df = number_rows(
        accounts.join(existing_ids, "user_id", "left_anti"),
        ["user_id"],
        "profile_id",
        start=max_id + 1,
    )
    matched_df = accounts.join(existing_ids, "user_id")
    return matched_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def select_master_profiles(customers: DataFrame) -> DataFrame:
    profile_id_str = F.col("profile_id").cast("string").alias("profile_id_str")
    return customers.select("profile_id", *PROFILE_ATTRIBUTES, profile_id_str)


def distinct_match_keys(source: DataFrame, key: str = MATCH_KEY) -> DataFrame:
    return source.select(key).dropna().distinct()


def build_crm_mapping(customers: DataFrame, key: str = MATCH_KEY) -> DataFrame:
    """Build a CRM crosswalk row for every profile, including those with a null match key."""
    return customers.select("profile_id", key, F.lit("crm").alias("source_system"))


def collect_source_keys(
    sources: Mapping[str, DataFrame], key: str = MATCH_KEY
) -> DataFrame:
    """Materialize each source's distinct match keys, tagged with ``source_system``, so sources are read only once."""
    tagged_dfs = []
    for source_name, df in sources.items():
        keyed_df = ensure_match_key(df) if key == MATCH_KEY else df
        tagged_dfs.append(
            distinct_match_keys(keyed_df, key).withColumn(
                "source_system", F.lit(source_name)
            )
        )
    return materialize(union_mappings(*tagged_dfs))


def match_source(
    customers: DataFrame, source_keys: DataFrame, key: str = MATCH_KEY
) -> DataFrame:
    """Return one row per profile and source with a matching key, using a single join for all sources."""
    profile_keys = customers.select("profile_id", key).dropna()
    return salted_join(profile_keys, source_keys, [key], ["profile_id"]).select(
        "profile_id", key, "source_system"
    )


def union_mappings(*mappings: DataFrame) -> DataFrame:
    return union_all(mappings)


def score_matches(crosswalk: DataFrame) -> DataFrame:
    """Score exact key matches as 1.0. Probabilistic scores come from ``kinloom.learning``."""
    return crosswalk.withColumn("match_score", F.lit(1.0))


def build_crosswalk(
    customers: DataFrame, source_keys: DataFrame, key: str = MATCH_KEY
) -> DataFrame:
    """Map each profile to the sources it appears in, given the output of ``collect_source_keys``."""
    return score_matches(
        union_mappings(
            build_crm_mapping(customers, key), match_source(customers, source_keys, key)
        )
    )


def link_sources(
    crm: DataFrame, sources: Mapping[str, DataFrame], key: Column, key_name: str
) -> DataFrame:
    """For each ``key`` value in the CRM, return the sources that contain it and their row counts."""
    source_keys = union_all(
        df.select(key.alias(key_name), F.lit(source_name).alias("source_system"))
        for source_name, df in {"crm": crm, **sources}.items()
    )
    counts = (
        source_keys.dropna()
        .groupBy(key_name, "source_system")
        .agg(F.count("*").alias("source_rows"))
    )
    in_crm = F.bool_or(F.col("source_system") == "crm").over(
        Window.partitionBy(key_name)
    )
    return score_matches(
        counts.withColumn("in_crm", in_crm).filter("in_crm").drop("in_crm")
    )
