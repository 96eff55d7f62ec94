"""Identity resolution jobs that cluster accounts linked transitively by shared identifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.text import email_key
from kinloom.operators.activity import MASKED_DEVICE_ID
from kinloom.operators.graph import (
    connected_components,
    shortest_distances,
    assign_nested_regions,
)
from kinloom.operators.skew import salted_join
from kinloom.plans.matching import account_contacts
from kinloom.sources.tables import load, load_all, union_all
from kinloom.sources.workspace import materialize, new_folder
from kinloom.sources.zones import scan_parquet, write_zone

USER = "user:"


def _node_id(kind: str, value: Column | str) -> Column:
    return F.concat(F.lit(kind), value)


def _value(node: str) -> Column:
    return F.substr(node, F.instr(node, ":") + 1)


def contact_edges(crm: DataFrame) -> DataFrame:
    """Build edges from accounts to their emails and phones. A contact shared by n accounts yields n edges, not n squared."""
    contact = F.concat_ws(":", "contact_type", "contact_value").alias("dst")
    user = _node_id(USER, "user_id").alias("src")
    return account_contacts(crm).select(user, contact).union(crm.select(user, user))


def label_accounts(components: DataFrame) -> DataFrame:
    """Label each account with its ``cluster_id`` (the lowest ``user_id`` in its component) and ``cluster_size``."""
    accounts = components.filter(F.col("node").startswith(USER)).select(
        _value("node").alias("user_id"), "component"
    )
    clusters = accounts.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(accounts, clusters, ["component"], ["user_id"]).drop("component")


def cluster_accounts(crm: DataFrame) -> DataFrame:
    return label_accounts(connected_components(contact_edges(crm)))


def identity_graph(
    crm: DataFrame,
    orders: DataFrame,
    marketing: DataFrame,
    web: DataFrame,
    mobile: DataFrame,
) -> DataFrame:
    """Cluster the accounts, emails, web sessions and devices that co-occur in any row."""
    user = _node_id(USER, "user_id")
    email = _node_id("email:", email_key())
    device = _node_id("device:", F.nullif("device_id", F.lit(MASKED_DEVICE_ID)))
    identifiers = [
        *((df, [user, email]) for df in (crm, orders, marketing)),
        (web, [user, email, _node_id("session:", "session_id")]),
        (mobile, [user, device]),
    ]
    cooccurrences = union_all(
        df.select(F.array_compact(F.array(*nodes)).alias("nodes"))
        for df, nodes in identifiers
    )
    components = connected_components(
        cooccurrences.select(
            F.get("nodes", 0).alias("src"), F.explode("nodes").alias("dst")
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count_if(F.col("node").startswith(USER)).alias("user_count"),
    )
    return salted_join(components, clusters, ["component"], ["node"]).select(
        F.substring_index("node", ":", 1).alias("id_type"),
        _value("node").alias("id_value"),
        "cluster_id",
        "user_count",
    )


def merge_profile_ids(crm: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map duplicate profile ids to the lowest id in their cluster, with the number of hops between the two accounts."""
    edges = contact_edges(crm)
    components = assign_nested_regions(edges).withColumn(
        "component", F.col("regions")[0]
    )
    profile_nodes = profiles.select(
        "profile_id", _node_id(USER, "user_id").alias("node")
    ).dropna()
    profile_nodes = materialize(
        salted_join(profile_nodes, components.drop("regions"), ["node"], ["profile_id"])
    )
    survivors = materialize(
        profile_nodes.groupBy("component")
        .agg(
            F.min("profile_id").alias("surviving_id"),
            F.min_by("node", "profile_id").alias("origin"),
            F.count("*").alias("ids"),
        )
        .filter(F.col("ids") > 1)
    )
    members = salted_join(components, survivors, ["component"], ["node"])
    members = members.select(F.col("node").alias("src"), "origin", "regions")
    distances = shortest_distances(
        salted_join(edges.distinct(), members, ["src"], ["dst"], keys_from=edges)
    )
    retired = salted_join(profile_nodes, survivors, ["component"], ["profile_id"])
    retired = retired.filter(F.col("profile_id") != F.col("surviving_id"))
    # One hop between accounts spans two edges: account -> shared contact -> account.
    return salted_join(
        retired, distances, ["node"], ["profile_id"], keys_from=profile_nodes
    ).select(
        F.col("profile_id").alias("retired_id"),
        "surviving_id",
        (F.col("distance") / 2).cast("int").alias("hops"),
    )


def run_identity_clusters(spark: SparkSession, crm: str, output: str) -> DataFrame:
    """Write the table that maps each CRM account to its cluster."""
    return write_zone(cluster_accounts(scan_parquet(spark, crm)), output)


def run_profile_id_merges(
    spark: SparkSession, crm: str, profiles: str, output: str
) -> DataFrame:
    """Write the table that redirects each retired profile id to the surviving one."""
    return write_zone(
        merge_profile_ids(scan_parquet(spark, crm), scan_parquet(spark, profiles)),
        output,
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to an identity cluster based on shared emails and phones."""
    return write_zone(
        cluster_accounts(load(spark, data_dir, "crm_profiles")),
        new_folder(spark, "clusters"),
    )


def cross_device_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each account, email, session and device across all five sources to an identity cluster."""
    tables = load_all(
        spark,
        data_dir,
        "crm_profiles",
        "shop_orders",
        "marketing_events",
        "web_events",
        "mobile_events",
    )
    return write_zone(identity_graph(*tables), output or new_folder(spark, "graph"))


def profile_id_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person's duplicate ids in the profile store to the surviving id."""
    merges = merge_profile_ids(
        *load_all(spark, data_dir, "crm_profiles", "profile_store")
    )
    return write_zone(merges, new_folder(spark, "redirects"))
