"""Golden record pipeline: standardize contacts, merge by email or phone, and flag high-value customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.times import utc_midnight
from kinloom.operators import golden
from kinloom.operators.standardize import standardize_contacts
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.tables import load_all, union_all
from kinloom.sources.workspace import new_folder
from kinloom.sources.zones import scan_parquet, write_zone, write_zones

INPUT_TABLES = ("crm_profiles", "web_events", "shop_orders")


def write_golden(
    crm: DataFrame, clickstream: DataFrame, orders: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``output/golden`` and the ``output/unresolved`` tables from cleaned inputs; return golden records."""
    zones = {
        f"{output}/golden": golden.build_golden_records(crm, clickstream, orders),
        f"{output}/unresolved/crm": golden.unresolved_rows(crm),
        f"{output}/unresolved/clickstream": golden.unresolved_rows(clickstream),
    }
    return write_zones(crm.sparkSession, zones)[0]


def build_enriched(
    crm: DataFrame,
    clickstream: DataFrame,
    orders: DataFrame,
    output: str,
    more_than: int = golden.HIGH_VALUE_ORDERS,
) -> DataFrame:
    """Clean, match and enrich the inputs, writing each stage under ``output``."""
    inputs = {"crm": crm, "clickstream": clickstream, "orders": orders}
    zones = {
        f"{output}/clean/{name}": standardize_contacts(df)
        for name, df in inputs.items()
    }
    cleaned = write_zones(crm.sparkSession, zones)
    return write_zone(
        golden.flag_high_value(write_golden(*cleaned, output), more_than),
        f"{output}/enriched",
    )


def run_match(
    spark: SparkSession, crm: str, clickstream: str, orders: str, output: str
) -> DataFrame:
    """Build golden records from three cleaned Parquet tables."""
    return write_golden(
        *(scan_parquet(spark, path) for path in (crm, clickstream, orders)), output
    )


def run_enrich(
    spark: SparkSession,
    path: str,
    output: str,
    more_than: int = golden.HIGH_VALUE_ORDERS,
) -> DataFrame:
    """Add the high-value flag to a stored golden record table."""
    return write_zone(
        golden.flag_high_value(scan_parquet(spark, path), more_than), output
    )


def run_golden_route(
    spark: SparkSession,
    crm: str,
    clickstream: str,
    orders: str,
    output: str,
    more_than: int = golden.HIGH_VALUE_ORDERS,
) -> DataFrame:
    """Clean three Parquet tables, merge them into golden records and flag high-value customers."""
    return build_enriched(
        *(scan_parquet(spark, path) for path in (crm, clickstream, orders)),
        output,
        more_than,
    )


def golden_store(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/identities", ["primary_id"])


def merge_golden_increment(
    crm: DataFrame, clickstream: DataFrame, orders: DataFrame, root: str, increment: int
) -> DataFrame:
    """Merge an incremental batch into the stored golden records; return the new and changed identities.

    Account links and per-account order counts are stored alongside the records, so newly linked
    accounts include their historical orders without rereading earlier input. Replays are idempotent:
    increment N reads only the state before N and upserts only the affected rows.
    """
    spark = crm.sparkSession
    golden_table = golden_store(spark, root)
    links_table = KeyedTable(spark, f"{root}/links", ["user_id", "primary_id"])
    counts_table = KeyedTable(spark, f"{root}/order_counts", ["user_id"])

    def read_previous_state(
        table: KeyedTable, schema_template: DataFrame, keys: DataFrame
    ) -> DataFrame:
        return (
            schema_template.limit(0)
            if table.version(increment) is None
            else table.read(increment, keys)
        )

    crm = crm.withColumn("user_id", F.trim("user_id"))
    batch_links = golden.build_account_bridge(crm).withColumn(
        "linked_in", F.lit(increment)
    )
    batch_counts = (
        orders.groupBy(F.trim("user_id").alias("user_id"))
        .agg(F.count("*").alias("order_count"))
        .dropna()
    )
    affected_accounts = batch_links.select("user_id").union(
        batch_counts.select("user_id")
    )
    existing_links = read_previous_state(links_table, batch_links, affected_accounts)
    new_links = batch_links.join(existing_links, ["user_id", "primary_id"], "left_anti")
    total_counts = read_previous_state(
        counts_table, batch_counts, affected_accounts
    ).unionByName(batch_counts)
    total_counts = total_counts.groupBy("user_id").agg(
        F.sum("order_count").alias("order_count")
    )
    new_links = links_table.upsert(new_links, increment)
    total_counts = counts_table.upsert(total_counts, increment)

    count_deltas = [
        existing_links.join(batch_counts, "user_id"),
        new_links.join(total_counts, "user_id"),
    ]
    contacts = [
        golden.identify(df).select("primary_id", "phone") for df in (crm, clickstream)
    ]
    identity_deltas = (
        union_all([*contacts, *count_deltas])
        .dropna(subset=["primary_id"])
        .groupBy("primary_id")
        .agg(
            F.collect_set("phone").alias("phones"),
            F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        )
    )
    previous_state = read_previous_state(
        golden_table, identity_deltas, identity_deltas.select("primary_id")
    )
    previous_state = previous_state.select(
        "primary_id", F.struct("phones", "order_count").alias("before")
    )
    merged = identity_deltas.join(previous_state, "primary_id", "left").withColumns(
        {
            "phones": F.sort_array(
                F.array_union("phones", F.coalesce("before.phones", "phones"))
            ),
            "order_count": F.col("order_count")
            + F.coalesce("before.order_count", F.lit(0)),
        }
    )
    changed = merged.filter(
        ~F.col("before").eqNullSafe(F.struct("phones", "order_count"))
    ).select(
        "primary_id",
        F.when(F.isnull("before"), "new").otherwise("changed").alias("change_type"),
        "phones",
        "order_count",
        (F.col("order_count") > golden.HIGH_VALUE_ORDERS).alias("high_value_flag"),
    )
    return golden_table.upsert(changed, increment)


def run_fold_increment(
    spark: SparkSession,
    crm: str,
    clickstream: str,
    orders: str,
    root: str,
    increment: int,
) -> DataFrame:
    """Merge three Parquet tables of new rows into the stored golden records as a numbered increment."""
    return merge_golden_increment(
        *(scan_parquet(spark, path) for path in (crm, clickstream, orders)),
        root,
        increment,
    )


def stitch_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of CRM rows and web events on email."""
    return golden.stitch_contacts(
        *load_all(spark, data_dir, "crm_profiles", "web_events")
    )


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per email or phone identity, with its names, contacts and orders."""
    cleaned = map(standardize_contacts, load_all(spark, data_dir, *INPUT_TABLES))
    return write_golden(*cleaned, new_folder(spark, "golden"))


def golden_record_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per identity and order, avoiding oversized arrays for accounts with many orders."""
    crm, orders = map(
        standardize_contacts, load_all(spark, data_dir, "crm_profiles", "shop_orders")
    )
    identity_orders = golden.map_orders_to_identities(
        orders, golden.build_account_bridge(crm)
    )
    return identity_orders.groupBy("primary_id", "order_id").agg(
        F.count("*").alias("row_count")
    )


def unresolved_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM rows and web events excluded from golden records because they have no email or phone."""
    crm, clickstream = map(
        golden.unresolved_rows, load_all(spark, data_dir, "crm_profiles", "web_events")
    )
    accounts = crm.select(F.lit("crm").alias("source_system"), "user_id")
    return union_all(
        [
            accounts,
            clickstream.select(
                F.lit("clickstream").alias("source_system"), "user_id", "event_id"
            ),
        ]
    )


def enriched_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return golden records with their contact details and the high-value customer flag."""
    return build_enriched(
        *load_all(spark, data_dir, *INPUT_TABLES), new_folder(spark, "golden")
    )


def incremental_golden_records(
    spark: SparkSession, data_dir: str, since: date = date(2025, 6, 1)
) -> DataFrame:
    """Return the identities created or changed by rows ingested on or after ``since``."""
    root = new_folder(spark, "golden")
    tables = load_all(spark, data_dir, *INPUT_TABLES)
    is_incremental = F.col("ingestion_timestamp") >= utc_midnight(since)
    merge_golden_increment(
        *(
            df.filter(F.isnull("ingestion_timestamp") | ~is_incremental)
            for df in tables
        ),
        root,
        0,
    )
    return merge_golden_increment(
        *(df.filter(is_incremental) for df in tables), root, 1
    )
