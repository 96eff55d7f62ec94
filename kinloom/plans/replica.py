"""Jobs that snapshot the operational database into the lake and rebuild its tables from the CDC feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinloom.operators import changes
from kinloom.session import run_concurrently, with_settings
from kinloom.sources.database import (
    IncludeRule,
    JdbcSource,
    parse_table_columns,
    table_snapshot_path,
    is_included,
)
from kinloom.sources.tables import RUN_DATE, load, load_all, load_stream
from kinloom.sources.workspace import new_folder
from kinloom.sources.zones import scan_parquet, write_zone
from kinloom.streaming.replica import (
    LANDING_SETTINGS,
    append_changes,
    read_full_load,
    read_landed_changes,
)

DEFAULT_RULES = (IncludeRule("crm", "%"),)
TABLES_AT_ONCE = 4


def write_tables(df: DataFrame, path: str, keep_others: bool = False) -> DataFrame:
    """Overwrite a zone partitioned by schema and table. ``keep_others`` preserves tables absent from ``df``."""
    partitioned = changes.with_table_partition_columns(df)
    written = write_zone(
        partitioned,
        path,
        partition_by=changes.TABLE_PARTITION_COLUMNS,
        keep_other_partitions=keep_others,
    )
    return written.drop(*changes.TABLE_PARTITION_COLUMNS)


def snapshot_export(
    export: DataFrame, rules: Sequence[IncludeRule], root: str
) -> DataFrame:
    """Copy the selected tables of a database export to ``dms/raw/`` in one scan, preserving other snapshots."""
    selected = export.filter(is_included(rules)).select(*changes.ROW_KEY, "row_json")
    return write_tables(selected, f"{root}/dms/raw", keep_others=True).filter(
        is_included(rules)
    )


def snapshot_database(
    spark: SparkSession, source: JdbcSource, rules: Sequence[IncludeRule], root: str
) -> list[str]:
    """Copy the selected tables of a live database to ``dms/raw/``, preserving column types; return their paths."""

    def snapshot_table(qualified_name: tuple[str, str]) -> str:
        path = table_snapshot_path(f"{root}/dms/raw", *qualified_name)
        write_zone(source.read(spark, *qualified_name), path)
        return path

    table_names = (
        source.tables(spark).filter(is_included(rules)).distinct().toLocalIterator()
    )
    return sorted(run_concurrently(spark, snapshot_table, table_names, TABLES_AT_ONCE))


def run_snapshot(
    spark: SparkSession,
    source: str,
    root: str,
    include: str = "crm.%",
    split_by: str | None = None,
    connections: int = JdbcSource.connections,
    listing_query: str = JdbcSource.listing_query,
) -> None:
    """Snapshot the tables that match comma-separated ``schema.table`` patterns from a JDBC URL or an export.

    ``split_by`` (e.g. ``crm.orders=id``) overrides the column used to partition a JDBC read across ``connections``.
    """
    rules = [IncludeRule(*pattern.split(".", 1)) for pattern in include.split(",")]
    if source.startswith("jdbc:"):
        quote = "`" if source.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        partition_cols = {
            table: columns[0]
            for table, columns in parse_table_columns(split_by).items()
        }
        snapshot_database(
            spark,
            JdbcSource(source, {}, listing_query, partition_cols, connections, quote),
            rules,
            root,
        )
    else:
        snapshot_export(scan_parquet(spark, source), rules, root)


def run_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write the current state of each table from the landed full load and CDC records."""
    current_rows = changes.apply_changes(
        read_full_load(spark, root), read_landed_changes(spark, root)
    )
    return write_tables(current_rows, f"{root}/replica/current")


def run_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the version history of every row from the landed full load and CDC records."""
    history = changes.build_change_history(
        read_full_load(spark, root), read_landed_changes(spark, root)
    )
    return write_tables(history, f"{root}/replica/history")


def read_recent_changes(
    spark: SparkSession, root: str, run_date: date, days: int = 7
) -> DataFrame:
    """Read only the recent partitions of the CDC landing zone. No files are deleted."""
    recent_changes = changes.filter_recent_changes(
        read_landed_changes(spark, root), run_date, days
    )
    return recent_changes.select(
        "seq", *changes.ROW_KEY, "op", "row_json", "landed_date"
    )


def snapshot_tables(
    spark: SparkSession, data_dir: str, rules: Sequence[IncludeRule] = DEFAULT_RULES
) -> DataFrame:
    """Return raw-zone snapshots of the database tables that match the include rules."""
    return snapshot_export(
        load(spark, data_dir, "db_snapshot"), rules, new_folder(spark, "lake")
    )


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC records to the snapshot and return the database's current rows."""
    current_rows = changes.apply_changes(
        *load_all(spark, data_dir, "db_snapshot", "db_changes")
    )
    return write_tables(current_rows, new_folder(spark, "replica"))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each database row with its validity interval (SCD Type 2)."""
    history = changes.build_change_history(
        *load_all(spark, data_dir, "db_snapshot", "db_changes")
    )
    return write_tables(history, new_folder(spark, "history"))


@with_settings(LANDING_SETTINGS)
def retain_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 7
) -> DataFrame:
    """Return the CDC records that landed within the retention period."""
    root = new_folder(spark, "lake")
    append_changes(
        load_stream(spark, data_dir, "db_changes"), root, f"{root}/checkpoint"
    ).awaitTermination()
    return read_recent_changes(spark, root, run_date, days)
