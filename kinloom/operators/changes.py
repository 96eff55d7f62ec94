"""Reconstruct database state from a snapshot and its CDC feed, ordered only by the log position ``seq``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.functions.text import column
from kinloom.operators.ordering import get_max_row_per_key, sequence_rows
from kinloom.operators.skew import is_hot_key
from kinloom.sources.tables import union_all

ROW_KEY = ("db_schema", "db_table", "row_key")
TABLE_PARTITION_COLUMNS = ("schema", "table")
LOG_BUCKETS = 4_096


def with_table_partition_columns(df: DataFrame) -> DataFrame:
    """Add the partition columns. The source columns are kept because partition paths cannot represent every string."""
    return df.withColumns({"schema": F.col("db_schema"), "table": F.col("db_table")})


def filter_by_table(df: DataFrame, schema: str, table: str) -> DataFrame:
    return df.filter((F.col("db_schema") == schema) & (F.col("db_table") == table))


def as_snapshot(
    df: DataFrame, schema: str, table: str, primary_key: Sequence[str]
) -> DataFrame:
    """Convert a table to snapshot rows that changes can be applied to. Composite keys are concatenated with ``|``."""
    return df.select(
        F.lit(schema).alias("db_schema"),
        F.lit(table).alias("db_table"),
        F.concat_ws("|", *map(column, primary_key)).alias("row_key"),
        F.to_json(
            F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
        ).alias("row_json"),
    )


def snapshot_states(snapshot: DataFrame) -> DataFrame:
    null_seq = F.lit(None).cast("long").alias("last_seq")
    return snapshot.select(
        *ROW_KEY, "row_json", null_seq, F.lit(False).alias("is_deleted")
    )


def change_states(changes: DataFrame) -> DataFrame:
    """Return the row state after each change. Deletes leave a tombstone so late updates cannot restore the row."""
    is_deleted = F.col("op") == "D"
    row_json = F.when(~is_deleted, F.col("row_json")).alias("row_json")
    return changes.select(
        *ROW_KEY,
        row_json,
        F.col("seq").alias("last_seq"),
        is_deleted.alias("is_deleted"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    return get_max_row_per_key(states, ROW_KEY, ["last_seq"])


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes to the snapshot in a single aggregation."""
    states = latest_states(
        snapshot_states(snapshot).unionByName(change_states(changes))
    )
    return states.filter(~F.col("is_deleted")).drop("is_deleted")


def filter_recent_changes(changes: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Keep changes that landed in the last ``days`` days. This enables partition pruning on the landing zone."""
    return changes.filter(F.col("landed_date") >= F.lit(as_of - timedelta(days=days)))


def build_change_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each row and its validity interval."""
    min_seq, max_seq = changes.agg(F.min("seq"), F.max("seq")).first()
    bucket_width = ((max_seq or 0) - (min_seq or 0)) // LOG_BUCKETS + 1
    distinct_changes = changes.select(
        *ROW_KEY, "seq", "op", "row_json", "committed_at"
    ).distinct()
    entries = union_all(
        [
            snapshot.select(*ROW_KEY, F.lit("L").alias("op"), "row_json"),
            distinct_changes,
        ]
    )
    # A struct with a null field is non-null and sorts first, so snapshot rows precede all changes.
    bucket = F.struct(F.expr(f"seq div {bucket_width}").alias("number"))
    is_version = F.col("op") != "D"
    is_hot = is_hot_key(changes, ROW_KEY)
    ordered = sequence_rows(
        entries,
        ROW_KEY,
        ["seq"],
        F.struct("seq", "committed_at"),
        is_hot,
        bucket,
        counted=is_version,
    )
    return ordered.filter(is_version).select(
        *ROW_KEY,
        F.col("position").alias("version_no"),
        "row_json",
        F.col("committed_at").alias("valid_from"),
        F.col("next.committed_at").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )
