"""The platform's input tables, stored as one Parquet file or folder per table in a data directory."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Default run date for queries over a data directory.
RUN_DATE = date(2025, 7, 1)

EVENT_TABLES = {
    "web": "web_events",
    "mobile": "mobile_events",
    "marketing": "marketing_events",
}

# Zones that identity resolution links to the CRM, mapped to their input tables.
SOURCE_ZONES = {
    "orders": "shop_orders",
    "marketing": "marketing_events",
    "clickstream": "web_events",
}

# Maximum files per micro-batch. A larger backlog is processed over multiple batches.
FILES_PER_BATCH = 200


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream. The glob pattern makes this work for single-file tables too."""
    reader = spark.readStream.schema(load(spark, data_dir, name).schema).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
