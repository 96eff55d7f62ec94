"""Readers and writers for the data lake's Parquet zones."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kinloom.session import run_concurrently
from kinloom.sources.paths import exists, qualify_path

log = logging.getLogger(__name__)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone that must exist."""
    return spark.read.parquet(path)


def scan_optional(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a zone, or return an empty DataFrame of string ``columns`` if it is missing. Unreadable zones still fail."""
    if exists(spark, path):
        return scan_parquet(spark, path)
    log.warning("Zone %s is missing and counts as empty", path)
    return empty_table(
        spark, StructType([StructField(name, StringType()) for name in columns])
    )


def write_zone(
    df: DataFrame,
    path: str,
    files: int | None = None,
    table: str | None = None,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite a zone and read it back. ``files`` sets the file count and ``table`` registers a catalog table."""
    spark = df.sparkSession
    writer = (
        (df.repartition(files) if files else df)
        .write.mode("overwrite")
        .format("parquet")
    )
    if partition_by:
        mode = "dynamic" if keep_other_partitions else "static"
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", mode
        )
    if table:
        writer.option("path", qualify_path(spark, path)).saveAsTable(table)
        return spark.table(table)
    writer.save(path)
    written_df = spark.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_zones(spark: SparkSession, zones: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Concurrently overwrite independent zones, keyed by path, and read them back."""
    return run_concurrently(spark, lambda path: write_zone(zones[path], path), zones)
