"""Staging of intermediate results for corpus jobs, whose shuffles are as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kinloom.sources.workspace import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and delete the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
