"""Staging folders on shared storage, for intermediate tables that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kinloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back, so it is computed only once.

    This truncates lineage, survives executor loss, and gives the optimizer accurate sizes and column pruning.
    """
    path = new_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_observed_metric(observation: Observation) -> int:
    """Return the single metric of a completed observation, or 0 if no rows were observed.

    Observe the last step of a plan: Spark may drop an observation upstream of an empty shuffle.
    """
    return next(iter(observation.get.values()), None) or 0


def materialize_counted(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching ``condition``, in the same pass."""
    observation = Observation()
    staged_df = materialize(
        df.observe(
            observation, F.count("*") if condition is None else F.count_if(condition)
        )
    )
    return staged_df, get_observed_metric(observation)
