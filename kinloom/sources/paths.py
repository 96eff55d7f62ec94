"""Path utilities backed by the same Hadoop file systems that Spark reads from."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subfolders that have a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve(spark, f"{path}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
