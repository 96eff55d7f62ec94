"""SparkSession defaults for the CLI and tests. The library also runs on any existing session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName("kinloom").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_settings(settings: dict[str, str]) -> Callable:
    """Return a decorator that overrides session config during a job and restores the previous values afterwards."""

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs):
            previous = {key: spark.conf.get(key, None) for key in settings}
            changed_keys = [key for key in settings if previous[key] != settings[key]]
            try:
                for key in changed_keys:
                    spark.conf.set(key, settings[key])
                return job(spark, *args, **kwargs)
            finally:
                for key in changed_keys:
                    if previous[key] is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, previous[key])

        return wrapper

    return decorator


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int | None = None,
) -> list:
    """Run ``action`` on each item as concurrent Spark jobs, so one job's straggler tasks do not block the others."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
