"""Order-dependent operations that avoid moving a whole table or a hot key into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kinloom.functions.json_values import typed_literal
from kinloom.functions.times import HOUR, time_bucket
from kinloom.session import shuffle_partitions
from kinloom.sources.workspace import materialize

DUPLICATES_PER_TASK = 100_000


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, nulls lowest. Uses partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def _compute_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], weight_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return the result of ``add_prefix_sum`` and the maximum weight of any row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_stats = (
        partitioned.groupBy("_range")
        .agg(F.sum(weight_col), F.max(weight_col))
        .collect()
    )
    totals = {partition_id: total for partition_id, total, _ in partition_stats}
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = typed_literal(list(offsets), "array<bigint>")[F.col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = partitioned.withColumn(
        output_col, offset + F.sum(weight_col).over(window) - F.col(weight_col)
    ).drop("_range")
    return summed, max((max_weight for _, _, max_weight in partition_stats), default=0)


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], weight_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight_col`` as ``output_col``. Rows must be unique on ``order_by``.

    Rows are range-partitioned, summed within each partition and offset by the totals of the preceding
    partitions (one total per shuffle partition). Range boundaries are sampled, so the partitioned data
    is materialized to keep its two reads consistent.
    """
    return _compute_prefix_sum(df, order_by, weight_col, output_col)[0]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    copies_per_task: int = DUPLICATES_PER_TASK,
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, ascending with nulls last; other columns break ties.

    Duplicate rows are counted, ranked once and exploded again. Runs longer than ``copies_per_task``
    are exploded across multiple tasks.
    """
    columns = df.columns
    sort_cols = [
        F.asc_nulls_last(column) for column in dict.fromkeys([*order_by, *columns])
    ]
    counted = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    runs, max_run_length = _compute_prefix_sum(counted, sort_cols, "_copies", "_before")
    runs = runs.withColumns(
        {
            "_first": F.col("_before") + start,
            "_last": F.col("_before") + F.col("_copies") + (start - 1),
        }
    )
    if max_run_length > copies_per_task:
        is_long_run = F.col("_copies") > copies_per_task
        chunks = (
            runs.filter(is_long_run)
            .withColumn(
                "_first",
                F.explode(
                    F.sequence("_first", "_last", F.lit(copies_per_task).cast("long"))
                ),
            )
            .withColumn(
                "_last", F.least("_last", F.col("_first") + (copies_per_task - 1))
            )
            .repartition(shuffle_partitions(df.sparkSession), "_first")
        )
        runs = runs.filter(~is_long_run).unionByName(chunks)
    return runs.select(
        *columns, F.explode(F.sequence("_first", "_last")).alias(output_col)
    )


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    is_hot_key: Column,
    bucket: Column,
    counted: Column | None = None,
) -> DataFrame:
    """Add each row's ``position`` within its key, and the ``previous`` and ``next`` rows' values.

    This is a skew-safe row_number, lag and lead. The rows of a hot key are sorted per ``bucket``,
    and only one summary row per bucket is sorted per key. Keys, ``bucket`` and ``value`` must be
    non-null, and the last two must be non-decreasing in ``order_by`` order. If ``counted`` is given,
    only rows matching that condition increment the position.
    """
    partition_cols = [*keys, "_slot"]
    increment = F.lit(1) if counted is None else counted.cast("int")
    bucketed = df.withColumns(
        {"_slot": F.when(is_hot_key, bucket), "_value": value, "_step": increment}
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    boundaries = (
        bucketed.filter(is_hot_key)
        .groupBy(*partition_cols)
        .agg(
            F.sum("_step").alias("_rows"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .select(
            *partition_cols,
            (F.sum("_rows").over(key_window) - F.col("_rows")).alias("_offset"),
            F.lag("_high").over(key_window).alias("_previous"),
            F.lead("_low").over(key_window).alias("_next"),
        )
    )
    bucket_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_count = F.sum("_step").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(boundaries, partition_cols, "left").select(
        *df.columns,
        (F.coalesce("_offset", F.lit(0)) + running_count).alias("position"),
        F.coalesce(F.lag("_value").over(bucket_window), "_previous").alias("previous"),
        F.coalesce(F.lead("_value").over(bucket_window), "_next").alias("next"),
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], *order_by: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    is_hot_key: Column,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """As-of join each probe row to its key's last fact at or before ``time_col``, and the first fact after it.

    ``facts`` has columns ``key``, ``at`` and ``value``; timestamp ties resolve to the lowest value. The
    new columns ``earlier`` and ``later`` are structs of ``at`` and ``value``, or null. Both sides are
    unioned and sorted, which avoids a per-key cross join. Hot keys are sorted per time bucket, and
    their facts are propagated across buckets through one summary row per bucket.
    """
    deduplicated_facts = (
        facts.dropna(subset=[key, "at"])
        .groupBy(key, "at")
        .agg(F.min("value").alias("value"))
        .select(
            key, F.col("at").alias(time_col), F.struct("at", "value").alias("_fact")
        )
    )
    # Probe rows with a null key or time cannot match, so hash them into groups without facts to avoid skew.
    is_joinable = F.isnotnull(key) & F.isnotnull(time_col)
    bucket = F.when(~is_joinable, F.xxhash64(*probes.columns)).when(
        is_hot_key, time_bucket(time_col, bucket_seconds)
    )
    combined = probes.unionByName(
        deduplicated_facts, allowMissingColumns=True
    ).withColumns(
        {
            "_key": F.when(is_joinable, F.col(key)),
            "_slot": bucket,
            "_probe": F.isnull("_fact"),
        }
    )
    partition_cols = ["_key", "_slot"]
    boundaries = (
        combined.filter(is_joinable & is_hot_key)
        .groupBy(*partition_cols)
        .agg(F.min("_fact").alias("_low"), F.max("_fact").alias("_high"))
        .select(
            *partition_cols,
            F.max("_high")
            .over(_preceding_rows_window(["_key"], F.asc("_slot")))
            .alias("_earlier"),
            F.min("_low")
            .over(_preceding_rows_window(["_key"], F.desc("_slot")))
            .alias("_later"),
        )
    )
    earlier = F.max("_fact").over(
        _preceding_rows_window(partition_cols, F.asc(time_col), F.asc("_probe"))
    )
    later = F.min("_fact").over(
        _preceding_rows_window(partition_cols, F.desc(time_col), F.desc("_probe"))
    )
    matched = combined.join(boundaries, partition_cols, "left").withColumns(
        {
            "earlier": F.coalesce(earlier, "_earlier"),
            "later": F.coalesce(later, "_later"),
        }
    )
    return matched.filter("_probe").select(*probes.columns, "earlier", "later")
