"""Streaming jobs for customer activity.

Late events must always be counted, so none of these jobs sets a watermark. Unbounded state is stored
in RocksDB or in the output table itself, never on the heap.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinloom.functions.times import HOUR, MINUTE, add_seconds, time_bucket
from kinloom.operators.activity import MASKED_DEVICE_ID, is_click
from kinloom.sources.keyed_table import KeyedTable
from kinloom.sources.tables import EVENT_TABLES, load_stream, union_all
from kinloom.sources.workspace import new_folder
from kinloom.streaming.runtime import (
    aggregate_upsert_writer,
    file_sink,
    start,
    start_with_disk_state,
    upsert_writer,
)

EVENT_IDENTITY = ("source_name", "event_id", "user_id", "event_type", "event_timestamp")
SESSION_GAP = 30 * MINUTE


def _append_table(
    df: DataFrame, output: str, checkpoint: str, pace: str | None
) -> StreamingQuery:
    writer = file_sink(df, output, checkpoint).format("parquet")
    return start_with_disk_state(df.sparkSession, writer, checkpoint, pace)


def start_dedupe(
    events: DataFrame, output: str, checkpoint: str, pace: str | None = None
) -> StreamingQuery:
    """Append events deduplicated on ``EVENT_IDENTITY``. A reused event id alone is not a duplicate."""
    return _append_table(
        events.dropDuplicates(list(EVENT_IDENTITY)), output, checkpoint, pace
    )


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["window_start", "source_name", "event_type"])


def start_hourly_activity(
    events: DataFrame, output: str, checkpoint: str, pace: str | None = None
) -> StreamingQuery:
    """Upsert event counts by event-time hour, source and type. State holds one row per group."""
    counts = (
        events.groupBy(
            F.window("event_timestamp", "1 hour"), "source_name", "event_type"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("user_id")).alias("anonymous_rows"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "source_name",
            "event_type",
            "row_count",
            "anonymous_rows",
        )
    )
    return start(
        aggregate_upsert_writer(counts, hourly_table(events.sparkSession, output)),
        checkpoint,
        pace,
    )


def _span_aggregates() -> tuple[Column, ...]:
    return (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("row_count").alias("row_count"),
        F.bool_or("purchased").alias("purchased"),
    )


def activity_spans(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate events into one span per device and ``gap_seconds`` bucket, which holds at most one session."""
    event_spans = events.select(
        "device_id",
        F.col("event_timestamp").alias("started_at"),
        F.col("event_timestamp").alias("ended_at"),
        F.lit(1).alias("row_count"),
        F.col("event_type").eqNullSafe("purchase").alias("purchased"),
    )
    return (
        event_spans.groupBy(
            "device_id", time_bucket("started_at", gap_seconds).alias("slot")
        )
        .agg(*_span_aggregates())
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Merge each device's spans that are at most ``gap_seconds`` apart, and return the session rows to upsert.

    Spans with ``is_stored`` are existing sessions. Those whose start time no longer begins a session
    are returned as tombstones with ``is_merged`` set; unchanged sessions are omitted.
    """
    device_window = Window.partitionBy("device_id").orderBy("started_at", "is_stored")
    max_previous_end = F.max("ended_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        F.col("started_at") > add_seconds(max_previous_end, gap_seconds)
    )
    sessions = (
        spans.withColumn("opens", is_session_start.cast("int"))
        .withColumn("session", F.sum("opens").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            *_span_aggregates(),
            F.bool_and("is_stored").alias("untouched"),
            F.collect_set(F.when(F.col("is_stored"), F.col("started_at"))).alias(
                "old_starts"
            ),
        )
        .filter(~F.col("untouched"))
        .withColumn(
            "key", F.explode(F.array_union("old_starts", F.array("started_at")))
        )
    )
    is_merged = (F.col("key") != F.col("started_at")).alias("is_merged")
    return sessions.select(
        "device_id",
        F.col("key").alias("started_at"),
        "ended_at",
        "row_count",
        "purchased",
        is_merged,
    )


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["device_id", "started_at"])


def current_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~F.col("is_merged")).drop("is_merged")


def start_sessions(
    events: DataFrame,
    output: str,
    checkpoint: str,
    pace: str | None = None,
    gap_seconds: int = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize app events into a table. A late event may extend an existing session or merge two."""
    table = session_table(events.sparkSession, output)

    def sessionize_batch(batch_df: DataFrame) -> DataFrame:
        spans = activity_spans(batch_df, gap_seconds).withColumn(
            "is_stored", F.lit(False)
        )
        if table.version() is not None:
            existing_sessions = current_sessions(
                table.read(among=spans.select("device_id"))
            )
            spans = spans.unionByName(
                existing_sessions.withColumn("is_stored", F.lit(True))
            )
        return merge_spans(spans, gap_seconds)

    valid_events = events.filter(
        F.isnotnull("event_timestamp") & (F.col("device_id") != MASKED_DEVICE_ID)
    )
    return start(
        upsert_writer(
            valid_events.select("device_id", "event_timestamp", "event_type"),
            table,
            sessionize_batch,
        ),
        checkpoint,
        pace,
    )


def join_clicks_to_purchases(
    marketing: DataFrame, web: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Join each campaign click to the same user's purchases in the following ``window_seconds``.

    The join key includes a time bucket, so a high-volume account's history is spread over many state keys
    and a click is compared only with purchases in the same or next bucket.
    """
    event_id = F.col("event_id")
    event_time = F.col("event_timestamp")
    is_valid = F.isnotnull("user_id") & event_time.isNotNull()
    click_bucket = time_bucket("clicked_at", window_seconds)
    clicks = (
        marketing.filter(is_valid & is_click())
        .select(
            "user_id",
            "campaign_id",
            event_id.alias("click_id"),
            event_time.alias("clicked_at"),
        )
        .dropDuplicates()
        .withColumn("slot", F.explode(F.array(click_bucket, click_bucket + 1)))
    )
    purchases = (
        web.filter(is_valid & (F.col("event_type") == "purchase"))
        .select(
            "user_id", event_id.alias("purchase_id"), event_time.alias("purchased_at")
        )
        .dropDuplicates()
        .withColumn("slot", time_bucket("purchased_at", window_seconds))
    )
    in_attribution_window = F.col("purchased_at").between(
        F.col("clicked_at"), add_seconds("clicked_at", window_seconds)
    )
    return (
        clicks.join(purchases, ["user_id", "slot"])
        .filter(in_attribution_window)
        .drop("slot")
    )


def start_click_to_purchase(
    marketing: DataFrame,
    web: DataFrame,
    output: str,
    checkpoint: str,
    pace: str | None = None,
) -> StreamingQuery:
    """Append each click-purchase pair once, regardless of arrival order."""
    return _append_table(
        join_clicks_to_purchases(marketing, web), output, checkpoint, pace
    )


def _load_combined_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        load_stream(spark, data_dir, EVENT_TABLES[source]).withColumn(
            "source_name", F.lit(source)
        )
        for source in ("web", "mobile")
    )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return deduplicated web and mobile events."""
    root = root or new_folder(spark, "clean")
    events = _load_combined_stream(spark, data_dir)
    start_dedupe(events, f"{root}/events", f"{root}/checkpoint").awaitTermination()
    return (
        spark.read.schema(events.schema)
        .parquet(f"{root}/events")
        .select(*EVENT_IDENTITY)
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return web and mobile event counts by event-time hour, source and type."""
    root = root or new_folder(spark, "hourly")
    start_hourly_activity(
        _load_combined_stream(spark, data_dir), f"{root}/counts", f"{root}/checkpoint"
    ).awaitTermination()
    return hourly_table(spark, f"{root}/counts").read()


def stream_mobile_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each device's app sessions, using a 30-minute inactivity timeout."""
    root = root or new_folder(spark, "sessions")
    events = load_stream(spark, data_dir, "mobile_events")
    start_sessions(events, f"{root}/sessions", f"{root}/checkpoint").awaitTermination()
    return current_sessions(session_table(spark, f"{root}/sessions").read())


def stream_click_to_purchase(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return campaign clicks joined to the same user's purchases in the following hour."""
    root = root or new_folder(spark, "conversions")
    marketing, web = (
        load_stream(spark, data_dir, name)
        for name in ("marketing_events", "web_events")
    )
    start_click_to_purchase(
        marketing, web, f"{root}/pairs", f"{root}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/pairs")
