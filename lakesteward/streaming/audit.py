"""Streaming tables built from the audit log: events, signals and user sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when, zeroifnull

from lakesteward.functions.numbers import indicator
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.combine import union_all
from lakesteward.operators.timeline import merge_spans
from lakesteward.plans.audit import signals
from lakesteward.plans.audit.events import flatten_events, is_read, get_user_email
from lakesteward.sources.files import Location
from lakesteward.sources.merge_table import MergeTable
from lakesteward.streaming.runner import TriggerConfig, merge_batches, run

LANDED_SCHEMA = """
    event_id bigint, event_time timestamp_ntz, email string, service_name string,
    action_name string, object_name string, event_date date, batch bigint"""

SIGNAL_SCHEMA = "event_date date, signal string, event_count bigint, alert boolean"

SESSION_SCHEMA = """
    email string, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint,
    read_count bigint"""

HOUR_SCHEMA = """
    hour_start timestamp_ntz, signal string, status string, event_count bigint, alert boolean,
    last_event_time timestamp_ntz"""

OPEN = "open"


def ingest_events(
    audit: DataFrame, folder: Location, trigger: TriggerConfig
) -> DataFrame:
    """Write flattened, deduplicated events partitioned by date, and return the stored events.

    Duplicates share an event date, so a batch is checked only against existing ids within its dates
    and id range. Each batch has its own subpartition per date, which a replay overwrites.
    """
    data_folder = folder / "rows"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = batch.distinct()
        if not data_folder.is_empty():
            bounds_exprs = (
                collect_set("event_date"),
                F.min("event_id"),
                F.max("event_id"),
            )
            dates, min_id, max_id = batch.agg(*bounds_exprs).first()
            existing = data_folder.read_parquet(LANDED_SCHEMA).filter(
                col("event_date").isin(dates)
                & col("event_id").between(min_id, max_id)
                & (col("batch") != batch_id)
            )
            new_events = new_events.join(existing, "event_id", "left_anti")
        (
            new_events.withColumn("batch", lit(batch_id))
            .hint("rebalance", "event_date")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                data_folder.uri, mode="overwrite", partitionBy=["event_date", "batch"]
            )
        )

    events = flatten_events(audit)
    run(events.writeStream.foreachBatch(write_batch), folder, trigger)
    return data_folder.read_parquet(LANDED_SCHEMA).select(*events.columns)


def stream_daily_signals(
    audit: DataFrame,
    tags: DataFrame,
    threshold: int,
    folder: Location,
    trigger: TriggerConfig,
) -> DataFrame:
    """Maintain daily signal counts and alerts. Late events count toward their event date."""

    def merge_counts(existing: DataFrame, counts: DataFrame) -> DataFrame:
        return (
            counts.unionByName(existing.drop("alert"))
            .groupBy("event_date", "signal")
            .agg(F.sum("event_count").alias("event_count"))
            .select("*", signals.exceeds_alert_threshold(threshold))
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return signals.count_signals(batch, tags)

    table = MergeTable(folder, SIGNAL_SCHEMA, col("event_date"))
    return merge_batches(audit, table, trigger, aggregate_batch, merge_counts)


def emit_hourly_signals(
    audit: DataFrame,
    tags: DataFrame,
    threshold: int,
    delay: timedelta,
    folder: Location,
    trigger: TriggerConfig,
) -> DataFrame:
    """Count signals per hourly window, keeping rows immutable once the window has closed.

    A window's row is ``open`` until a signal occurs at least ``delay`` after its end, then ``closed``.
    Late events append ``correction`` rows, so a window's rows always sum to its total event count.
    Each row's ``alert`` is based on the window's running total, including that row.
    """
    keys = ["hour_start", "signal"]
    is_open = col("status") == OPEN
    date_expr = col("hour_start").cast("date").cast("string")
    table = MergeTable(folder, HOUR_SCHEMA, when(is_open, OPEN).otherwise(date_expr))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return signals.count_hourly_signals(batch, tags)

    def get_affected_partitions(counts: DataFrame) -> list[str]:
        pending = union_all([counts, table.read([OPEN])])
        return [
            OPEN,
            *(date for (date,) in pending.select(date_expr).distinct().collect()),
        ]

    def merge_counts(existing: DataFrame, counts: DataFrame) -> DataFrame:
        finalized = existing.filter(~is_open)
        pending = signals.merge_hourly_counts(
            union_all([counts, existing.filter(is_open)])
        )
        (max_event_time,) = pending.agg(F.max("last_event_time")).first()
        if max_event_time is None:
            return existing
        prior_counts = finalized.groupBy(*keys).agg(
            F.sum("event_count").alias("earlier")
        )
        status = (
            when(col("earlier").isNotNull(), "correction")
            .when(
                col("hour_start")
                > timestamp_literal(max_event_time - delay - timedelta(hours=1)),
                OPEN,
            )
            .otherwise("closed")
        )
        alert = zeroifnull("earlier") + col("event_count") > threshold
        updates = pending.join(prior_counts, keys, "left").withColumns(
            {"status": status, "alert": alert}
        )
        return finalized.unionByName(updates.drop("earlier"))

    return merge_batches(
        audit, table, trigger, aggregate_batch, merge_counts, get_affected_partitions
    ).drop("last_event_time")


def stream_sessions(
    audit: DataFrame, gap: timedelta, folder: Location, trigger: TriggerConfig
) -> DataFrame:
    """Sessionize events per user. A late event may extend a session or merge two sessions.

    Sessions are partitioned by end date. An event can only join sessions that end at most ``gap``
    before it, so each batch skips all earlier partitions.
    """
    table = MergeTable(folder, SESSION_SCHEMA, col("session_end").cast("date"))

    def merge_sessions(existing: DataFrame, events: DataFrame) -> DataFrame:
        sessions = events.unionByName(existing)
        count_columns = ["event_count", "read_count"]
        return merge_spans(
            sessions, ["email"], "session_start", "session_end", gap, count_columns
        )

    def get_affected_partitions(events: DataFrame) -> list[str]:
        min_date_expr = (F.min("session_start") - lit(gap)).cast("date").cast("string")
        (min_date,) = events.agg(min_date_expr).first()
        return [date for date in table.partitions() if min_date and date >= min_date]

    return merge_batches(
        audit,
        table,
        trigger,
        _to_single_event_sessions,
        merge_sessions,
        get_affected_partitions,
    )


def _to_single_event_sessions(audit: DataFrame) -> DataFrame:
    return audit.filter(get_user_email().isNotNull()).select(
        get_user_email().alias("email"),
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).alias("event_count"),
        indicator(is_read()).alias("read_count"),
    )
