"""Signal counts and alert conditions for the audit dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    median,
    when,
    window,
)

from lakesteward.plans.audit.events import (
    OBJECT_PARAM,
    READ_ACTION,
    is_read,
    param,
    get_user_email,
    get_user_reads,
)
from lakesteward.plans.catalog.assets import is_confidential, normalize_tag_columns

# Maps each action to its signal name. A read is a signal only if its table is sensitive.
SIGNALS = {
    READ_ACTION: "sensitive_read",
    "updatePermissions": "permission_change",
    "createShare": "share_created",
}


def get_sensitive_tables(tags: DataFrame) -> DataFrame:
    """Return tables with a table- or column-level confidential tag, flagged ``is_sensitive``."""
    table_names = (
        normalize_tag_columns(tags)
        .filter(is_confidential())
        .select("table_full_name")
        .distinct()
    )
    return table_names.withColumn("is_sensitive", lit(True))


def is_signal() -> Column:
    """Check whether a candidate is a signal. Apply after left-joining the sensitive tables."""
    return col("is_sensitive") | (col("signal") != SIGNALS[READ_ACTION])


def get_signal_candidates(audit: DataFrame) -> DataFrame:
    """Return events that may be signals. ``table_full_name`` is populated only for reads."""
    signal = coalesce(
        *(when(col("action_name") == action, name) for action, name in SIGNALS.items())
    )
    return audit.filter(col("action_name").isin(*SIGNALS)).select(
        "event_id",
        "event_time",
        "event_date",
        signal.alias("signal"),
        get_user_email().alias("email"),
        when(is_read(), param(OBJECT_PARAM)).alias("table_full_name"),
    )


def count_signals(audit: DataFrame, tags: DataFrame, *extra_keys: str) -> DataFrame:
    """Return partial ``event_count`` rows by day, signal and ``extra_keys``, for the caller to sum.

    Events are pre-aggregated before joining the tags to avoid skew from heavily read tables.
    """
    return (
        get_signal_candidates(audit)
        .groupBy("event_date", "signal", "table_full_name", *extra_keys)
        .agg(count("*").alias("event_count"))
        .join(get_sensitive_tables(tags), "table_full_name", "left")
        .filter(is_signal())
        .select("event_date", "signal", *extra_keys, "event_count")
    )


def count_hourly_signals(audit: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute ``event_count`` and ``last_event_time`` per ``hour_start`` and signal."""
    events = get_signal_candidates(audit).select(
        window("event_time", "1 hour").start.alias("hour_start"),
        "signal",
        "table_full_name",
        lit(1).alias("event_count"),
        col("event_time").alias("last_event_time"),
    )
    counts_by_table = merge_hourly_counts(events, "table_full_name")
    tagged_counts = counts_by_table.join(
        get_sensitive_tables(tags), "table_full_name", "left"
    )
    return merge_hourly_counts(tagged_counts.filter(is_signal()))


def merge_hourly_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum partial counts by hour, signal and ``extra_keys``, keeping the latest event time."""
    return counts.groupBy("hour_start", "signal", *extra_keys).agg(
        F.sum("event_count").alias("event_count"),
        F.max("last_event_time").alias("last_event_time"),
    )


def exceeds_alert_threshold(threshold: int) -> Column:
    """Check whether a signal's event count exceeds the alert threshold."""
    return (col("event_count") > threshold).alias("alert")


def daily_signals(audit: DataFrame, tags: DataFrame, threshold: int) -> DataFrame:
    """Count events and distinct users per day and signal; flag event counts above the threshold."""
    return (
        count_signals(audit, tags, "email")
        .groupBy("event_date", "signal")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("email").alias("user_count"),
        )
        .select("*", exceeds_alert_threshold(threshold))
    )


def detect_unusual_access_days(
    audit: DataFrame, min_tables: int, factor: float
) -> DataFrame:
    """Find days when a user read at least ``min_tables`` tables and over ``factor`` x their median.

    Reads are aggregated first, so each partition of the median window has at most one row per day,
    regardless of the user's read volume.
    """
    table_count = col("table_count")
    return (
        get_user_reads(audit)
        .groupBy("email", "event_date")
        .agg(count_distinct("table_full_name").alias("table_count"))
        .withColumn(
            "usual_count", median(table_count).over(Window.partitionBy("email"))
        )
        .filter(
            (table_count >= min_tables) & (table_count > factor * col("usual_count"))
        )
    )
