"""Time-series analysis of machine events and sensor readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from lakesteward.functions.numbers import indicator
from lakesteward.functions.times import microseconds_between
from lakesteward.operators.timeline import as_of_join, trailing_totals

READING_COUNTS = ("reading_count", "warning_count", "critical_count")
MICROSECONDS_PER_MINUTE = 60_000_000


def build_reading_facts(readings: DataFrame) -> DataFrame:
    """Project each reading to its machine ID, ``time`` and 0/1 values for ``READING_COUNTS``."""
    return readings.select(
        "machine_id",
        col("reading_time").alias("time"),
        lit(1).alias("reading_count"),
        indicator(col("status") == "warning").alias("warning_count"),
        indicator(col("status") == "critical").alias("critical_count"),
    )


def count_readings_before_errors(
    events: DataFrame, readings: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count the machine's readings in the lookback window before each distinct error event."""
    errors = (
        events.filter(col("event_type") == "error")
        .select("event_id", "machine_id", col("event_time").alias("time"))
        .distinct()
    )
    facts = build_reading_facts(readings).withColumn(
        "last_critical_time", when(col("critical_count") > 0, col("time"))
    )
    totals = trailing_totals(
        errors,
        facts,
        ["machine_id"],
        "time",
        {"": lookback},
        READING_COUNTS,
        ["last_critical_time"],
    )
    # The latest prior critical reading is inside the window if and only if critical_count > 0.
    last_critical_in_window = when(col("critical_count") > 0, col("last_critical_time"))
    return totals.withColumn(
        "last_critical_time", last_critical_in_window
    ).withColumnRenamed("time", "event_time")


def compute_machine_run_time(events: DataFrame) -> DataFrame:
    """Compute each machine's run count, total run time and unmatched start and stop counts.

    A run is a start event directly followed by a stop event.
    """
    event_time = col("event_time")
    is_start = col("is_start")
    start_stop_events = events.filter(col("event_type").isin("start", "stop")).select(
        "machine_id", "event_time", (col("event_type") == "start").alias("is_start")
    )
    start_stop_times = start_stop_events.withColumns(
        {"start": when(is_start, event_time), "stop": when(~is_start, event_time)}
    )
    history = as_of_join(
        start_stop_events.distinct(),
        start_stop_times,
        ["machine_id"],
        "event_time",
        peaks=["start", "stop"],
    )
    # Stops sort before starts on timestamp ties, so a start tied with the last stop is still open.
    is_run_end = ~is_start & (
        col("prior_start") >= coalesce("prior_stop", "prior_start")
    )
    run_micros = when(is_run_end, microseconds_between(col("prior_start"), event_time))
    run_count = count(run_micros)
    return history.groupBy("machine_id").agg(
        run_count.alias("run_count"),
        (zeroifnull(F.sum(run_micros)) / MICROSECONDS_PER_MINUTE).alias("run_minutes"),
        (count_if(is_start) - run_count).alias("unmatched_starts"),
        (count_if(~is_start) - run_count).alias("unmatched_stops"),
    )
