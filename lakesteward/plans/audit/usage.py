"""Table usage metrics: top users, statements and join columns, and distinct reader estimates."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    split,
    trim,
    when,
    xxhash64,
)

from lakesteward.functions.text import normalize_statement
from lakesteward.operators.ranking import top_per_group
from lakesteward.plans.audit.events import (
    TABLE_PARAM,
    param,
    get_table_reads,
    get_user_email,
    get_user_reads,
)

QUERY_ACTION = "submitQuery"

# HyperLogLog sketches with 2^13 registers use at most 8 kB and have a standard error of about 1.1%.
AUDIENCE_SKETCH_BITS = 13


def rank_frequent_users(audit: DataFrame, limit: int) -> DataFrame:
    """Return each table's top users by number of distinct read events."""
    counts = (
        get_user_reads(audit)
        .groupBy("table_full_name", "email")
        .agg(
            count_distinct("event_id").alias("read_count"),
            F.max("event_time").alias("last_read"),
        )
    )
    return top_per_group(
        counts, ["table_full_name"], [desc("read_count"), "email"], limit
    )


def rank_frequent_queries(audit: DataFrame, limit: int) -> DataFrame:
    """Return each table's most frequently run statements, normalized for case and whitespace."""
    statement = normalize_statement(param("statement_text"))
    # Each event has one user, so aggregating by user first gives both distinct counts in one pass.
    counts = (
        _get_query_events(audit, statement.alias("statement"))
        .filter(col("statement") != "")
        .groupBy("table_full_name", "statement", "email")
        .agg(count_distinct("event_id").alias("runs"))
        .groupBy("table_full_name", "statement")
        .agg(F.sum("runs").alias("run_count"), count("email").alias("user_count"))
    )
    return top_per_group(
        counts, ["table_full_name"], [desc("run_count"), "statement"], limit
    )


def rank_frequent_join_columns(audit: DataFrame, limit: int) -> DataFrame:
    """Return each table's top join columns by number of distinct query events."""
    counts = (
        _get_query_events(
            audit, explode(split(param("join_columns"), ",")).alias("piece")
        )
        .withColumn("column_name", trim("piece"))
        .filter(col("column_name") != "")
        .groupBy("table_full_name", "column_name")
        .agg(count_distinct("event_id").alias("join_count"))
    )
    return top_per_group(
        counts, ["table_full_name"], [desc("join_count"), "column_name"], limit
    )


def build_daily_reader_sketches(audit: DataFrame) -> DataFrame:
    """Compute the read count and a fixed-size HyperLogLog sketch of readers per table and day."""
    # Sketches ignore empty strings, so hash the email first to count empty emails too.
    email_hash = when(col("email").isNotNull(), xxhash64("email"))
    return (
        get_table_reads(audit)
        .groupBy("table_full_name", "event_date")
        .agg(
            count("*").alias("read_count"),
            hll_sketch_agg(email_hash, AUDIENCE_SKETCH_BITS).alias("readers"),
        )
    )


def estimate_distinct_readers(
    daily_sketches: DataFrame, date_ranges: Mapping[str, tuple[date, date]]
) -> DataFrame:
    """Return each table's total reads and estimated distinct readers per inclusive date range."""

    def estimate_readers_between(start_date: date, end_date: date) -> Column:
        in_range = col("event_date").between(
            start_date.isoformat(), end_date.isoformat()
        )
        return hll_sketch_estimate(hll_union_agg(when(in_range, col("readers"))))

    return daily_sketches.groupBy("table_full_name").agg(
        F.sum("read_count").alias("read_count"),
        *(
            estimate_readers_between(*bounds).alias(name)
            for name, bounds in date_ranges.items()
        ),
    )


def _get_query_events(audit: DataFrame, extra_column: Column) -> DataFrame:
    table = param(TABLE_PARAM)
    return audit.filter(
        (col("action_name") == QUERY_ACTION) & table.isNotNull()
    ).select(
        "event_id",
        table.alias("table_full_name"),
        get_user_email().alias("email"),
        extra_column,
    )
