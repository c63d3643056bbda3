"""Audit jobs over a directory of tables. Jobs that write output default to a scratch workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.plans.audit import activity, signals, usage
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.workspace import Workspace


def recent_user_actions(
    spark: SparkSession,
    data_dir: str,
    user: str = defaults.SERVICE_USER,
    as_of: date = defaults.REPORT_DATE,
    days: int = 1,
    limit: int = 50,
) -> DataFrame:
    """Return a user's latest events with their request parameters.

    The lookback window starts ``days`` days before ``as_of``, so ``days=1`` covers two dates.
    Parameters are formatted as sorted ``key=value`` pairs.
    """
    recent_events = activity.filter_recent_events(
        _read_audit_log(spark, data_dir), as_of, days
    )
    return activity.get_user_actions(recent_events, user, limit)


def recent_catalog_actions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.REPORT_DATE,
    days: int = 1,
    limit: int = 50,
) -> DataFrame:
    """Return the latest catalog events involving tables, permissions or sharing.

    The lookback window starts ``days`` days before ``as_of``. Credential requests store the table
    name in a different parameter, so their ``object`` is null.
    """
    recent_events = activity.filter_recent_events(
        _read_audit_log(spark, data_dir), as_of, days
    )
    return activity.get_catalog_actions(recent_events, limit)


def table_access_counts(
    spark: SparkSession,
    data_dir: str,
    prefix: str = defaults.SALES_SCHEMA,
    exact_schema: bool = False,
    as_of: date = defaults.REPORT_DATE,
    days: int = 7,
    limit: int = 50,
) -> DataFrame:
    """Count recent reads per table and user in a schema, most frequent first.

    The prefix is a LIKE pattern, so it also matches similarly named schemas unless ``exact_schema``
    is set. Reads with a null user are grouped together.
    """
    recent_events = activity.filter_recent_events(
        _read_audit_log(spark, data_dir), as_of, days
    )
    return activity.table_access_counts(recent_events, prefix, limit, exact_schema)


def audit_signals(
    spark: SparkSession,
    data_dir: str,
    threshold: int = defaults.SIGNAL_THRESHOLD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Refresh the dashboard's daily counts of sensitive reads, permission changes and shares.

    Returns one row per day and signal, with event and user counts and an alert flag for event
    counts above the threshold. A table is sensitive if it or any column is tagged confidential.
    """
    workspace = workspace or Workspace.scratch(spark)
    audit, tags = Dataset(spark, data_dir).tables("audit_log", "asset_tags")
    daily_counts = signals.daily_signals(audit, tags, threshold)
    return workspace.save(
        "audit_signals", daily_counts, "Daily signal counts for the audit dashboard"
    )


def unusual_access_days(
    spark: SparkSession, data_dir: str, min_tables: int = 10, factor: float = 3.0
) -> DataFrame:
    """Flag the days on which a user read far more tables than they normally do.

    A day is flagged if its distinct table count is at least ``min_tables`` and exceeds ``factor``
    times the median across the user's active days.
    """
    return signals.detect_unusual_access_days(
        _read_audit_log(spark, data_dir), min_tables, factor
    )


def frequent_table_users(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Find each table's most frequent readers.

    Duplicate log rows are counted once. Ties are broken by email in ascending order.
    """
    return usage.rank_frequent_users(_read_audit_log(spark, data_dir), limit)


def frequent_table_queries(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Find the statements most often run against each table.

    Statements are normalized for whitespace and ASCII case before counting.
    """
    return usage.rank_frequent_queries(_read_audit_log(spark, data_dir), limit)


def frequent_join_columns(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Find each table's most frequently used join columns.

    A column is counted once per query that joins on it.
    """
    return usage.rank_frequent_join_columns(_read_audit_log(spark, data_dir), limit)


def approx_table_audience(
    spark: SparkSession,
    data_dir: str,
    recent_since: date = defaults.RECENT_SINCE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Save daily HyperLogLog sketches and use them to estimate each table's distinct readers.

    Returns one row per table, with its exact read count and approximate distinct readers, overall
    and since ``recent_since``. Sketches can be merged across days, so the log is scanned only once.
    """
    workspace = workspace or Workspace.scratch(spark)
    daily_sketches = workspace.save(
        "daily_table_audience",
        usage.build_daily_reader_sketches(_read_audit_log(spark, data_dir)),
        "Per table and day: the number of reads and a sketch of the readers",
        partition_by=["event_date"],
    )
    date_ranges = {
        "approx_users": (date.min, date.max),
        "approx_recent_users": (recent_since, date.max),
    }
    return usage.estimate_distinct_readers(daily_sketches, date_ranges)


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("audit_log")
