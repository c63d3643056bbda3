"""Recent activity queries. Date filters enable partition pruning on ``event_date``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from lakesteward.functions.text import format_map
from lakesteward.functions.times import within_days
from lakesteward.operators.ranking import top_ranked
from lakesteward.plans.audit.events import (
    OBJECT_PARAM,
    param,
    get_table_reads,
    get_user_email,
)

CATALOG_SERVICE = "catalog"

# The catalog actions that read or create tables, change permissions or set up sharing.
GOVERNANCE_ACTIONS = (
    "createTable",
    "generateTemporaryTableCredential",
    "updatePermissions",
    "createShare",
    "updateShare",
    "createRecipient",
    "getTable",
)


def filter_recent_events(audit: DataFrame, as_of: date, days: int) -> DataFrame:
    """Keep events from ``days`` days before ``as_of`` onwards, so ``days=1`` covers two dates."""
    return audit.filter(within_days(col("event_date"), as_of, days))


def get_user_actions(audit: DataFrame, user: str, limit: int) -> DataFrame:
    """Return a user's latest events, with the request parameters formatted as a string."""
    events = audit.filter(get_user_email() == user).select(
        "event_id",
        "event_time",
        get_user_email().alias("user"),
        "service_name",
        "action_name",
        "request_params",
    )
    formatted_params = format_map(col("request_params"))
    return _get_latest_events(events, limit).withColumn(
        "request_params", formatted_params
    )


def get_catalog_actions(
    audit: DataFrame,
    limit: int,
    service: str = CATALOG_SERVICE,
    actions: Sequence[str] = GOVERNANCE_ACTIONS,
) -> DataFrame:
    """Return the latest events for the given service and actions, with their target object."""
    event_filter = (col("service_name") == service) & col("action_name").isin(*actions)
    events = audit.filter(event_filter).select(
        "event_id",
        "event_time",
        get_user_email().alias("user"),
        "action_name",
        param(OBJECT_PARAM).alias("object"),
    )
    return _get_latest_events(events, limit)


def table_access_counts(
    audit: DataFrame, prefix: str, limit: int, exact_schema: bool = False
) -> DataFrame:
    """Return the top (table, user) pairs by read count for tables matching a prefix.

    The prefix is a LIKE pattern, so it also matches similarly named schemas. With ``exact_schema``
    it is matched literally and must be followed by a dot.
    """
    table = col("table_full_name")
    matches_prefix = (
        table.startswith(f"{prefix}.") if exact_schema else table.like(f"{prefix}%")
    )
    counts = (
        get_table_reads(audit)
        .filter(matches_prefix)
        .groupBy(table.alias("object"), col("email").alias("accessed_by"))
        .agg(count("*").alias("access_count"))
    )
    order_by = [desc("access_count"), "object", asc_nulls_last("accessed_by")]
    return top_ranked(counts, order_by, limit)


def _get_latest_events(events: DataFrame, limit: int) -> DataFrame:
    return top_ranked(events, [desc("event_time"), desc("event_id")], limit)
