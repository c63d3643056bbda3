"""Flattened views of the nested audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_element_at

READ_ACTION = "getTable"

# Depending on the action, the table name is stored in one of these two request parameters.
OBJECT_PARAM = "full_name_arg"
TABLE_PARAM = "table_full_name"


def get_user_email() -> Column:
    """Return the requesting user's email, or null if the identity or email is missing."""
    return col("user_identity.email")


def param(key: str) -> Column:
    """Return a request parameter, or null if the map, key or value is missing."""
    return try_element_at("request_params", lit(key))


def is_read() -> Column:
    """Check whether the event is an attempt to read a table."""
    return col("action_name") == READ_ACTION


def get_table_reads(audit: DataFrame) -> DataFrame:
    """Return read events that have a table name, keeping duplicates and rows with a null user."""
    return audit.filter(is_read() & param(OBJECT_PARAM).isNotNull()).select(
        "event_id",
        "event_time",
        "event_date",
        get_user_email().alias("email"),
        param(OBJECT_PARAM).alias("table_full_name"),
    )


def get_user_reads(audit: DataFrame) -> DataFrame:
    """Return read events that have both a table name and a user email."""
    return get_table_reads(audit).filter(col("email").isNotNull())


def flatten_events(audit: DataFrame) -> DataFrame:
    """Return all events with the user email and object name as top-level columns."""
    return audit.select(
        "event_id",
        "event_time",
        "event_date",
        get_user_email().alias("email"),
        "service_name",
        "action_name",
        coalesce(param(OBJECT_PARAM), param(TABLE_PARAM)).alias("object_name"),
    )
