"""Column masks and row filters based on a reader's group membership.

Both are available as DataFrame transformations and as named SQL functions. Table owners are not
exempt from either. A policy may instead specify a custom SQL function, which receives the value
as a string and the reader's groups.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    call_function,
    col,
    lit,
    when,
)

from lakesteward.functions.names import quote_identifier, quote_string_literal
from lakesteward.sources.workspace import Workspace

# Groups exempt from masks and filters, and the group with access to each market segment.
ADMIN_GROUPS = ("admins", "data_governance_admins")
SEGMENT_GROUPS = {
    "AUTOMOBILE": "sales_automobile",
    "BUILDING": "sales_building",
    "MACHINERY": "sales_machinery",
}
POLICY_GROUPS = (*ADMIN_GROUPS, *SEGMENT_GROUPS.values())

MASK_FUNCTION = "masked_balance"
FILTER_FUNCTION = "sees_segment"


def build_groups_literal(groups: Collection[str]) -> Column:
    """Build an array literal of a reader's groups so Spark can constant-fold the policy rules."""
    return lit(sorted(groups)).cast("array<string>")


def is_admin(groups: Column) -> Column:
    """Return whether a reader with these groups is exempt from masks and filters."""
    return arrays_overlap(groups, build_groups_literal(ADMIN_GROUPS))


def sees_segment(segment: Column, groups: Column) -> Column:
    """Return whether the segment is visible to a reader with these groups; null means hidden."""
    is_visible = is_admin(groups)
    for name, group in SEGMENT_GROUPS.items():
        is_visible |= (segment == name) & array_contains(groups, group)
    return is_visible


def mask_column(
    df: DataFrame, column: str, groups: Collection[str], function: str | None = None
) -> DataFrame:
    """Mask a column for non-admins using ``function``, or with null if none is given.

    The column's data type is preserved; masked values that cannot be cast to it become null.
    """
    value = col(quote_identifier(column))
    masked = _call_policy_function(function, value, groups) if function else lit(None)
    unmasked = when(is_admin(build_groups_literal(groups)), value)
    return df.withColumn(
        column, unmasked.otherwise(masked.try_cast(df.schema[column].dataType))
    )


def filter_rows(
    df: DataFrame, column: str, groups: Collection[str], function: str | None = None
) -> DataFrame:
    """Filter rows for non-admins using ``function``, or by segment access if none is given."""
    value = col(quote_identifier(column))
    if function:
        return df.filter(
            is_admin(build_groups_literal(groups))
            | _call_policy_function(function, value, groups)
        )
    return df.filter(sees_segment(value.cast("string"), build_groups_literal(groups)))


def create_policy_function(
    spark: SparkSession,
    name: str,
    body: str,
    is_filter: bool,
    workspace: Workspace | None = None,
) -> str:
    """Create a SQL mask or row filter over ``value`` and ``reader_groups`` and return its name."""
    return_type, admin_expr = ("BOOLEAN", "true") if is_filter else ("STRING", "value")
    signature = f"(value STRING, reader_groups ARRAY<STRING>) RETURNS {return_type}"
    body_with_admin_bypass = (
        f"if({_build_membership_predicate(ADMIN_GROUPS)}, {admin_expr}, {body})"
    )
    return _create_function(spark, workspace, name, signature, body_with_admin_bypass)


def create_mask_function(
    spark: SparkSession, workspace: Workspace | None = None
) -> str:
    """Create the SQL function ``masked_balance(balance, reader_groups)`` and return its name."""
    return _create_function(
        spark,
        workspace,
        MASK_FUNCTION,
        "(balance DECIMAL(18,2), reader_groups ARRAY<STRING>) RETURNS DECIMAL(18,2)",
        f"if({_build_membership_predicate(ADMIN_GROUPS)}, balance, NULL)",
    )


def create_filter_function(
    spark: SparkSession, workspace: Workspace | None = None
) -> str:
    """Create the SQL function ``sees_segment(segment, reader_groups)`` and return its name."""
    segment_predicates = (
        f"segment <=> {quote_string_literal(name)} AND {_build_membership_predicate([group])}"
        for name, group in SEGMENT_GROUPS.items()
    )
    return _create_function(
        spark,
        workspace,
        FILTER_FUNCTION,
        "(segment STRING, reader_groups ARRAY<STRING>) RETURNS BOOLEAN",
        " OR ".join([_build_membership_predicate(ADMIN_GROUPS), *segment_predicates]),
    )


def _call_policy_function(
    function: str, value: Column, groups: Collection[str]
) -> Column:
    return call_function(function, value.cast("string"), build_groups_literal(groups))


def _build_membership_predicate(groups: Collection[str]) -> str:
    return f"arrays_overlap(reader_groups, array({', '.join(map(quote_string_literal, groups))}))"


def _create_function(
    spark: SparkSession,
    workspace: Workspace | None,
    name: str,
    signature: str,
    body: str,
) -> str:
    """Create a persistent SQL function in the workspace, or a temporary one if none is given."""
    name, modifier = (
        (workspace.qualified(name), "") if workspace else (name, "TEMPORARY")
    )
    spark.sql(f"CREATE OR REPLACE {modifier} FUNCTION {name}{signature} RETURN {body}")
    return name
