"""Resolve tag-based policies to the columns and principals they apply to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_distinct,
    posexplode,
    when,
)

from lakesteward.operators.combine import union_all
from lakesteward.operators.skew import join_many_to_many
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import COLUMN_KEY
from lakesteward.sources.scratch import materialize

MASK, FILTER = "MASK", "FILTER"

POLICY_CONDITION = ["scope_name", "tag_name", "tag_value"]
BINDING_KEY = ["policy_id", "policy_type", "column_name", "function_name"]


def policy_targets(tags: DataFrame) -> DataFrame:
    """Return one row per tagged column and ``POLICY_CONDITION`` that would match it."""
    tag_scopes = assets.explode_scopes(assets.column_tags(tags))
    return tag_scopes.withColumnRenamed("securable", "scope_name").select(
        *COLUMN_KEY, *POLICY_CONDITION
    )


def bind_policies_to_columns(policies: DataFrame, tags: DataFrame) -> DataFrame:
    """Join policies to matching tagged columns, including columns missing from the catalog."""
    return join_many_to_many(policy_targets(tags), policies, POLICY_CONDITION)


def policy_coverage(
    policies: DataFrame, tags: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return each policy's matching catalog columns, or one row with nulls if there are none."""
    catalog_columns = assets.explode_columns(tables).select(COLUMN_KEY)
    targets = materialize(
        policy_targets(tags).join(catalog_columns, COLUMN_KEY, "left_semi")
    )
    policy_details = policies.select(
        "policy_id", "policy_name", "policy_type", *POLICY_CONDITION
    )
    # Repeated tags and scopes compress so well that even a small file is too large to broadcast.
    targets = targets.hint("merge")
    target_conditions = targets.select(POLICY_CONDITION).distinct()
    unbound_policies = policy_details.join(
        target_conditions, POLICY_CONDITION, "left_anti"
    )
    return union_all(
        [join_many_to_many(targets, policy_details, POLICY_CONDITION), unbound_policies]
    ).select("policy_id", "policy_name", "policy_type", "scope_name", *COLUMN_KEY)


def policy_overlaps(policies: DataFrame, tags: DataFrame) -> DataFrame:
    """Find columns with multiple masks and tables with multiple row filters."""
    masked_column = when(col("policy_type") == MASK, col("column_name"))
    return (
        bind_policies_to_columns(
            policies.select("policy_id", "policy_type", *POLICY_CONDITION), tags
        )
        .groupBy("table_full_name", masked_column.alias("column_name"), "policy_type")
        .agg(
            count_distinct("policy_id").alias("policy_count"),
            F.min("policy_id").alias("first_policy_id"),
            F.max("policy_id").alias("last_policy_id"),
        )
        .filter(col("policy_count") > 1)
    )


def get_table_rules(
    policies: DataFrame, tags: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return policy bindings for the given table columns, one row per binding and principal."""
    targets = policy_targets(tags).filter(
        (col("table_full_name") == table) & col("column_name").isin(*columns)
    )
    bindings = targets.join(policies, POLICY_CONDITION)
    return _explode_policy_principals(bindings).select(
        "principal", *BINDING_KEY, "spared"
    )


def _explode_policy_principals(bindings: DataFrame) -> DataFrame:
    """Explode each binding to one row per ``principal``, flagging exemptions in ``spared``.

    A policy applies to a user if at least one of their principals is targeted and none is exempt.
    """
    principals = concat("to_principals", coalesce("except_principals", array()))
    return (
        bindings.withColumn("_targeted", array_size("to_principals"))
        .select("*", posexplode(principals).alias("_position", "principal"))
        .withColumn("spared", col("_position") >= col("_targeted"))
        .drop("_position", "_targeted", "to_principals", "except_principals")
    )
