"""Dry-run teardown plan for the schemas that match a name prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    format_string,
    lit,
    when,
)

from lakesteward.functions.names import build_full_name, extract_schema
from lakesteward.operators.combine import attach_rollups, union_all
from lakesteward.plans.access.governance import Governance
from lakesteward.plans.access.grants import get_active_grants
from lakesteward.plans.catalog.assets import add_table_full_name
from lakesteward.plans.lineage.flows import get_table_flows
from lakesteward.plans.sharing.entitlements import get_shared_tables


def build_teardown_steps(
    governance: Governance, lineage: DataFrame, name_prefix: str
) -> DataFrame:
    """Return one row per teardown action for schemas whose full name has the literal prefix.

    Within a schema, references to an object have a lower ``step`` than the object itself. Each
    table's row includes its number of direct dependents outside the matching schemas.
    """

    def matches_prefix(column_name: str) -> Column:
        return col(column_name).startswith(name_prefix)

    tables = add_table_full_name(governance.catalog_tables).filter(
        matches_prefix("table_full_name")
    )
    is_on_schema_or_table = col("securable_type").isin("SCHEMA", "TABLE")
    grants = get_active_grants(
        governance.grant_log.filter(is_on_schema_or_table & matches_prefix("securable"))
    )
    dependent_counts = (
        get_table_flows(lineage)
        .filter(matches_prefix("source") & ~matches_prefix("target"))
        .groupBy(col("source").alias("table_full_name"))
        .agg(count_distinct("target").alias("outside_dependents"))
    )
    drop_effect = when(col("table_type") == "MANAGED", "deletes data").otherwise(
        "keeps data"
    )
    steps = {
        "drop policy": _select_step_columns(
            governance.access_policies.filter(matches_prefix("scope_name")),
            col("scope_name"),
            format_string("%s (%d)", "policy_name", "policy_id"),
        ),
        "revoke": _select_step_columns(
            grants, col("securable"), concat_ws(" from ", "privilege", "principal")
        ),
        "unshare": _select_step_columns(
            get_shared_tables(tables), col("table_full_name"), col("share_name")
        ),
        "drop table": _select_step_columns(
            attach_rollups(tables, [dependent_counts], "table_full_name"),
            col("table_full_name"),
            drop_effect,
            "outside_dependents",
        ),
        "drop schema": _select_step_columns(
            tables, build_full_name("table_catalog", "table_schema"), lit(None)
        ).distinct(),
    }
    schema_name = extract_schema("object_name").alias("schema_full_name")
    return union_all(
        df.select(
            schema_name, lit(step).alias("step"), lit(action).alias("action"), "*"
        )
        for step, (action, df) in enumerate(steps.items(), start=1)
    )


def _select_step_columns(
    df: DataFrame, object_name: Column, detail: Column, *extra_cols: str
) -> DataFrame:
    return df.select(
        object_name.alias("object_name"), detail.alias("detail"), *extra_cols
    )
