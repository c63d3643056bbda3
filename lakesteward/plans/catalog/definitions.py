"""Apply changes to governed tag definitions and report the impact of each change."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, col, lit, when, zeroifnull

from lakesteward.operators.combine import union_all
from lakesteward.plans.access.governance import Governance
from lakesteward.plans.access.grants import get_active_grants
from lakesteward.plans.catalog.tagging import (
    GOVERNED_TAGS,
    TAG_DESCRIPTIONS,
    validate_requests,
)
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

# Stages run in order. Each may "define" (with a description and allowed values), "alter" and "drop"
# tag keys.
STANDARD_CHANGES = {
    "defined": {
        "define": {
            key: {"description": TAG_DESCRIPTIONS[key], "values": values}
            for key, values in GOVERNED_TAGS.items()
        }
    },
    "altered": {"alter": {"sensitivity": ("confidential", "public", "secret")}},
    "dropped": {"drop": ("domain",)},
}


def run_tag_lifecycle(
    state: Governance,
    audit: DataFrame,
    changes: Mapping[str, Mapping],
    changed_at: datetime,
    workspace: Workspace,
) -> DataFrame:
    """Apply changes and report the impact on tags, requests, policies and grants per stage and key.

    The run starts with no definitions, and each stage saves its own as ``governed_tags_<stage>``.
    Inputs are pre-aggregated by tag key and value, so they are not rescanned for each stage.
    """
    requests = validate_requests(audit).filter(
        "operation = 'SET' AND verdict <> 'malformed'"
    )
    sources = {
        "tag": state.asset_tags,
        "request": requests,
        "policy": state.access_policies,
    }
    value_counts = materialize(
        union_all(
            df.groupBy(lit(kind).alias("kind"), "tag_name", "tag_value").count()
            for kind, df in sources.items()
        )
    )
    key_rows = [
        ("key", key) for change in changes.values() for key in change.get("define", ())
    ]
    defined_keys = create_literal_df(
        workspace.spark, key_rows, "kind string, tag_name string"
    )

    state = state.with_tag_definitions({})
    reports = []
    for stage, change in changes.items():
        for key, definition in change.get("define", {}).items():
            state = state.define_tag(key, **definition)
        for key, allowed_values in change.get("alter", {}).items():
            state = state.alter_tag(key, allowed_values)
        for key in change.get("drop", ()):
            state = state.drop_tag(key, changed_at)
        stored_definitions = workspace.save(
            f"governed_tags_{stage}", state.definition_rows()
        )
        assign_grants = get_active_grants(
            state.grant_log.filter("securable_type = 'TAG'"), ["ASSIGN"]
        )
        grant_counts = assign_grants.groupBy(col("securable").alias("tag_name")).count()
        usage_counts = union_all(
            [value_counts, defined_keys, grant_counts.withColumn("kind", lit("grant"))]
        )
        effects = _compute_definition_effects(usage_counts, stored_definitions)
        reports.append(effects.select(lit(stage).alias("stage"), "*"))
    return union_all(reports)


def _compute_definition_effects(
    usage_counts: DataFrame, definitions: DataFrame
) -> DataFrame:
    is_governed = col("allowed_values").isNotNull()
    is_allowed = array_contains("allowed_values", col("tag_value")).eqNullSafe(True)

    def sum_counts(kind: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when((col("kind") == kind) & condition, col("count"))))

    return (
        usage_counts.join(definitions, "tag_name", "left")
        .groupBy("tag_name", is_governed.alias("governed"))
        .agg(
            bool_or(col("kind").isin("tag", "key")).alias("is_listed"),
            sum_counts("tag", lit(True)).alias("uses"),
            sum_counts("tag", is_governed & ~is_allowed).alias("invalid_uses"),
            sum_counts("request", is_governed & ~is_allowed).alias("refused_requests"),
            sum_counts("policy", is_allowed).alias("usable_policies"),
            sum_counts("grant", is_governed).alias("assigners"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )
