"""Simulate an access control rollout on the customer table and report its effect on all users."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from lakesteward.plans.access.clearances import build_clearances
from lakesteward.plans.access.governance import Governance, Policy
from lakesteward.plans.access.policies import FILTER, MASK
from lakesteward.plans.access.protections import SEGMENT_GROUPS, is_admin, sees_segment

SEGMENT, BALANCE = "c_mktsegment", "c_acctbal"


def build_standard_stages(
    initial_state: Governance, table: str, group: str, event_time: datetime
) -> dict[str, Governance]:
    """Build the six cumulative rollout stages, from granting a group access to revoking it."""
    schema = table.rpartition(".")[0]
    mask = Policy(
        "hide_confidential", schema, MASK, "sensitivity", "confidential", [group]
    )
    row_filter = Policy("own_segments", schema, FILTER, "domain", "sales", [group])

    granted = initial_state.grant_read(group, table, event_time)
    tagged = granted.set_tag(table, BALANCE, mask.tag_name, mask.tag_value).set_tag(
        table, SEGMENT, row_filter.tag_name, row_filter.tag_value
    )
    masked = tagged.create_policy(mask)
    filtered = masked.create_policy(row_filter)
    dropped = filtered.drop_policy(mask.name, schema).drop_policy(
        row_filter.name, schema
    )
    return {
        "granted": granted,
        "tagged": tagged,
        "masked": masked,
        "filtered": filtered,
        "dropped": dropped,
        "revoked": dropped.revoke(group, "SELECT", "TABLE", table, event_time),
    }


def compute_rollout_effects(
    customer: DataFrame,
    members: DataFrame,
    table: str,
    stages: Mapping[str, Governance],
) -> DataFrame:
    """Compute read access, visible customer count and maximum visible balance per user and stage.

    Stages may filter by segment and mask the balance. The filter treats all segments outside
    ``SEGMENT_GROUPS`` alike, so a single scan pre-aggregates customers into a few segment totals.
    """
    segment = col(SEGMENT)
    totals = (
        customer.groupBy(when(segment.isin(*SEGMENT_GROUPS), segment).alias("segment"))
        .agg(count("*").alias("customers"), F.max(BALANCE).alias("balance"))
        .collect()
    )
    users = (
        members.select("email")
        .distinct()
        .withColumn("stage", explode(lit(list(stages))))
    )
    rules = [
        rule.withColumn("stage", lit(stage))
        for stage, state in stages.items()
        for rule in state.rules(table, [SEGMENT, BALANCE])
    ]
    groups = col("groups")
    allowed = col("allowed")

    def get_visible_value(segment: str | None, value: float | None) -> Column:
        is_visible = sees_segment(lit(segment).cast("string"), groups)
        return when(
            is_visible | ~array_contains("filtered_columns", SEGMENT), lit(value)
        )

    counts = (
        zeroifnull(get_visible_value(row.segment, row.customers)) for row in totals
    )
    balances = array(*(get_visible_value(row.segment, row.balance) for row in totals))
    is_unmasked = is_admin(groups) | ~array_contains("masked_columns", BALANCE)
    return build_clearances(users, members, rules, by=["stage"]).select(
        "email",
        "stage",
        allowed,
        when(allowed, sum(counts, lit(0).cast("bigint"))).alias("visible_rows"),
        when(allowed & is_unmasked, array_max(balances))
        .cast("double")
        .alias("max_bal"),
    )
