"""Resolve users to their principals (user and groups). Nested groups are not supported."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
    when,
)

from lakesteward.operators.skew import (
    MANY_PARTNERS,
    find_skewed_keys,
    estimate_key_loads,
)
from lakesteward.plans.access.protections import POLICY_GROUPS

# Maps each flag column in the membership report to the group it checks.
MEMBERSHIP_FLAGS = {
    "in_admins": "admins",
    "in_dga": "data_governance_admins",
    "in_sales_automobile": "sales_automobile",
}


def user_principals(members: DataFrame) -> DataFrame:
    """Return one row per ``email`` and ``principal``, covering the user and their groups."""
    principal = explode(array("email", "group_name")).alias("principal")
    return members.select("email", principal).distinct()


def with_principals(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each row to one per user principal, using ``email`` for users not in ``members``."""
    joined = rows.join(user_principals(members), "email", "left")
    return joined.withColumn("principal", coalesce("principal", "email"))


def join_held(
    rows: DataFrame,
    members: DataFrame,
    holdings: DataFrame,
    on: Sequence[str],
    any_principal: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``holdings`` on each user's principals and the ``on`` join keys.

    Rows are normally expanded by group, as most users have only a few. For skewed users with many
    groups, such as service accounts, this would cause a large fan-out, so ``holdings`` is resolved
    to the user first. With ``any_principal``, a skewed user's matches that differ only in
    ``principal`` are deduplicated.
    """
    skewed_users = find_skewed_keys(
        estimate_key_loads(members, ["email"], MANY_PARTNERS)
    )
    unskewed_rows = (
        rows if skewed_users is None else rows.join(skewed_users, "email", "left_anti")
    )
    unskewed_matches = with_principals(unskewed_rows, members).join(
        holdings, ["principal", *on]
    )
    if skewed_users is None:
        return unskewed_matches
    user_grants = holdings.join(
        user_principals(members.join(skewed_users, "email")), "principal"
    )
    if any_principal:
        dedup_keys = [name for name in user_grants.columns if name != "principal"]
        user_grants = user_grants.groupBy(*dedup_keys).agg(
            F.min("principal").alias("principal")
        )
    return unskewed_matches.unionByName(rows.join(user_grants, ["email", *on]))


def policy_groups(members: DataFrame) -> DataFrame:
    """Return each user with a sorted ``groups`` array, limited to ``POLICY_GROUPS``."""
    group = col("group_name")
    relevant_groups = collect_set(when(group.isin(*POLICY_GROUPS), group))
    return members.groupBy("email").agg(sort_array(relevant_groups).alias("groups"))


def membership_flags(
    members: DataFrame, flags: Mapping[str, str] = MEMBERSHIP_FLAGS
) -> DataFrame:
    """Return one row per user with a boolean membership column for each group in ``flags``."""
    return members.groupBy("email").agg(
        *(
            bool_or(col("group_name") == group).alias(flag)
            for flag, group in flags.items()
        )
    )
