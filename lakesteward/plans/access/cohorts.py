"""Group users into cohorts so that access reviews avoid a cross join of users and tables.

Most user-table pairs come from a few broad groups, such as the all-users group. Users in the same
broad groups form a *cohort*, which is evaluated once, as if it were a user. A user is evaluated
individually only on tables where a small group or their own principal affects their access.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    col,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    sort_array,
    when,
)

from lakesteward.operators.combine import union_all
from lakesteward.operators.skew import join_many_to_many
from lakesteward.plans.access import privileges
from lakesteward.plans.access.grants import OBJECT_KEY
from lakesteward.plans.access.principals import user_principals
from lakesteward.plans.access.privileges import (
    PAIR,
    READ_RIGHTS,
    get_sole_granting_principal,
)
from lakesteward.plans.access.protections import ADMIN_GROUPS
from lakesteward.plans.catalog import assets
from lakesteward.sources.scratch import materialize

# This many of the largest groups are treated as broad, in addition to the admin groups.
LARGEST_GROUPS = 8

_MENTION = "MENTION"


class Cohorts(NamedTuple):
    """Cohort assignments, and the cohort-table and user-table pairs to review."""

    # Maps each ``email`` to its ``cohort``.
    users: DataFrame
    # Group memberships of users and cohorts. Cohort names are stored in the ``email`` column.
    members: DataFrame
    # Each cohort (in ``email``) paired with the tables it owns or has SELECT on.
    shared: DataFrame
    # Each user and their ``cohort``, paired with the tables where their access may differ.
    personal: DataFrame


def find_cohorts(
    members: DataFrame,
    grants: DataFrame,
    tables: DataFrame,
    principal_refs: DataFrame | None = None,
    groups_may_go: bool = False,
) -> Cohorts:
    """Build cohorts from group memberships and the active read grants.

    ``principal_refs`` holds extra ``principal`` and ``securable`` pairs that require per-user review.
    If ``groups_may_go``, so does a redundant source of a privilege that the cohort already holds.
    """
    group_sizes = (
        members.groupBy("group_name").count().orderBy(desc("count"), "group_name")
    )
    broad_groups = [
        *ADMIN_GROUPS,
        *(row.group_name for row in group_sizes.take(LARGEST_GROUPS)),
    ]
    is_broad = col("principal").isin(broad_groups)
    group_positions = collect_set(
        when(is_broad, array_position(lit(broad_groups), col("principal")))
    )
    cohort_name = concat(
        lit("cohort "), sort_array(group_positions).cast("string")
    ).alias("cohort")
    users = materialize(user_principals(members).groupBy("email").agg(cohort_name))
    principals = materialize(user_principals(members).join(users, "email"))
    narrow_principals = principals.filter(~is_broad)
    cohort_principals = (
        principals.filter(is_broad)
        .select(col("cohort").alias("email"), "principal")
        .distinct()
    )
    cohort_members = materialize(cohort_principals.toDF("email", "group_name"))

    scopes = assets.explode_scopes(assets.add_table_full_name(tables)).select(
        "table_full_name", *OBJECT_KEY
    )
    # Spark's size estimate ignores the explode, so it would otherwise broadcast all the scopes.
    scopes = scopes.hint("merge")
    is_select = col("privilege") == "SELECT"
    owners = assets.add_table_full_name(privileges.get_owner_privileges(tables))
    table_principals = union_all(
        [join_many_to_many(scopes, grants.filter(is_select), OBJECT_KEY), owners]
    )
    table_principals = materialize(
        table_principals.select("principal", "table_full_name").distinct()
    )
    access_pairs = materialize(
        join_many_to_many(
            union_all([narrow_principals, cohort_principals]),
            table_principals,
            ["principal"],
        )
        .drop("principal")
        .distinct()
    )
    cohort_pairs = access_pairs.filter(col("cohort").isNull()).drop("cohort")

    privilege_sources = privileges.get_privilege_sources(
        cohort_pairs, cohort_members, grants, tables
    )
    privileges_to_review = materialize(
        _find_privileges_to_review(privilege_sources, groups_may_go).join(
            scopes, "table_full_name"
        )
    )
    candidate_grants = [grants.filter(~is_select)]
    if principal_refs is not None:
        candidate_grants.append(principal_refs.withColumn("privilege", lit(_MENTION)))
    grant_key = ["privilege", "securable"]
    relevant_grants = union_all(candidate_grants).join(
        privileges_to_review.select(grant_key).distinct(), grant_key, "left_semi"
    )
    user_grants = join_many_to_many(
        narrow_principals,
        materialize(relevant_grants.select("principal", *grant_key)),
        ["principal"],
    )
    affected_pairs = join_many_to_many(
        user_grants.drop("principal").distinct(),
        privileges_to_review,
        ["cohort", *grant_key],
    )
    user_pairs = union_all(
        [access_pairs.filter(col("cohort").isNotNull()), affected_pairs]
    ).select(*PAIR, "cohort")
    all_members = members.unionByName(cohort_members)
    return Cohorts(users, all_members, cohort_pairs, materialize(user_pairs.distinct()))


def _find_privileges_to_review(
    privilege_sources: DataFrame, groups_may_go: bool
) -> DataFrame:
    """Return, per cohort and table, each ``privilege`` that could change a member's access."""
    privilege_exprs = [lit(_MENTION)]
    for right in ("uses_catalog", "uses_schema"):
        sole_principal = get_sole_granting_principal(right)
        has_separate_sole_source = (
            sole_principal.isNotNull()
            & ~sole_principal.eqNullSafe(get_sole_granting_principal("selects"))
        )
        needs_review = ~bool_or(right) | (has_separate_sole_source & groups_may_go)
        privilege_exprs.append(when(needs_review, READ_RIGHTS[right][0]))
    return (
        privilege_sources.groupBy(col("email").alias("cohort"), "table_full_name")
        .agg(array_compact(array(*privilege_exprs)).alias("needs"))
        .select("cohort", "table_full_name", explode("needs").alias("privilege"))
    )
