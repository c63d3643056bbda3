"""Compute the table access each user would lose if removed from each of their groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    lit,
    nullif,
)

from lakesteward.operators.combine import attach_rollups, union_all
from lakesteward.operators.skew import join_many_to_many, estimate_partition_count
from lakesteward.plans.access.cohorts import find_cohorts
from lakesteward.plans.access.grants import get_active_grants
from lakesteward.plans.access.privileges import (
    PAIR,
    READ_PRIVILEGES,
    READ_RIGHTS,
    has_read_access,
    build_privilege_aggregates,
    get_sole_granting_principal,
    get_privilege_sources,
)
from lakesteward.plans.audit.events import get_user_reads
from lakesteward.sources.scratch import materialize

_FLAG_COLUMNS = ("is_shared", "is_personal", "is_used")


def group_removal_impact(
    members: DataFrame, log: DataFrame, tables: DataFrame, audit: DataFrame
) -> DataFrame:
    """Count readable tables, tables lost on removal, and lost tables in use for each membership.

    Counts are computed per cohort, then adjusted for tables where a user's access may differ.
    """
    grants = materialize(get_active_grants(log, READ_PRIVILEGES))
    cohorts = find_cohorts(members, grants, tables, groups_may_go=True)
    used_pairs = materialize(get_user_reads(audit).select(PAIR).distinct())
    flagged_pairs = _flag_pairs(cohorts.shared, cohorts.personal, used_pairs)
    sources = get_privilege_sources(
        flagged_pairs.select(PAIR), cohorts.members, grants, tables
    )
    required_groups = materialize(_find_required_groups(flagged_pairs, sources))

    cohort_access = required_groups.filter("is_shared").select(
        col("email").alias("cohort"), "table_full_name", "group_name"
    )
    overridden_access = cohorts.personal.join(
        cohort_access.hint("merge"), ["cohort", "table_full_name"]
    )
    cohort_counts = materialize(
        cohort_access.groupBy("cohort", "group_name").agg(count("*").alias("n"))
    )
    partial_counts = [
        join_many_to_many(cohorts.users, cohort_counts, ["cohort"]),
        overridden_access.withColumn("n", lit(-1)),
        required_groups.filter("is_personal").withColumn("n", lit(1)),
        required_groups.filter("is_used").withColumn("used", lit(1)),
    ]
    totals = materialize(
        union_all(partial_counts)
        .groupBy("email", "group_name")
        .agg(F.sum("n").alias("lost_tables"), F.sum("used").alias("lost_used_tables"))
    )
    readable_counts = totals.filter(col("group_name").isNull()).select(
        "email", col("lost_tables").alias("readable_tables")
    )
    memberships = attach_rollups(members.distinct(), [readable_counts], "email")
    return memberships.join(totals, ["email", "group_name"], "left").fillna(0)


def _flag_pairs(shared: DataFrame, personal: DataFrame, used: DataFrame) -> DataFrame:
    """Deduplicate user-table pairs, with ``_FLAG_COLUMNS`` indicating which inputs contain each."""
    flagged_pairs = union_all(
        pairs.select(*PAIR, lit(True).alias(flag))
        for flag, pairs in zip(_FLAG_COLUMNS, (shared, personal, used))
    )
    pairs = flagged_pairs.repartition(
        estimate_partition_count(flagged_pairs), *PAIR
    ).groupBy(PAIR)
    return materialize(pairs.agg(*_build_flag_aggregates()))


def _build_flag_aggregates() -> list[Column]:
    return [bool_or(flag).alias(flag) for flag in _FLAG_COLUMNS]


def _find_required_groups(flagged_pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a row per readable pair and group that is the sole source of a required privilege.

    Every readable pair also gets a row with a null ``group_name``.
    """
    required_groups = (
        nullif(get_sole_granting_principal(flag), col("email")) for flag in READ_RIGHTS
    )
    groups = array_distinct(array(lit(None), *required_groups))
    combined = union_all([flagged_pairs, sources]).repartition(
        estimate_partition_count(flagged_pairs), *PAIR
    )
    pairs = combined.groupBy(PAIR).agg(
        groups.alias("groups"), *build_privilege_aggregates(), *_build_flag_aggregates()
    )
    return pairs.filter(has_read_access()).select(
        *PAIR, *_FLAG_COLUMNS, explode("groups").alias("group_name")
    )
