"""Report how many users can read each confidential column and how many see it unmasked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)

from lakesteward.operators.combine import attach_rollups, union_all
from lakesteward.operators.skew import join_many_to_many
from lakesteward.plans.access import privileges
from lakesteward.plans.access.cohorts import Cohorts, find_cohorts
from lakesteward.plans.access.governance import Governance
from lakesteward.plans.access.grants import get_active_grants
from lakesteward.plans.access.policies import MASK, POLICY_CONDITION, policy_targets
from lakesteward.plans.access.principals import join_held
from lakesteward.plans.access.privileges import PAIR, READ_PRIVILEGES
from lakesteward.plans.access.protections import ADMIN_GROUPS
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import COLUMN_KEY
from lakesteward.sources.scratch import materialize

TABLE_CONDITION = ["table_full_name", *POLICY_CONDITION]


def confidential_exposure(state: Governance) -> DataFrame:
    """Count readers, admins and unmasked non-admins for each confidential column in the catalog."""
    # Names compress so well that even a small file of them can be too large to broadcast.
    confidential_columns = materialize(
        assets.column_tags(state.asset_tags)
        .filter(assets.is_confidential())
        .join(assets.explode_columns(state.catalog_tables), COLUMN_KEY, "left_semi")
        .select(*COLUMN_KEY)
    ).hint("merge")
    tables = materialize(
        assets.add_table_full_name(state.catalog_tables)
        .select(
            "table_full_name", *assets.TABLE_NAME_PARTS, *assets.OWNER_COLUMNS.values()
        )
        .join(confidential_columns, "table_full_name", "left_semi")
    )
    grants = materialize(get_active_grants(state.grant_log, READ_PRIVILEGES))
    masks = state.access_policies.filter(col("policy_type") == MASK)
    mask_principal = explode(
        concat("to_principals", coalesce("except_principals", array()))
    )
    principal_refs = masks.select(
        mask_principal.alias("principal"), col("scope_name").alias("securable")
    )
    cohorts = find_cohorts(state.group_members, grants, tables, principal_refs)
    members = cohorts.members

    admins = (
        members.filter(col("group_name").isin(*ADMIN_GROUPS)).select("email").distinct()
    )
    readers = materialize(
        _weighted_readers(cohorts, grants, tables).join(
            admins.withColumn("is_admin", lit(True)), "email", "left"
        )
    )
    reader_counts = readers.groupBy("table_full_name").agg(
        F.sum("users").alias("reader_count"),
        F.sum(when(col("is_admin"), col("users"))).alias("admin_count"),
    )
    non_admins = readers.filter(col("is_admin").isNull())
    masked_counts = _count_masked_readers(
        state.asset_tags, masks, members, confidential_columns, non_admins
    )
    exposed_count = (
        col("reader_count") - col("admin_count") - zeroifnull("shielded_count")
    )
    return (
        attach_rollups(confidential_columns, [reader_counts], "table_full_name")
        .join(masked_counts, COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            "reader_count",
            "admin_count",
            exposed_count.alias("exposed_count"),
        )
    )


def _weighted_readers(
    cohorts: Cohorts, grants: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return the cohorts and individuals that can read each table, weighted by ``users`` count."""
    cohort_sizes = cohorts.users.groupBy(col("cohort").alias("email")).agg(
        count("*").alias("size")
    )
    individual_counts = cohorts.personal.groupBy(
        col("cohort").alias("email"), "table_full_name"
    ).count()
    pairs = cohorts.shared.unionByName(cohorts.personal.drop("cohort"))
    return (
        privileges.get_privilege_sources(pairs, cohorts.members, grants, tables)
        .groupBy(PAIR)
        .agg(*privileges.build_privilege_aggregates())
        .filter(privileges.has_read_access())
        .join(individual_counts, PAIR, "left")
        # Safe to broadcast: there is at most one cohort per combination of the few broad groups.
        .join(broadcast(cohort_sizes), "email", "left")
        .select(
            *PAIR, coalesce(col("size") - zeroifnull("count"), lit(1)).alias("users")
        )
    )


def _count_masked_readers(
    tags: DataFrame,
    masks: DataFrame,
    members: DataFrame,
    columns: DataFrame,
    readers: DataFrame,
) -> DataFrame:
    """Count the readers of each column who are subject to at least one of its masks."""
    mask_targets = materialize(
        policy_targets(tags)
        .join(columns, COLUMN_KEY, "left_semi")
        .join(masks.select(*POLICY_CONDITION).distinct(), POLICY_CONDITION, "left_semi")
    )
    candidates = join_many_to_many(
        readers, mask_targets.select(*TABLE_CONDITION).distinct(), ["table_full_name"]
    )
    masked_readers = materialize(_filter_masked_readers(candidates, members, masks))
    return (
        join_many_to_many(masked_readers, mask_targets, TABLE_CONDITION)
        .select(*COLUMN_KEY, "email", "users")
        .distinct()
        .groupBy(*COLUMN_KEY)
        .agg(F.sum("users").alias("shielded_count"))
    )


def _filter_masked_readers(
    candidates: DataFrame, members: DataFrame, masks: DataFrame
) -> DataFrame:
    """Return the (user, table, policy condition) rows for which a mask applies to the user.

    Many masks may target an all-users group, so they are counted rather than joined to its members.
    A user is masked if the masks targeting one of their principals outnumber those among them that
    exempt the user.
    """
    masks_by_principal = masks.withColumn(
        "named", explode(array_distinct("to_principals"))
    )
    mask_counts = masks_by_principal.groupBy(*POLICY_CONDITION, "named").agg(
        count("*").alias("naming_masks")
    )
    exemptions = masks_by_principal.select(
        *POLICY_CONDITION,
        "named",
        explode("except_principals").alias("principal"),
        col("policy_id").alias("sparing_mask"),
    )
    mask_rules = union_all(
        [mask_counts.withColumn("principal", col("named")), exemptions]
    )
    return (
        join_held(candidates, members, materialize(mask_rules), POLICY_CONDITION)
        .groupBy("email", "users", *TABLE_CONDITION, "named")
        .agg((F.max("naming_masks") > count_distinct("sparing_mask")).alias("applies"))
        .filter("applies")
        .select("email", "users", *TABLE_CONDITION)
    )
