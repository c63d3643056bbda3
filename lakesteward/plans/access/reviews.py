"""Reconcile the audit log with grants to find unauthorized reads and unused grants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, count, greatest, posexplode, when

from lakesteward.functions.names import get_ancestor_names
from lakesteward.operators.timeline import as_of_join
from lakesteward.plans.access.grants import (
    HOLDING_KEY,
    OBJECT_KEY,
    grant_events,
    grant_states,
    get_active_grants,
)
from lakesteward.plans.access.principals import join_held
from lakesteward.plans.audit.events import get_user_reads
from lakesteward.plans.catalog import assets
from lakesteward.sources.scratch import materialize

USER_TABLE_KEY = ["email", "table_full_name"]


def find_reads_without_grant(
    audit: DataFrame, log: DataFrame, members: DataFrame, tables: DataFrame
) -> DataFrame:
    """Summarize reads made without ownership or SELECT, per user and cataloged table.

    A read at or after the latest GRANT of a still-active grant is authorized, which resolves most
    reads with one comparison. Only the rest need an as-of join against the grant history.
    """
    reads = get_user_reads(audit).drop("event_date")
    events = grant_events(log, ["SELECT"])
    first_reads = reads.groupBy(*USER_TABLE_KEY).agg(
        F.min("event_time").alias("event_time")
    )
    pairs = materialize(_exclude_owned_tables(first_reads, members, tables))
    user_grants = materialize(_routes(pairs, members, events))

    is_unverified = col("held_since").isNull() | (col("event_time") < col("held_since"))
    grant_starts = user_grants.groupBy(*USER_TABLE_KEY).agg(
        F.min("held_since").alias("held_since")
    )
    unverified_pairs = pairs.join(grant_starts, USER_TABLE_KEY, "left").filter(
        is_unverified
    )
    unverified_reads = materialize(
        reads.join(
            materialize(unverified_pairs.select(*grant_starts.columns)), USER_TABLE_KEY
        )
        .filter(is_unverified)
        .select(*reads.columns)
        .distinct()
    )

    lookups = unverified_reads.join(user_grants, USER_TABLE_KEY).select(
        "event_id", "event_time", *HOLDING_KEY
    )
    history = as_of_join(
        lookups,
        events,
        HOLDING_KEY,
        "event_time",
        peaks=["grant_seq", "revoke_seq"],
        inclusive=True,
    )
    was_active = col("prior_grant_seq") == greatest(
        "prior_grant_seq", "prior_revoke_seq"
    )
    return (
        unverified_reads.join(history.filter(was_active), "event_id", "left_anti")
        .groupBy(*USER_TABLE_KEY)
        .agg(
            count("*").alias("read_count"),
            F.min("event_time").alias("first_read"),
            F.max("event_time").alias("last_read"),
        )
    )


def find_unused_grants(
    log: DataFrame, members: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return active SELECT grants that no grantee has used since they were granted.

    Only the latest read matters, so reads are aggregated to one row per user and securable.
    """
    table = col("table_full_name")
    level = col("securable_type")
    securables = posexplode(array_prepend(get_ancestor_names(table), table))
    latest_reads = (
        get_user_reads(audit)
        .select("email", "event_time", securables.alias("position", "securable"))
        .groupBy("email", (col("position") == 0).alias("is_table"), "securable")
        .agg(F.max("event_time").alias("last_use"))
    )
    active_grants = get_active_grants(
        log.filter(level.isin(*assets.OWNER_COLUMNS)), ["SELECT"]
    )
    grants = materialize(active_grants.select(*HOLDING_KEY, "granted_at"))
    flagged_grants = grants.withColumn("is_table", level == "TABLE")
    used_grants = (
        join_held(latest_reads, members, flagged_grants, ["is_table", "securable"])
        .filter(col("last_use") >= col("granted_at"))
        .select(*HOLDING_KEY)
        .distinct()
    )
    return grants.join(used_grants, HOLDING_KEY, "left_anti")


def _exclude_owned_tables(
    pairs: DataFrame, members: DataFrame, tables: DataFrame
) -> DataFrame:
    """Keep pairs for cataloged tables where the user doesn't own the table, schema or catalog."""
    user_tables = pairs.join(assets.add_table_full_name(tables), "table_full_name")
    for owner_column in assets.OWNER_COLUMNS.values():
        owner_members = members.withColumnRenamed("group_name", owner_column)
        not_directly_owned = user_tables.filter(col(owner_column) != col("email"))
        user_tables = not_directly_owned.join(
            owner_members, ["email", owner_column], "left_anti"
        )
    return user_tables.select(*pairs.columns, *assets.TABLE_NAME_PARTS)


def _routes(pairs: DataFrame, members: DataFrame, events: DataFrame) -> DataFrame:
    """Join user-table pairs to their current and past grants, setting ``held_since`` if active."""
    ever_granted = grant_states(events).filter(col("grant_seq").isNotNull())
    held_since = when(col("in_force"), col("granted_at")).alias("held_since")
    grants = materialize(ever_granted.select(*HOLDING_KEY, held_since))
    scopes = assets.explode_scopes(pairs).select(*USER_TABLE_KEY, *OBJECT_KEY)
    return join_held(scopes, members, grants, OBJECT_KEY)
