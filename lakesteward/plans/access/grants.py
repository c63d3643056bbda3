"""Derive active grants from the log of grant and revoke events.

A grant's state depends only on the maximum ``seq`` of its GRANTs, of its REVOKEs and of the
REVOKE ALLs that cover it. Since max is associative and commutative, the log is never replayed, and
a stream can merge new events into stored states with the same function.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.ranking import rank_rows
from lakesteward.operators.skew import join_many_to_many
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.tagging import GOVERNED_TAGS

GRANT = "GRANT"
REVOKE = "REVOKE"
REVOKE_ALL = "REVOKE ALL"

OBJECT_KEY = ["securable_type", "securable"]
HOLDING_KEY = ["principal", *OBJECT_KEY]
GRANT_KEY = ["principal", "privilege", *OBJECT_KEY]

# Grants required to onboard a team, as (privilege, securable type, securable).
TEAM_GRANTS = (
    ("USE CATALOG", "CATALOG", "main"),
    ("CREATE SCHEMA", "CATALOG", "main"),
    ("CREATE SHARE", "METASTORE", "metastore"),
    ("CREATE RECIPIENT", "METASTORE", "metastore"),
    ("USE SCHEMA", "SCHEMA", "system.access"),
    ("SELECT", "SCHEMA", "system.access"),
    *(("ASSIGN", "TAG", key) for key in GOVERNED_TAGS),
)


def grant_events(
    grant_log: DataFrame, privileges: Sequence[str] | None = None
) -> DataFrame:
    """Return normalized events affecting the given privileges, or all privileges by default.

    A GRANT populates ``grant_seq`` and ``granted_at``; a revoke populates ``revoke_seq``.
    A REVOKE ALL is represented as a revoke with a null privilege.
    """
    operation = col("operation")
    privilege = col("privilege")
    matches_privilege = (
        privilege.isNotNull() if privileges is None else privilege.isin(*privileges)
    )
    return grant_log.filter(
        (operation == REVOKE_ALL) | operation.isin(GRANT, REVOKE) & matches_privilege
    ).select(
        *HOLDING_KEY,
        "event_time",
        when(operation != REVOKE_ALL, privilege).alias("privilege"),
        when(operation == GRANT, col("seq")).alias("grant_seq"),
        when(operation == GRANT, col("event_time")).alias("granted_at"),
        when(operation != GRANT, col("seq")).alias("revoke_seq"),
    )


def grant_states(events: DataFrame) -> DataFrame:
    """Reduce events or prior states to one row per grant, with its last event and ``in_force``.

    Unmatched revokes are retained with a null ``grant_seq`` because their GRANT may arrive late.
    """
    # This window runs after the aggregation, so each partition has one row per privilege.
    revoke_all_seq = F.max(when(col("privilege").isNull(), col("revoke_seq"))).over(
        Window.partitionBy(*HOLDING_KEY)
    )
    last_operation = (
        when(col("last_seq") == col("revoke_all_seq"), REVOKE_ALL)
        .when(col("last_seq") == col("revoke_seq"), REVOKE)
        .otherwise(GRANT)
    )
    return (
        events.groupBy(*GRANT_KEY)
        .agg(
            F.max("grant_seq").alias("grant_seq"),
            max_by("granted_at", "grant_seq").alias("granted_at"),
            F.max("revoke_seq").alias("revoke_seq"),
        )
        .withColumn("revoke_all_seq", revoke_all_seq)
        .withColumn("last_seq", greatest("grant_seq", "revoke_seq", "revoke_all_seq"))
        .withColumn("last_operation", last_operation)
        .withColumn("in_force", col("last_operation") == GRANT)
        .drop("revoke_all_seq")
    )


def get_active_grants(
    grant_log: DataFrame, privileges: Sequence[str] | None = None
) -> DataFrame:
    """Return grants active at the end of the log, with the seq and time of their latest GRANT."""
    return (
        grant_states(grant_events(grant_log, privileges))
        .filter("in_force")
        .select(*GRANT_KEY, col("grant_seq").alias("seq"), "granted_at")
    )


def grants_on_tables(tables: DataFrame, grant_log: DataFrame) -> DataFrame:
    """Return the direct and inherited SELECT grants for each table."""
    table_scopes = assets.explode_scopes(assets.add_table_full_name(tables)).select(
        "table_full_name", *OBJECT_KEY
    )
    return join_many_to_many(
        table_scopes, get_active_grants(grant_log, ["SELECT"]), OBJECT_KEY
    ).select(
        "table_full_name",
        *HOLDING_KEY,
        (col("securable_type") != "TABLE").alias("inherited"),
    )


def grants_on_object(
    grant_log: DataFrame, securable_type: str, securable: str
) -> DataFrame:
    """Return active grants on a securable, including inherited grants for a schema or table."""
    is_direct = (col("securable_type") == securable_type) & (
        col("securable") == securable
    )
    is_applicable = is_direct
    if securable_type in assets.OWNER_COLUMNS:
        for parent_type, parent_name in assets.parse_scopes(securable)[:-1]:
            is_applicable |= (col("securable_type") == parent_type) & (
                col("securable") == parent_name
            )
    return (
        get_active_grants(grant_log.filter(is_applicable))
        .drop("seq")
        .withColumn("inherited", ~is_direct)
    )


def missing_privileges(
    members: DataFrame,
    grant_log: DataFrame,
    group_prefix: str,
    required_grants: Sequence[tuple[str, str, str]] = TEAM_GRANTS,
) -> DataFrame:
    """Return required grants not held directly by each group with the prefix, with the reason."""
    states = grant_states(
        grant_events(grant_log.filter(col("principal").startswith(group_prefix)))
    )
    exploded_grants = inline(
        array(*(struct(*map(lit, grant)) for grant in required_grants))
    )
    reason = when(col("grant_seq").isNull(), "never_granted").otherwise("revoked")
    return (
        members.filter(col("group_name").startswith(group_prefix))
        .select("group_name")
        .distinct()
        .select("group_name", exploded_grants)
        .toDF(*GRANT_KEY)
        .join(states, GRANT_KEY, "left")
        .filter(~col("in_force").eqNullSafe(True))
        .select(*GRANT_KEY, reason.alias("reason"))
        .withColumnRenamed("principal", "group_name")
    )


def build_grant_events(
    missing_grants: DataFrame, grant_log: DataFrame, event_time: date
) -> DataFrame:
    """Build GRANT events from ``missing_privileges`` output, continuing the log's sequence."""
    (last_seq,) = grant_log.agg(zeroifnull(F.max("seq"))).first()
    new_grants = missing_grants.withColumnRenamed("group_name", "principal").select(
        *GRANT_KEY
    )
    return rank_rows(new_grants, GRANT_KEY).select(
        (col("rank") + last_seq).alias("seq"),
        timestamp_literal(event_time).alias("event_time"),
        lit(GRANT).alias("operation"),
        *GRANT_KEY,
    )
