"""Grant hygiene reports: overly broad grants, redundant grants and access changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from lakesteward.functions.names import extract_catalog, extract_schema
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.combine import attach_rollups, union_all
from lakesteward.operators.ranking import top_per_group
from lakesteward.operators.skew import join_many_to_many
from lakesteward.plans.access import privileges
from lakesteward.plans.access.grants import (
    GRANT_KEY,
    HOLDING_KEY,
    OBJECT_KEY,
    get_active_grants,
)
from lakesteward.plans.access.principals import join_held, user_principals
from lakesteward.plans.access.privileges import PAIR, READ_PRIVILEGES
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import OWNER_COLUMNS, scope
from lakesteward.sources.scratch import materialize


def catalog_wide_grants(
    grant_log: DataFrame, members: DataFrame, tables: DataFrame, personal_prefix: str
) -> DataFrame:
    """Return catalog SELECT and USE SCHEMA grants with table, personal schema and user counts.

    Every schema inherits these grants, so they also expose other users' personal schemas.
    """
    catalog_grant_log = grant_log.filter(col("securable_type") == "CATALOG")
    grants = get_active_grants(catalog_grant_log, ["SELECT", "USE SCHEMA"]).select(
        col("securable").alias("table_catalog"), "principal", "privilege", "granted_at"
    )
    schema = col("table_schema")
    catalog_counts = tables.groupBy("table_catalog").agg(
        count("*").alias("table_count"),
        count_distinct(when(schema.startswith(personal_prefix), schema)).alias(
            "personal_schemas"
        ),
    )
    user_counts = (
        user_principals(members)
        .groupBy("principal")
        .agg(count("*").alias("user_count"))
    )
    # Materialize the counts so Spark can broadcast them or split the largest catalog's skewed join.
    grants_with_counts = attach_rollups(
        grants, [materialize(catalog_counts)], "table_catalog"
    )
    return attach_rollups(grants_with_counts, [user_counts], "principal")


def redundant_grants(grant_log: DataFrame, members: DataFrame) -> DataFrame:
    """Return redundant SELECT grants, each with its broadest covering grant.

    A covering grant is held either by the same principal on a parent securable, or by one of the
    user's groups on the same securable or a parent.
    """
    securable_type = col("securable_type")
    securable = col("securable")
    active_grants = get_active_grants(
        grant_log.filter(securable_type.isin(*OWNER_COLUMNS)), ["SELECT"]
    )
    grants = materialize(active_grants.select(*HOLDING_KEY))
    scopes = array(
        struct(securable_type, securable),
        when(securable_type == "TABLE", scope("SCHEMA", extract_schema(securable))),
        when(securable_type != "CATALOG", scope("CATALOG", extract_catalog(securable))),
    )
    grant_struct = struct(*HOLDING_KEY)
    grant_scopes = grants.select(
        grant_struct.alias("grant"),
        col("principal").alias("email"),
        inline(array_compact(scopes)),
    )
    covering_grants = (
        join_held(grant_scopes, members, grants, OBJECT_KEY)
        .filter(grant_struct != col("grant"))
        .select(
            "grant.*",
            col("principal").alias("covered_through"),
            securable.alias("covered_on"),
        )
    )
    return top_per_group(
        covering_grants, HOLDING_KEY, ["covered_on", "covered_through"], 1
    ).drop("rank")


def access_changes(
    members: DataFrame, grant_log: DataFrame, tables: DataFrame, since: date
) -> DataFrame:
    """Return table access each user ``gained`` or ``lost`` through grant changes since a date.

    Memberships and owners have no history, so both snapshots use the current values. Grants are
    diffed first so that only the affected users and tables are evaluated.
    """
    logs = {
        "before": grant_log.filter(col("event_time") < timestamp_literal(since)),
        "now": grant_log,
    }
    snapshots = (
        get_active_grants(logs[label], READ_PRIVILEGES).withColumn("at", lit(label))
        for label in logs
    )
    grants = materialize(
        union_all(snapshots).groupBy(GRANT_KEY).agg(collect_set("at").alias("held"))
    )
    changed_grants = grants.filter(size("held") == 1).select(GRANT_KEY)
    user_changes = materialize(
        join_many_to_many(user_principals(members), changed_grants, ["principal"])
    )

    # USE CATALOG and USE SCHEMA changes only affect tables on which the user has SELECT.
    is_select = col("privilege") == "SELECT"
    table_scopes = assets.explode_scopes(assets.add_table_full_name(tables)).select(
        "table_full_name", *OBJECT_KEY
    )
    use_affected_tables = table_scopes.join(
        user_changes.filter(~is_select).select(OBJECT_KEY).distinct(), OBJECT_KEY
    )
    use_candidates = privileges.resolve_user_privileges(
        members.join(user_changes.filter(~is_select), "email", "left_semi"),
        grant_log,
        assets.add_table_full_name(tables).join(
            use_affected_tables, "table_full_name", "left_semi"
        ),
    )
    select_candidates = join_many_to_many(
        user_changes.filter(is_select), table_scopes, OBJECT_KEY
    )
    candidate_pairs = (
        union_all([select_candidates, use_candidates]).select(PAIR).distinct()
    )
    return (
        privileges.get_privilege_sources(candidate_pairs, members, grants, tables)
        .withColumn("at", explode(coalesce("held", lit(list(logs)))))
        .groupBy(*PAIR, "at")
        .agg(*privileges.build_privilege_aggregates())
        .filter(privileges.has_read_access())
        .groupBy(PAIR)
        .agg(count("*").alias("moments"), F.max("at").alias("at"))
        .filter(col("moments") == 1)
        .select(
            *PAIR, when(col("at") == "now", "gained").otherwise("lost").alias("change")
        )
    )
