"""Resolve table read access from group membership, inherited grants and ownership."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from lakesteward.functions.names import extract_catalog, extract_schema
from lakesteward.operators.combine import union_all
from lakesteward.operators.skew import join_many_to_many, estimate_partition_count
from lakesteward.plans.access.grants import HOLDING_KEY, OBJECT_KEY, get_active_grants
from lakesteward.plans.access.principals import join_held, user_principals
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import TABLE_NAME_PARTS
from lakesteward.sources.scratch import materialize

# Privileges required to read a table: flag column -> (privilege, securable types it applies to).
READ_RIGHTS = {
    "uses_catalog": ("USE CATALOG", ("CATALOG",)),
    "uses_schema": ("USE SCHEMA", ("CATALOG", "SCHEMA")),
    "selects": ("SELECT", ("CATALOG", "SCHEMA", "TABLE")),
}
READ_PRIVILEGES = [privilege for privilege, _ in READ_RIGHTS.values()]

PAIR = ["email", "table_full_name"]


def granted_rights() -> list[Column]:
    """Build flag columns for the privileges a grant confers on its securable and descendants."""
    return [
        (col("securable_type").isin(*levels) & (col("privilege") == privilege)).alias(
            flag
        )
        for flag, (privilege, levels) in READ_RIGHTS.items()
    ]


def get_owner_privileges(tables: DataFrame, *kept: str) -> DataFrame:
    """Return the privileges of each table's catalog, schema and table owners.

    Owners have every privilege at their own level, but none on parent securables.
    """
    return assets.explode_scopes(tables).select(
        *TABLE_NAME_PARTS, *kept, *_build_owner_columns()
    )


def build_privilege_aggregates() -> list[Column]:
    """Build aggregate expressions that OR each privilege flag across principals."""
    return [bool_or(flag).alias(flag) for flag in READ_RIGHTS]


def get_sole_granting_principal(flag: str) -> Column:
    """Build an aggregate returning the principal with a privilege, or null unless exactly one."""
    principal = when(col(flag), col("principal"))
    return when(F.min(principal) == F.max(principal), F.min(principal))


def has_read_access() -> Column:
    """Return a predicate that checks for all three read privileges."""
    return reduce(and_, map(col, READ_RIGHTS))


def resolve_user_privileges(
    members: DataFrame, log: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return each user's privilege flags for every table they own or have SELECT on.

    Nearly everyone can use the largest catalog, so expanding USE grants would cross join all users
    with all its tables. Only SELECT and ownership are expanded; USE is resolved beforehand, per
    user and catalog. The user-table pairs are then shuffled only once.
    """
    grants = materialize(get_active_grants(log, READ_PRIVILEGES))
    is_select = col("privilege") == "SELECT"
    use_grants = grants.filter(~is_select).select(
        *HOLDING_KEY, struct(*granted_rights()).alias("usage")
    )
    privileges = materialize(
        _get_principal_privileges(tables, grants.filter(is_select), use_grants)
    )
    user_scopes = materialize(
        _expand_principals_to_users(privileges, members, use_grants)
    )
    return _aggregate_privileges_with_usage(
        join_many_to_many(user_scopes, privileges, HOLDING_KEY),
        "email",
        "table_full_name",
    )


def resolve_effective_access(
    members: DataFrame, log: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return every (``email``, ``table_full_name``) pair with read access."""
    allowed = resolve_user_privileges(members, log, tables).filter(has_read_access())
    return allowed.select("email", "table_full_name", "is_owner")


def find_blocked_access(
    members: DataFrame, log: DataFrame, tables: DataFrame
) -> DataFrame:
    """List the missing privileges of users who own or have SELECT on a table but can't read it."""
    missing = (
        when(~col(flag), privilege) for flag, (privilege, _) in READ_RIGHTS.items()
    )
    blocked = resolve_user_privileges(members, log, tables).filter(~has_read_access())
    return blocked.select(
        "email",
        "table_full_name",
        "is_owner",
        concat_ws(", ", *missing).alias("lacking"),
    )


def get_privilege_sources(
    pairs: DataFrame, members: DataFrame, grants: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return each grant or ownership that confers a privilege on the given user-table pairs.

    Pairs whose table is not in ``tables`` are dropped. Each row contains the pair, ``principal``,
    the privilege flags and, for grants, the remaining grant columns. Inherited privileges are
    resolved once per user and schema, so a pair is expanded by principal only if the table has
    direct grants.
    """
    table_metadata = assets.add_table_full_name(tables).select(
        "table_full_name", *TABLE_NAME_PARTS, *assets.OWNER_COLUMNS.values()
    )
    user_tables = materialize(
        pairs.join(table_metadata.hint("merge"), "table_full_name")
    )
    members = members.hint("merge")
    num_partitions = estimate_partition_count(user_tables)
    inherited = _get_inherited_sources(user_tables, members, grants, num_partitions)
    return inherited.unionByName(
        _get_direct_sources(user_tables, members, grants, num_partitions)
    )


def get_table_privileges(log: DataFrame, tables: DataFrame, table: str) -> DataFrame:
    """Return each principal's privileges on a table, or no rows if it is not in the catalog."""
    table_metadata = assets.filter_by_values(
        tables, **dict(zip(TABLE_NAME_PARTS, table.split("."), strict=True))
    )
    scope_names = [name for _, name in assets.parse_scopes(table)]
    grants = get_active_grants(
        log.filter(col("securable").isin(scope_names)), READ_PRIVILEGES
    )
    table_grants = assets.explode_scopes(table_metadata).join(grants, OBJECT_KEY)
    owner_privileges = get_owner_privileges(table_metadata).drop(*TABLE_NAME_PARTS)
    return table_grants.select("principal", *granted_rights()).unionByName(
        owner_privileges
    )


def _build_owner_columns() -> list[Column]:
    """Build the ``principal`` and privilege flag columns for a scope's owner."""
    level = col("securable_type")
    flags = (
        level.isin(*levels).alias(flag) for flag, (_, levels) in READ_RIGHTS.items()
    )
    return [assets.get_scope_owner().alias("principal"), *flags]


def _get_inherited_sources(
    user_tables: DataFrame, members: DataFrame, grants: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the catalog- and schema-level privilege sources for each user-table pair."""
    schema_keys = ["email", "schema"]
    schema = struct("table_catalog", "table_schema", "catalog_owner", "schema_owner")
    pairs = user_tables.select(*PAIR, schema.alias("schema"))
    user_schemas = materialize(pairs.select(schema_keys).distinct())
    scopes = assets.explode_scopes(
        user_schemas.select(*schema_keys, "schema.*", lit(None).alias("table_owner"))
    )
    parent_grants = grants.filter(col("securable_type") != "TABLE").hint("merge")
    scope_keys = ["email", *OBJECT_KEY]
    user_grants = join_held(
        scopes.select(scope_keys).distinct(), members, parent_grants, OBJECT_KEY
    )
    user_scopes = scopes.select(*scope_keys, "schema").repartition(
        num_partitions, *scope_keys
    )
    grant_sources = user_scopes.join(
        user_grants.repartition(num_partitions, *scope_keys).hint("merge"), scope_keys
    )
    ownership_sources = _get_ownership_sources(
        scopes, schema_keys, members, num_partitions
    )
    sources = union_all(
        [grant_sources.select("*", *granted_rights()), ownership_sources]
    ).repartition(num_partitions, *schema_keys)
    return (
        pairs.repartition(num_partitions, *schema_keys)
        .join(sources.hint("merge"), schema_keys)
        .drop("schema")
    )


def _get_direct_sources(
    user_tables: DataFrame, members: DataFrame, grants: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the table-level privilege sources for each user-table pair."""
    scopes = user_tables.withColumns(
        {"securable_type": lit("TABLE"), "securable": col("table_full_name")}
    )
    table_grants = grants.filter(col("securable_type") == "TABLE").hint("merge")
    candidate_pairs = scopes.select(*PAIR, *OBJECT_KEY).join(
        table_grants, "securable", "left_semi"
    )
    grant_sources = join_held(candidate_pairs, members, table_grants, OBJECT_KEY)
    return union_all(
        [
            grant_sources.select("*", *granted_rights()),
            _get_ownership_sources(scopes, PAIR, members, num_partitions),
        ]
    )


def _get_ownership_sources(
    scopes: DataFrame, kept: list[str], members: DataFrame, num_partitions: int
) -> DataFrame:
    """Return owner privileges for scopes owned by the user or one of their groups."""
    join_keys = ["email", "principal"]
    owners = scopes.select(*kept, *_build_owner_columns()).repartition(
        num_partitions, *join_keys
    )
    return owners.join(
        user_principals(members).repartition(num_partitions, *join_keys), join_keys
    )


def _aggregate_privileges_with_usage(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate privilege and ownership flags by ``keys``, including the flags in ``usage``."""
    merged_flags = {
        flag: col(flag) | col("usage")[flag].eqNullSafe(True) for flag in READ_RIGHTS
    }
    is_owner = bool_or("is_owner").alias("is_owner")
    return (
        rows.withColumns(merged_flags)
        .groupBy(*keys)
        .agg(*build_privilege_aggregates(), is_owner)
    )


def _get_principal_privileges(
    tables: DataFrame, select_grants: DataFrame, use_grants: DataFrame
) -> DataFrame:
    """Return each principal's privilege flags for the tables it owns or has SELECT on.

    Each row names a securable whose USE privilege may come from a user's other principals: one row
    for the catalog, plus one for the schema if this principal lacks USE SCHEMA.
    """
    scopes = assets.explode_scopes(tables.select(*TABLE_NAME_PARTS))
    select_privileges = join_many_to_many(scopes, select_grants, OBJECT_KEY).select(
        *TABLE_NAME_PARTS, "principal", *granted_rights(), lit(False).alias("is_owner")
    )
    privileges = select_privileges.unionByName(
        get_owner_privileges(tables).withColumn("is_owner", lit(True))
    )
    schema = col("securable")
    scopes_to_check = array(
        assets.scope("CATALOG", extract_catalog(schema)),
        when(~col("uses_schema"), assets.scope("SCHEMA", schema)),
    )
    return (
        assets.add_table_full_name(privileges)
        .withColumn("securable", extract_schema("table_full_name"))
        .join(
            use_grants.filter(col("securable_type") == "SCHEMA"),
            ["principal", "securable"],
            "left",
        )
        .transform(
            _aggregate_privileges_with_usage,
            "principal",
            "securable",
            "table_full_name",
        )
        .select(
            "principal",
            inline(array_compact(scopes_to_check)),
            "table_full_name",
            *READ_RIGHTS,
            "is_owner",
        )
    )


def _expand_principals_to_users(
    privileges: DataFrame, members: DataFrame, use_grants: DataFrame
) -> DataFrame:
    """Expand principals to users, adding each user's USE privileges on the securable as ``usage``.

    Catalog-level rows are always kept so that every user-table pair appears downstream.
    """
    principal_scopes = privileges.select(*HOLDING_KEY).distinct()
    user_scopes = join_many_to_many(
        user_principals(members), principal_scopes, ["principal"]
    )
    user_scopes = user_scopes.withColumnRenamed("principal", "holder")
    matched_grants = join_held(
        user_scopes, members, use_grants, OBJECT_KEY, any_principal=True
    )
    return (
        union_all(
            [user_scopes.filter(col("securable_type") == "CATALOG"), matched_grants]
        )
        .select(*user_scopes.columns, "usage.*")
        .groupBy("email", col("holder").alias("principal"), *OBJECT_KEY)
        .agg(struct(*build_privilege_aggregates()).alias("usage"))
    )
