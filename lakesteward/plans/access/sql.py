"""DuckDB SQL equivalents of the access control jobs with their default parameters."""

from collections.abc import Sequence

from lakesteward.plans.audit.sql import USER_READS
from lakesteward.plans.orders.sql import ORDER_ANALYSIS_SUMMARY_SQL
from lakesteward.plans.shared_sql import (
    POLICY_BOUND_COLUMNS,
    COLUMNS,
    ACTIVE_GRANTS,
    TABLE_SCOPES,
    TAGS,
)

_PRINCIPALS = """
    SELECT email, email AS principal FROM group_members
    UNION SELECT email, group_name FROM group_members"""

_ADMINS = """
    SELECT email FROM group_members WHERE group_name IN ('admins', 'data_governance_admins')"""

_OPEN_SEGMENTS = """
    SELECT email, upper(group_name[7:]) AS segment FROM group_members
    WHERE group_name IN ('sales_automobile', 'sales_building', 'sales_machinery')"""

_ACTING = f"""
    SELECT *, email AS principal FROM ({USER_READS})
    UNION SELECT r.*, group_name FROM ({USER_READS}) r JOIN group_members USING (email)"""

_CUSTOMER_COLUMNS = ("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")
_CUSTOMER_READERS = ("analyst.one", "steward", "hub.owner", "etl.bot", "visitor")

MEMBERSHIP_FLAGS_SQL = """
    SELECT email, list_contains(list(group_name), 'admins') AS in_admins,
           list_contains(list(group_name), 'data_governance_admins') AS in_dga,
           list_contains(list(group_name), 'sales_automobile') AS in_sales_automobile
    FROM group_members GROUP BY email"""

CURRENT_GRANTS_SQL = ACTIVE_GRANTS

GRANTS_ON_TABLES_SQL = f"""
    SELECT table_full_name, principal, securable_type, securable,
           securable_type <> 'TABLE' AS inherited
    FROM ({TABLE_SCOPES}) JOIN ({ACTIVE_GRANTS}) USING (securable_type, securable)
    WHERE privilege = 'SELECT'"""

GRANTS_ON_OBJECT_SQL = f"""
    SELECT * EXCLUDE (seq), securable_type = 'CATALOG' AS inherited FROM ({ACTIVE_GRANTS})
    WHERE (securable_type, securable) IN (('CATALOG', 'main'), ('SCHEMA', 'main.sales_hub'))"""

MISSING_PRIVILEGES_SQL = f"""
    WITH needed AS (
        SELECT DISTINCT group_name AS principal, checklist.*
        FROM group_members,
             (VALUES ('USE CATALOG', 'CATALOG', 'main'), ('CREATE SCHEMA', 'CATALOG', 'main'),
                     ('CREATE SHARE', 'METASTORE', 'metastore'),
                     ('CREATE RECIPIENT', 'METASTORE', 'metastore'),
                     ('USE SCHEMA', 'SCHEMA', 'system.access'),
                     ('SELECT', 'SCHEMA', 'system.access'), ('ASSIGN', 'TAG', 'sensitivity'),
                     ('ASSIGN', 'TAG', 'domain'), ('ASSIGN', 'TAG', 'layer'))
                 checklist (privilege, securable_type, securable)
        WHERE starts_with(group_name, 'team_'))
    SELECT principal AS group_name, privilege, securable_type, securable,
           if(bool_or(operation = 'GRANT'), 'revoked', 'never_granted') AS reason
    FROM (FROM needed EXCEPT SELECT * EXCLUDE (seq, granted_at) FROM ({ACTIVE_GRANTS}))
    LEFT JOIN grant_log USING (principal, privilege, securable_type, securable)
    GROUP BY ALL"""

PROVISION_TEAM_GRANTS_SQL = f"""
    SELECT (SELECT coalesce(max(seq), 0) FROM grant_log) + row_number() OVER (
               ORDER BY group_name, privilege, securable_type, securable) AS seq,
           TIMESTAMP '2025-03-30' AS event_time, 'GRANT' AS operation, group_name AS principal,
           privilege, securable_type, securable
    FROM ({MISSING_PRIVILEGES_SQL})"""

CATALOG_WIDE_GRANTS_SQL = f"""
    SELECT principal, securable AS table_catalog, privilege, granted_at,
           (SELECT count(*) FROM catalog_tables t WHERE t.table_catalog = securable) AS table_count,
           (SELECT count(DISTINCT table_schema) FROM catalog_tables t
            WHERE t.table_catalog = securable AND starts_with(table_schema, 'ws_'))
               AS personal_schemas,
           (SELECT count(*) FROM ({_PRINCIPALS}) p WHERE p.principal = g.principal) AS user_count
    FROM ({ACTIVE_GRANTS}) g
    WHERE securable_type = 'CATALOG' AND privilege IN ('SELECT', 'USE SCHEMA')"""

REDUNDANT_GRANTS_SQL = f"""
    WITH held AS (
        SELECT *, list_position(['CATALOG', 'SCHEMA', 'TABLE'], securable_type) AS depth
        FROM ({ACTIVE_GRANTS}) WHERE privilege = 'SELECT'),
    acting AS ({_PRINCIPALS} UNION SELECT principal, principal FROM held)
    SELECT g.principal, g.securable_type, g.securable, c.principal AS covered_through,
           c.securable AS covered_on
    FROM held g JOIN acting a ON a.email = g.principal JOIN held c ON c.principal = a.principal
    WHERE c.depth = g.depth AND c.securable = g.securable AND c.principal <> g.principal
       OR c.depth < g.depth
          AND c.securable = array_to_string(string_split(g.securable, '.')[:c.depth], '.')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY g.principal, g.depth, g.securable ORDER BY c.securable, c.principal)"""

_USER_RIGHTS = f"""
    WITH held AS (
        SELECT table_full_name, principal, securable_type, privilege, false AS is_owner
        FROM ({TABLE_SCOPES}) JOIN ({ACTIVE_GRANTS}) USING (securable_type, securable)
        WHERE privilege IN ('USE CATALOG', 'USE SCHEMA', 'SELECT')
        UNION ALL
        SELECT table_full_name, holder, securable_type,
               unnest(['USE CATALOG', 'USE SCHEMA', 'SELECT']), true
        FROM ({TABLE_SCOPES}))
    SELECT email, table_full_name, bool_or(is_owner) AS is_owner,
           bool_or(privilege = 'USE CATALOG' AND securable_type = 'CATALOG') AS uses_catalog,
           bool_or(privilege = 'USE SCHEMA' AND securable_type <> 'TABLE') AS uses_schema
    FROM held JOIN ({_PRINCIPALS}) USING (principal)
    GROUP BY email, table_full_name
    HAVING bool_or(privilege = 'SELECT')"""

EFFECTIVE_TABLE_ACCESS_SQL = f"""
    SELECT email, table_full_name, is_owner FROM ({_USER_RIGHTS})
    WHERE uses_catalog AND uses_schema"""

BLOCKED_TABLE_ACCESS_SQL = f"""
    SELECT email, table_full_name, is_owner,
           CASE WHEN uses_schema THEN 'USE CATALOG' WHEN uses_catalog THEN 'USE SCHEMA'
                ELSE 'USE CATALOG, USE SCHEMA' END AS lacking
    FROM ({_USER_RIGHTS}) WHERE NOT (uses_catalog AND uses_schema)"""

TABLE_ACCESS_CHANGES_SQL = f"""
    SELECT email, table_full_name, if(earlier.is_owner IS NULL, 'gained', 'lost') AS change
    FROM (WITH grant_log AS (FROM main.grant_log WHERE event_time < '2025-03-23')
          {EFFECTIVE_TABLE_ACCESS_SQL}) earlier
    FULL JOIN ({EFFECTIVE_TABLE_ACCESS_SQL}) later USING (email, table_full_name)
    WHERE earlier.is_owner IS NULL OR later.is_owner IS NULL"""

_MAY_READ_CUSTOMERS = f"""
    SELECT email FROM ({EFFECTIVE_TABLE_ACCESS_SQL})
    WHERE table_full_name = 'main.sales_hub.customer'"""

POLICY_COVERAGE_SQL = f"""
    SELECT policy_id, p.policy_name, p.policy_type, p.scope_name, table_full_name, column_name
    FROM access_policies p
    LEFT JOIN (FROM ({POLICY_BOUND_COLUMNS}) SEMI JOIN ({COLUMNS}) USING (table_full_name, column_name))
        USING (policy_id)"""

POLICY_OVERLAPS_SQL = f"""
    SELECT table_full_name, if(policy_type = 'MASK', b.column_name, NULL) AS column_name,
           policy_type, count(DISTINCT policy_id) AS policy_count,
           min(policy_id) AS first_policy_id, max(policy_id) AS last_policy_id
    FROM ({POLICY_BOUND_COLUMNS}) b
    GROUP BY ALL
    HAVING policy_count > 1"""


def _build_readers_sql(names: Sequence[str]) -> str:
    return f"SELECT unnest({[f'{name}@corp.example' for name in names]}) AS email"


def _build_applicable_policies_sql(readers_sql: str, condition: str) -> str:
    """Build SQL joining each reader to the applicable policy bindings that match ``condition``."""
    return f"""
        SELECT r.email, b.*
        FROM (SELECT u.*, list(group_name) || list(email) AS principals
              FROM ({readers_sql}) u LEFT JOIN group_members USING (email) GROUP BY ALL) r
        JOIN ({POLICY_BOUND_COLUMNS}) b ON {condition}
        WHERE list_has_any(to_principals, principals)
          AND NOT list_has_any(coalesce(except_principals, []), principals)"""


def _build_protected_rows_sql(
    table: str, columns: Sequence[str], readers_sql: str, policy_types: Sequence[str]
) -> str:
    """Build SQL for each reader's view of a sales table after applying the given policy types."""
    condition = f"b.table_full_name = 'main.sales_hub.{table}' AND policy_type IN {list(policy_types)}"
    select_list = ", ".join(
        f"if('MASK {name}' IN bound, NULL, t.{name}) AS {name}" for name in columns
    )
    row_filter = " AND ".join(
        f"('FILTER {name}' NOT IN bound OR t.{name}::VARCHAR IN segments)"
        for name in columns
    )
    return f"""
        SELECT email, {select_list}
        FROM {table} t,
             (SELECT email,
                     array(SELECT policy_type || ' ' || column_name
                           FROM ({_build_applicable_policies_sql(readers_sql, condition)}) a
                           WHERE a.email = u.email AND a.email NOT IN ({_ADMINS})) AS bound,
                     array(SELECT segment FROM ({_OPEN_SEGMENTS}) s WHERE s.email = u.email)
                         AS segments
              FROM ({readers_sql}) u)
        WHERE {row_filter}"""


MASK_CUSTOMER_BALANCES_SQL = f"""
    SELECT email, c_custkey, c_name, c_mktsegment,
           CASE WHEN email IN ({_ADMINS})
                THEN TRY_CAST(c.c_acctbal::VARCHAR AS DECIMAL(18, 2)) END AS c_acctbal
    FROM customer c, ({_build_readers_sql(["analyst.one", "steward"])})"""

VISIBLE_SEGMENTS_BY_USER_SQL = f"""
    WITH segments AS (SELECT c_mktsegment, count(*) AS customers FROM customer GROUP BY ALL)
    SELECT email, segments.* FROM ({_ADMINS}), segments
    UNION
    SELECT email, segments.* FROM ({_OPEN_SEGMENTS}) JOIN segments ON segment = c_mktsegment"""

MASK_SUPPLIER_BY_TAG_SQL = _build_protected_rows_sql(
    "supplier",
    ["s_suppkey", "s_name", "s_nationkey", "s_acctbal"],
    _build_readers_sql(["analyst.one", "operator"]),
    ["MASK"],
)

FILTER_CUSTOMERS_BY_TAG_SQL = _build_protected_rows_sql(
    "customer",
    _CUSTOMER_COLUMNS,
    _build_readers_sql(["analyst.one", "operator"]),
    ["FILTER"],
)

GOVERNED_CUSTOMER_READ_SQL = _build_protected_rows_sql(
    "customer",
    _CUSTOMER_COLUMNS,
    f"{_build_readers_sql(_CUSTOMER_READERS)} INTERSECT {_MAY_READ_CUSTOMERS}",
    ["MASK", "FILTER"],
)

_ON_CUSTOMERS = _build_applicable_policies_sql(
    _build_readers_sql(_CUSTOMER_READERS),
    f"b.table_full_name = 'main.sales_hub.customer' AND column_name IN {_CUSTOMER_COLUMNS}",
)

CUSTOMER_ACCESS_REPORT_SQL = f"""
    WITH seen AS (
        SELECT email, count(*) AS row_count, max(c_acctbal) AS max_value
        FROM ({GOVERNED_CUSTOMER_READ_SQL}) GROUP BY email),
    bound AS (
        SELECT email, policy_type, string_agg(DISTINCT column_name ORDER BY column_name) AS listed
        FROM ({_ON_CUSTOMERS}) GROUP BY ALL)
    SELECT email, if(email IN ({_MAY_READ_CUSTOMERS}), 'allowed', 'denied') AS outcome,
           coalesce(filters.listed, '') AS filtered_columns,
           coalesce(masks.listed, '') AS masked_columns,
           CASE WHEN email IN ({_MAY_READ_CUSTOMERS}) THEN coalesce(row_count, 0) END AS row_count,
           max_value
    FROM ({_build_readers_sql(_CUSTOMER_READERS)})
    LEFT JOIN seen USING (email)
    LEFT JOIN (FROM bound WHERE policy_type = 'FILTER') filters USING (email)
    LEFT JOIN (FROM bound WHERE policy_type = 'MASK') masks USING (email)"""

GOVERNED_ORDER_SUMMARY_SQL = f"""
    SELECT email, c_custkey, seen.c_name, seen.c_mktsegment, nation, order_count, net_revenue,
           total_quantity, distinct_suppliers, distinct_parts
    FROM ({GOVERNED_CUSTOMER_READ_SQL}) seen JOIN ({ORDER_ANALYSIS_SUMMARY_SQL}) USING (c_custkey)
    WHERE c_nationkey IS NOT NULL AND email IN ({_build_readers_sql(["analyst.one", "hub.owner"])})"""

ACCESS_CONTROL_ROLLOUT_SQL = f"""
    WITH segments AS (
        SELECT c_mktsegment, count(*) AS customers, max(c_acctbal) AS balance
        FROM customer GROUP BY ALL),
    users AS (
        SELECT email, stage, stage <> 'revoked' AND bool_or(group_name = 'account users') AS allowed
        FROM group_members,
             unnest(['granted', 'tagged', 'masked', 'filtered', 'dropped', 'revoked']) s (stage)
        GROUP BY email, stage),
    filtered AS (
        SELECT email, sum(customers) AS passing FROM ({VISIBLE_SEGMENTS_BY_USER_SQL}) GROUP BY ALL)
    SELECT email, stage, allowed,
           CASE WHEN NOT allowed THEN NULL WHEN stage = 'filtered' THEN coalesce(passing, 0)::BIGINT
                ELSE (SELECT count(*) FROM customer) END AS visible_rows,
           CASE WHEN allowed AND (stage NOT IN ('masked', 'filtered') OR email IN ({_ADMINS}))
                THEN (SELECT max(balance) FROM segments) END AS max_bal
    FROM users LEFT JOIN filtered USING (email)"""

_MASKS_ON_READERS = _build_applicable_policies_sql(
    EFFECTIVE_TABLE_ACCESS_SQL,
    "b.table_full_name = r.table_full_name AND policy_type = 'MASK'",
)

CONFIDENTIAL_EXPOSURE_SQL = f"""
    SELECT table_full_name, column_name, count(DISTINCT email) AS reader_count,
           count(DISTINCT email) FILTER (email IN ({_ADMINS})) AS admin_count,
           count(DISTINCT email) FILTER (email NOT IN ({_ADMINS}) AND policy_id IS NULL)
               AS exposed_count
    FROM ({TAGS})
    JOIN ({COLUMNS}) USING (table_full_name, column_name)
    LEFT JOIN ({EFFECTIVE_TABLE_ACCESS_SQL}) USING (table_full_name)
    LEFT JOIN ({_MASKS_ON_READERS}) USING (email, table_full_name, column_name)
    WHERE confidential
    GROUP BY table_full_name, column_name"""

READS_WITHOUT_GRANT_SQL = f"""
    WITH routes AS (FROM ({_ACTING}) JOIN ({TABLE_SCOPES}) USING (table_full_name)),
    covered AS (
        SELECT event_id FROM routes WHERE principal = holder
        UNION
        SELECT event_id
        FROM routes JOIN grant_log g USING (principal, securable_type, securable)
        WHERE g.event_time <= routes.event_time
          AND (operation = 'REVOKE ALL'
               OR operation IN ('GRANT', 'REVOKE') AND privilege = 'SELECT')
        GROUP BY event_id, principal, securable_type
        HAVING arg_max(operation, seq) = 'GRANT')
    SELECT email, table_full_name, count(DISTINCT event_id) AS read_count,
           min(event_time) AS first_read, max(event_time) AS last_read
    FROM routes ANTI JOIN covered USING (event_id)
    GROUP BY ALL"""

UNUSED_GRANTS_SQL = f"""
    SELECT principal, securable_type, securable, granted_at
    FROM ({ACTIVE_GRANTS}) g
    WHERE privilege = 'SELECT' AND securable_type IN ('TABLE', 'SCHEMA', 'CATALOG') AND NOT EXISTS (
        FROM ({_ACTING}) r
        WHERE r.principal = g.principal AND r.event_time >= g.granted_at
          AND if(securable_type = 'TABLE', table_full_name = securable,
                 starts_with(table_full_name, securable || '.')))"""

_SUPPLIER_COLUMNS = ("s_suppkey", "s_name", "s_nationkey", "s_acctbal")

GOVERNED_TABLE_READ_SQL = _build_protected_rows_sql(
    "supplier",
    _SUPPLIER_COLUMNS,
    f"""{_build_readers_sql(_CUSTOMER_READERS)} INTERSECT SELECT email FROM ({EFFECTIVE_TABLE_ACCESS_SQL})
        WHERE table_full_name = 'main.sales_hub.supplier'""",
    ["MASK", "FILTER"],
)

APPLY_POLICY_FUNCTIONS_SQL = f"""
    SELECT email, inspection_id, machine_id,
           if(bound, left(inspector_name, 1) || '***', inspector_name) AS inspector_name,
           inspection_time, result, if(bound, NULL, defect_count) AS defect_count,
           if(bound, NULL, notes) AS notes
    FROM quality_inspections,
         (SELECT email, email NOT IN ({_ADMINS}) AND email IN (
                     SELECT email FROM group_members WHERE group_name = 'account users') AS bound
          FROM ({_build_readers_sql(["analyst.one", "etl.bot", "steward"])}))
    WHERE NOT bound OR email = 'etl.bot@corp.example' OR result = 'pass'"""

GROUP_REMOVAL_IMPACT_SQL = f"""
    WITH memberships AS (
        SELECT DISTINCT email, group_name, email || chr(1) || group_name AS leaver
        FROM group_members),
    kept AS (
        WITH group_members AS (
            SELECT leaver AS email, principal AS group_name
            FROM memberships
            JOIN (SELECT email, unnest([email, group_name]) AS principal FROM main.group_members)
                USING (email)
            WHERE principal <> group_name OR principal = email)
        FROM ({EFFECTIVE_TABLE_ACCESS_SQL})),
    used AS (SELECT DISTINCT email, table_full_name, true AS was_used FROM ({USER_READS}))
    SELECT m.email, group_name, count(a.table_full_name) AS readable_tables,
           count(a.table_full_name) FILTER (kept.email IS NULL) AS lost_tables,
           count(was_used) FILTER (kept.email IS NULL) AS lost_used_tables
    FROM memberships m
    LEFT JOIN ({EFFECTIVE_TABLE_ACCESS_SQL}) a USING (email)
    LEFT JOIN used USING (email, table_full_name)
    LEFT JOIN kept ON kept.email = leaver AND kept.table_full_name = a.table_full_name
    GROUP BY m.email, group_name"""
