"""DuckDB SQL equivalents of the catalog jobs with their default parameters."""

from lakesteward.plans.shared_sql import COLUMNS, ACTIVE_GRANTS, TABLES, TAGS

_ALLOWED_TAG_VALUES = """
    (VALUES ('sensitivity', ['confidential', 'internal', 'public']),
            ('domain', ['procurement', 'sales']),
            ('layer', ['master', 'transaction', 'analytics'])) governed (tag_name, allowed)"""

_IS_FORBIDDEN = (
    "allowed IS NOT NULL AND NOT coalesce(list_contains(allowed, tag_value), false)"
)

DISCOVERY_DIRECTORY_SQL = f"""
    SELECT table_catalog, table_schema, table_name, comment, table_owner, certified,
           coalesce((SELECT string_agg(concat(tag_name, '=', tag_value), ';' ORDER BY tag_name)
                     FROM ({TAGS}) g
                     WHERE g.table_full_name = t.table_full_name AND column_name IS NULL), '')
               AS table_tags,
           coalesce((SELECT string_agg(concat(column_name, '.', tag_name, '=', tag_value), ';'
                                       ORDER BY column_name, tag_name)
                     FROM ({TAGS}) g
                     WHERE g.table_full_name = t.table_full_name AND column_name IS NOT NULL), '')
               AS column_tags,
           coalesce(len(table_columns), 0) AS column_count
    FROM ({TABLES}) t"""

LIST_TABLES_SQL = (
    "SELECT table_catalog, table_schema, table_name, comment FROM catalog_tables"
)

LIST_TABLE_TAGS_SQL = f"""
    SELECT table_full_name, tag_name, tag_value FROM ({TAGS}) WHERE column_name IS NULL"""

FIND_COLUMNS_SQL = f"""
    SELECT * EXCLUDE (table_full_name) FROM ({COLUMNS})
    WHERE column_name IN ('p_partkey', 'l_partkey')"""

COLUMN_TAG_INVENTORY_SQL = f"""
    SELECT table_full_name, column_name, tag_name, tag_value, confidential, table_owner, data_type
    FROM ({TAGS})
    LEFT JOIN ({TABLES}) USING (table_full_name)
    LEFT JOIN ({COLUMNS}) USING (table_full_name, column_name)
    WHERE column_name IS NOT NULL"""

SEARCH_BY_TAG_SQL = f"""
    SELECT table_full_name, table_type, table_owner, certified, tag_value
    FROM ({TAGS}) JOIN ({TABLES}) USING (table_full_name)
    WHERE column_name IS NULL AND tag_name = 'domain' AND tag_value = 'procurement'"""

SEARCH_ASSETS_SQL = f"""
    SELECT table_full_name, table_type, table_owner, certified, comment
    FROM ({TABLES}) WHERE regexp_matches(table_name, '[Oo][Rr][Dd][Ee][Rr][Ss]')"""

LOCATE_SOURCE_SCHEMAS_SQL = """
    SELECT table_catalog,
           first(table_schema ORDER BY ends_with(table_schema, 'factory_master') DESC, table_schema)
               AS lake_schema,
           coalesce(
               first(table_schema ORDER BY table_name = 'sensor_readings' DESC, table_schema)
                   FILTER (table_schema NOT IN ('information_schema', 'public', 'catalog_history')
                           AND NOT starts_with(table_schema, 'pg_')),
               'public') AS warehouse_schema
    FROM catalog_tables
    WHERE table_catalog IN (SELECT table_catalog FROM catalog_tables WHERE table_type = 'FOREIGN')
    GROUP BY table_catalog"""

TAG_USAGE_SQL = f"""
    SELECT tag_name, count(table_name) - count(column_name) AS table_uses,
           count(column_name) AS column_uses, count(table_name) AS total_uses,
           count(table_name) FILTER ({_IS_FORBIDDEN}) AS invalid_uses
    FROM {_ALLOWED_TAG_VALUES} LEFT JOIN asset_tags USING (tag_name)
    GROUP BY tag_name"""

_VALIDATED_REQUESTS = f"""
    SELECT requests.*,
           CASE WHEN table_full_name IS NULL OR tag_name IS NULL
                     OR coalesce(operation, '') NOT IN ('SET', 'UNSET') THEN 'malformed'
                WHEN operation = 'SET' AND {_IS_FORBIDDEN} THEN 'value_not_allowed'
                ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT event_id, event_time, request_params['full_name_arg'] AS table_full_name,
                 request_params['column_name'] AS column_name,
                 request_params['operation'] AS operation, request_params['tag_name'] AS tag_name,
                 request_params['tag_value'] AS tag_value
          FROM audit_log WHERE action_name = 'requestTagChange') requests
    LEFT JOIN {_ALLOWED_TAG_VALUES} USING (tag_name)"""

VALIDATE_TAG_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (event_time) FROM ({_VALIDATED_REQUESTS})"
)

MERGE_TAG_CHANGES_SQL = f"""
    SELECT table_full_name, column_name, tag_name, tag_value,
           tag_name IN ('sensitivity', 'domain', 'layer') AS governed, event_id AS last_event_id
    FROM (SELECT *, 'SET' AS operation FROM ({TAGS})
          UNION ALL BY NAME
          FROM ({_VALIDATED_REQUESTS}) WHERE verdict = 'accepted')
    QUALIFY operation = 'SET' AND 1 = row_number() OVER (
        PARTITION BY table_full_name, column_name, tag_name
        ORDER BY event_time DESC, event_id DESC)"""

SCHEMA_INVENTORY_SQL = """
    SELECT table_schema, table_type, data_format, count(*) AS object_count,
           sum(count(*)) OVER (PARTITION BY table_schema)::BIGINT AS schema_total
    FROM catalog_tables WHERE table_catalog = 'main' AND starts_with(table_schema, 'ws_')
    GROUP BY table_schema, table_type, data_format"""

USER_NAMESPACES_SQL = r"""
    WITH cores AS (
        SELECT DISTINCT email, lower(trim(
            regexp_replace(split_part(email, '@', 1), '[^A-Za-z0-9]+', '_', 'g'), '_')) AS core
        FROM group_members),
    names AS (
        SELECT email, 'ws_' || left(
            regexp_replace(if(core = '', 'shared', core), '^([0-9])', 'u\1'), 40) AS schema_name
        FROM cores)
    SELECT *, count(*) OVER (PARTITION BY schema_name) AS user_count, user_count > 1 AS collides
    FROM names"""

_IS_DESCRIBED = r"coalesce(regexp_matches(comment, '[^ \t\r\n]'), false)"

DOCUMENTATION_COVERAGE_SQL = f"""
    SELECT table_catalog, table_schema, count(*) FILTER (is_table) AS table_count,
           count(*) FILTER (is_table AND {_IS_DESCRIBED}) AS described_tables,
           count(*) FILTER (NOT is_table) AS column_count,
           count(*) FILTER (NOT is_table AND {_IS_DESCRIBED}) AS described_columns,
           count(*) FILTER (certified AND NOT {_IS_DESCRIBED}) AS certified_undescribed,
           described_columns / nullif(column_count, 0) AS column_coverage
    FROM (SELECT *, true AS is_table FROM catalog_tables
          UNION ALL BY NAME
          SELECT *, false AS is_table FROM ({COLUMNS}))
    GROUP BY table_catalog, table_schema"""

UNUSED_TABLES_SQL = f"""
    WITH uses (table_full_name, event_time) AS (
        SELECT request_params['full_name_arg'], event_time FROM audit_log
        WHERE action_name = 'getTable'
        UNION ALL
        SELECT request_params['table_full_name'], event_time FROM audit_log
        UNION ALL
        SELECT source_table_full_name, event_time FROM lineage_log
        WHERE source_table_full_name IS DISTINCT FROM target_table_full_name)
    SELECT table_full_name, table_owner, certified, max(event_time) AS last_used
    FROM ({TABLES}) LEFT JOIN uses USING (table_full_name)
    WHERE NOT is_shared
    GROUP BY ALL
    HAVING coalesce(max(event_time) < '2025-03-23', true)"""

DANGLING_METADATA_SQL = f"""
    WITH objects AS (SELECT unnest(scopes) FROM ({TABLES})),
    principals AS (SELECT unnest([email, group_name]) FROM group_members),
    grants AS ({ACTIVE_GRANTS}),
    findings (problem, missing_name) AS (
        SELECT 'tag_table', table_full_name FROM ({TAGS})
        WHERE table_full_name NOT IN (FROM objects)
        UNION ALL
        SELECT 'tag_column', table_full_name || '.' || column_name
        FROM ({TAGS}) ANTI JOIN ({COLUMNS}) USING (table_full_name, column_name)
        WHERE column_name IS NOT NULL AND table_full_name IN (FROM objects)
        UNION ALL
        SELECT 'policy_scope', scope_name FROM access_policies
        WHERE scope_name NOT IN (FROM objects)
        UNION ALL
        SELECT 'grant_object', securable FROM grants
        WHERE securable_type IN ('CATALOG', 'SCHEMA', 'TABLE') AND securable NOT IN (FROM objects)
        UNION ALL
        SELECT 'grant_principal', principal FROM grants
        WHERE securable_type <> 'SHARE' AND principal NOT IN (FROM principals)
        UNION ALL
        SELECT 'owner', holder
        FROM (SELECT unnest(list_distinct([table_owner, schema_owner, catalog_owner])) AS holder
              FROM catalog_tables)
        WHERE holder NOT IN (FROM principals))
    SELECT *, count(*) AS reference_count FROM findings GROUP BY ALL"""

TEARDOWN_PLAN_SQL = f"""
    WITH steps (step, action, object_name, detail, outside_dependents) AS (
        SELECT 1, 'drop policy', scope_name, policy_name || ' (' || policy_id || ')', NULL
        FROM access_policies
        UNION
        SELECT 2, 'revoke', securable, privilege || ' from ' || principal, NULL
        FROM ({ACTIVE_GRANTS}) WHERE securable_type IN ('SCHEMA', 'TABLE')
        UNION
        SELECT 3, 'unshare', table_full_name, share_name, NULL
        FROM (SELECT *, unnest(share_names) AS share_name FROM ({TABLES}))
        WHERE share_name IS NOT NULL
        UNION
        SELECT 4, 'drop table', table_full_name,
               if(table_type = 'MANAGED', 'deletes data', 'keeps data'),
               (SELECT count(DISTINCT target_table_full_name) FROM lineage_log
                WHERE source_table_full_name = table_full_name
                  AND NOT starts_with(target_table_full_name, 'main.ws_'))
        FROM ({TABLES})
        UNION
        SELECT 5, 'drop schema', scopes[2], NULL, NULL FROM ({TABLES}))
    SELECT 'main.' || split_part(object_name, '.', 2) AS schema_full_name, *
    FROM steps WHERE starts_with(object_name, 'main.ws_')"""

GOVERNED_TAG_LIFECYCLE_SQL = f"""
    WITH definitions AS (
        SELECT stage, tag_name,
               CASE WHEN tag_name = 'domain' AND stage = 'dropped' THEN NULL
                    WHEN tag_name = 'sensitivity' AND stage <> 'defined'
                    THEN ['confidential', 'public', 'secret'] ELSE allowed END AS allowed
        FROM {_ALLOWED_TAG_VALUES} FULL JOIN (SELECT DISTINCT tag_name FROM asset_tags) USING (tag_name),
             (SELECT unnest(['defined', 'altered', 'dropped']) AS stage))
    SELECT stage, tag_name, allowed IS NOT NULL AS governed,
           (SELECT count(*) FROM asset_tags t WHERE t.tag_name = d.tag_name) AS uses,
           (SELECT count(*) FROM asset_tags t WHERE t.tag_name = d.tag_name AND {_IS_FORBIDDEN})
               AS invalid_uses,
           (SELECT count(*) FROM ({_VALIDATED_REQUESTS}) r
            WHERE r.tag_name = d.tag_name AND operation = 'SET' AND verdict <> 'malformed'
              AND {_IS_FORBIDDEN}) AS refused_requests,
           (SELECT count(*) FROM access_policies p
            WHERE p.tag_name = d.tag_name AND list_contains(allowed, tag_value)) AS usable_policies,
           (SELECT count(*) FROM ({ACTIVE_GRANTS})
            WHERE securable = d.tag_name AND securable_type = 'TAG' AND privilege = 'ASSIGN'
              AND allowed IS NOT NULL) AS assigners
    FROM definitions d"""
