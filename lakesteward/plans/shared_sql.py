"""DuckDB subqueries shared by the reference queries of several domains."""

TABLES = """
    SELECT *, concat_ws('.', table_catalog, table_schema, table_name) AS table_full_name,
           [table_catalog, table_catalog || '.' || table_schema, table_full_name] AS scopes,
           coalesce(list_count(share_names), 0) > 0 AS is_shared
    FROM catalog_tables"""

TABLE_SCOPES = f"""
    SELECT table_full_name, unnest(['CATALOG', 'SCHEMA', 'TABLE']) AS securable_type,
           unnest(scopes) AS securable, unnest([catalog_owner, schema_owner, table_owner]) AS holder
    FROM ({TABLES})"""

COLUMNS = f"""
    SELECT table_catalog, table_schema, table_name, table_full_name,
           unnest(table_columns, recursive := true)
    FROM ({TABLES})"""

TAGS = """
    SELECT concat_ws('.', catalog_name, schema_name, table_name) AS table_full_name, column_name,
           tag_name, tag_value,
           [catalog_name, catalog_name || '.' || schema_name, table_full_name] AS tag_scopes,
           coalesce(tag_name = 'sensitivity' AND tag_value = 'confidential', false) AS confidential
    FROM asset_tags"""

ACTIVE_GRANTS = """
    SELECT DISTINCT principal, privilege, securable_type, securable, seq, event_time AS granted_at
    FROM grant_log g
    WHERE operation = 'GRANT' AND privilege IS NOT NULL AND NOT EXISTS (
        FROM grant_log later
        WHERE later.seq > g.seq AND later.principal = g.principal
          AND later.securable_type = g.securable_type AND later.securable = g.securable
          AND (later.operation = 'REVOKE ALL'
               OR later.operation IN ('GRANT', 'REVOKE') AND later.privilege = g.privilege))"""

POLICY_BOUND_COLUMNS = f"""
    SELECT p.*, table_full_name, column_name
    FROM access_policies p
    JOIN (SELECT *, unnest(tag_scopes) AS scope_name FROM ({TAGS}) WHERE column_name IS NOT NULL)
        USING (scope_name, tag_name, tag_value)"""
