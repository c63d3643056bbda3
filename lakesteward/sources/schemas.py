"""Declared schemas of the factory and governance tables.

The order tables are intentionally omitted: their schemas are inferred from their files.
"""

DECLARED_SCHEMAS = {
    "machines": """
        machine_id bigint, machine_name string, production_line string, factory string,
        status string""",
    "sensors": """
        sensor_id bigint, sensor_name string, sensor_type string, unit string, location string,
        installed_date string""",
    "sensor_readings": """
        reading_id bigint, sensor_id bigint, machine_id bigint, reading_time timestamp_ntz,
        value decimal(10,2), status string""",
    "production_events": """
        event_id bigint, machine_id bigint, event_type string, event_time timestamp_ntz,
        duration_minutes int, description string""",
    "quality_inspections": """
        inspection_id bigint, machine_id bigint, inspector_name string,
        inspection_time timestamp_ntz, result string, defect_count int, notes string""",
    "group_members": "email string, group_name string",
    "catalog_tables": """
        table_catalog string, table_schema string, table_name string, table_type string,
        data_format string, table_owner string, schema_owner string, catalog_owner string,
        certified boolean, comment string, share_names array<string>,
        table_columns array<struct<column_name: string, data_type: string, comment: string>>""",
    "asset_tags": """
        catalog_name string, schema_name string, table_name string, column_name string,
        tag_name string, tag_value string""",
    "access_policies": """
        policy_id bigint, policy_name string, scope_name string, policy_type string,
        tag_name string, tag_value string, to_principals array<string>,
        except_principals array<string>, function_name string""",
    "grant_log": """
        seq bigint, event_time timestamp_ntz, operation string, principal string,
        privilege string, securable_type string, securable string""",
    "lineage_log": """
        source_table_full_name string, target_table_full_name string, event_time timestamp_ntz,
        source_column_name string, target_column_name string, job_name string""",
    "audit_log": """
        event_id bigint, event_time timestamp_ntz, event_date date,
        user_identity struct<email: string>, service_name string, action_name string,
        request_params map<string, string>""",
}
