"""DuckDB reference queries for the data quality jobs, using their default parameters."""

from lakesteward.plans.quality.rules import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count = 0 AS passed
        FROM {table}"""
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key[0]}::BIGINT AS key_id,
               {key[1] if len(key) > 1 else "NULL"}::INT AS line_number, count(*) AS row_count,
               count(DISTINCT whole_row) AS distinct_rows,
               if({key[0]} IS NULL OR {key[-1]} IS NULL, 'null_key', 'repeated') AS problem
        FROM {table} whole_row
        GROUP BY {", ".join(key)}
        HAVING row_count > 1 OR problem = 'null_key'"""
    for table, key in PRIMARY_KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column,
               '{fk.parent_table}' AS parent_table, count(*) AS child_rows,
               count(*) - count(id) AS null_rows, count(orphan) AS orphan_rows,
               count(DISTINCT orphan) AS orphan_keys, min(orphan)::BIGINT AS min_orphan_key
        FROM (SELECT c.{fk.child_column} AS id,
                     CASE WHEN p.{fk.parent_column} IS NULL THEN id END AS orphan
              FROM {fk.child_table} c
              LEFT JOIN {fk.parent_table} p ON p.{fk.parent_column} = c.{fk.child_column})"""
    for fk in FOREIGN_KEYS
)

_VIOLATIONS = (
    ("order_status", "orders", "o_orderstatus NOT IN ('O', 'F', 'P')"),
    (
        "discount_range",
        "lineitem",
        "l_discount < 0 OR l_discount > 0.1 OR isnan(l_discount)",
    ),
    (
        "reading_status",
        "sensor_readings",
        "status NOT IN ('normal', 'warning', 'critical')",
    ),
    (
        "event_type",
        "production_events",
        "event_type NOT IN ('start', 'stop', 'maintenance', 'error', 'calibration')",
    ),
    (
        "instant_duration",
        "production_events",
        "event_type IN ('start', 'stop') AND duration_minutes IS NOT NULL",
    ),
    (
        "inspection_result",
        "quality_inspections",
        "result NOT IN ('pass', 'fail', 'warning')",
    ),
    ("pass_defects", "quality_inspections", "result = 'pass' AND defect_count <> 0"),
)

CHECK_VALUE_RULES_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, '{table}' AS table_name, count(*) AS row_count,
               count(*) FILTER ({violation}) AS violation_count, violation_count = 0 AS passed
        FROM {table}""" for rule, table, violation in _VIOLATIONS
)
