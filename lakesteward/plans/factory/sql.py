"""DuckDB SQL equivalents of the factory jobs with their default parameters."""


def _build_lake_report_sql(
    table: str, id_column: str, is_rejected: str, string_columns: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS input_rows,
               count(*) FILTER (rejected) AS rejected_rows,
               count(*) FILTER (NOT rejected) AS stored_rows,
               count(DISTINCT {id_column}) FILTER (NOT rejected) AS distinct_ids,
               coalesce(sum(length(concat({string_columns}))) FILTER (NOT rejected), 0)::BIGINT
                   AS text_length
        FROM (SELECT *, {is_rejected} AS rejected FROM {table})"""


def _build_load_report_sql(
    table: str, id_column: str, has_missing_value: str, is_too_long: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS input_rows,
               count(*) FILTER (fate = 'null') AS null_rejects,
               count(*) FILTER (fate = 'length') AS length_rejects,
               count(*) FILTER (fate = 'loaded') AS loaded_rows,
               count(DISTINCT {id_column}) FILTER (fate = 'loaded') AS distinct_ids
        FROM (SELECT *, CASE WHEN {has_missing_value} THEN 'null'
                             WHEN {is_too_long} THEN 'length' ELSE 'loaded' END AS fate
              FROM {table})"""


_INCOMPLETE_INSPECTION = "inspector_name IS NULL OR defect_count IS NULL"

PUBLISH_FACTORY_LAKE_SQL = " UNION ALL ".join(
    [
        _build_lake_report_sql(
            "sensors",
            "sensor_id",
            "false",
            "sensor_name, sensor_type, unit, location, installed_date",
        ),
        _build_lake_report_sql(
            "machines",
            "machine_id",
            "false",
            "machine_name, production_line, factory, status",
        ),
        _build_lake_report_sql(
            "quality_inspections",
            "inspection_id",
            _INCOMPLETE_INSPECTION,
            "inspector_name, result, notes",
        ),
    ]
)

LOAD_FACTORY_WAREHOUSE_SQL = " UNION ALL ".join(
    [
        _build_load_report_sql(
            "sensor_readings",
            "reading_id",
            "value IS NULL OR status IS NULL",
            "length(status) > 20",
        ),
        _build_load_report_sql(
            "production_events",
            "event_id",
            "false",
            "length(event_type) > 30 OR length(description) > 200",
        ),
        _build_load_report_sql(
            "quality_inspections",
            "inspection_id",
            _INCOMPLETE_INSPECTION,
            "length(inspector_name) > 50 OR length(result) > 20 OR length(notes) > 500",
        ),
    ]
)

UPSERT_SENSOR_READINGS_SQL = """
    FROM sensor_readings
    WHERE value IS NOT NULL AND length(status) <= 20
    QUALIFY 1 = row_number() OVER (
        PARTITION BY reading_id
        ORDER BY reading_time DESC, value DESC, status DESC, sensor_id DESC, machine_id DESC)"""

SENSOR_SUMMARY_SQL = """
    SELECT machine_id, count(*) FILTER (status = 'warning') AS sensor_warning_count,
           count(*) FILTER (status = 'critical') AS sensor_critical_count
    FROM sensor_readings GROUP BY machine_id"""

EVENT_SUMMARY_SQL = """
    SELECT machine_id, count(*) FILTER (event_type = 'error') AS error_event_count,
           sum(if(event_type = 'maintenance', duration_minutes, 0))::BIGINT
               AS total_maintenance_minutes
    FROM production_events GROUP BY machine_id"""

QUALITY_SUMMARY_SQL = """
    SELECT machine_id, count(*) AS total_inspection_count,
           count(*) FILTER (result = 'pass') AS passed_inspection_count,
           count(*) FILTER (result = 'fail') AS failed_inspection_count,
           sum(defect_count)::BIGINT AS total_defect_count
    FROM quality_inspections GROUP BY machine_id"""

MACHINE_HEALTH_SUMMARY_SQL = f"""
    SELECT machine_id, machine_name, production_line, factory, status AS machine_status,
           coalesce(COLUMNS('_count$|_minutes$'), 0),
           floor(1000 * q.passed_inspection_count / q.total_inspection_count + 0.5) / 10
               AS quality_pass_rate_pct
    FROM machines
    LEFT JOIN ({SENSOR_SUMMARY_SQL}) USING (machine_id)
    LEFT JOIN ({EVENT_SUMMARY_SQL}) USING (machine_id)
    LEFT JOIN ({QUALITY_SUMMARY_SQL}) q USING (machine_id)"""

MACHINES_BY_LINE_SQL = """
    SELECT factory, production_line, count(*) AS machines,
           row_number() OVER (ORDER BY factory, production_line) AS rank
    FROM machines GROUP BY factory, production_line"""

READING_STATS_SQL = """
    SELECT status, count(*) AS n,
           round(sum(value * 100)::BIGINT / nullif(count(value), 0)) / 100 AS avg_value,
           row_number() OVER (ORDER BY count(*) DESC, status) AS rank
    FROM sensor_readings GROUP BY status"""

CRITICAL_READINGS_SQL = """
    SELECT machine_id, count(*) AS critical_count
    FROM sensor_readings WHERE status = 'critical' GROUP BY machine_id"""

MACHINE_DOWNTIME_SQL = f"""
    SELECT machine_id, total_maintenance_minutes AS maintenance_min,
           error_event_count AS error_events,
           row_number() OVER (
               ORDER BY error_event_count DESC, total_maintenance_minutes DESC, machine_id) AS rank
    FROM ({EVENT_SUMMARY_SQL})"""

MACHINES_BY_SEVERITY_SQL = f"""
    SELECT row_number() OVER (
               ORDER BY sensor_critical_count DESC, error_event_count DESC, machine_id) AS rank, *
    FROM ({MACHINE_HEALTH_SUMMARY_SQL})"""

LOWEST_PASS_RATE_SQL = f"""
    SELECT row_number() OVER (ORDER BY quality_pass_rate_pct, machine_id) AS rank,
           machine_id, machine_name, factory, quality_pass_rate_pct, failed_inspection_count
    FROM ({MACHINE_HEALTH_SUMMARY_SQL})
    WHERE total_inspection_count > 0
    QUALIFY rank <= 5"""

CRITICALS_BY_FACTORY_SQL = f"""
    SELECT factory, sum(sensor_critical_count)::BIGINT AS criticals,
           row_number() OVER (ORDER BY sum(sensor_critical_count) DESC, factory) AS rank
    FROM ({MACHINE_HEALTH_SUMMARY_SQL}) GROUP BY factory"""

LONGEST_MAINTENANCE_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_maintenance_minutes DESC, machine_id) AS rank,
           machine_id, machine_name, factory, total_maintenance_minutes
    FROM ({MACHINE_HEALTH_SUMMARY_SQL})
    QUALIFY rank <= 10"""

AT_RISK_MACHINES_SQL = f"""
    SELECT machine_id, machine_name, factory, error_event_count, quality_pass_rate_pct
    FROM ({MACHINE_HEALTH_SUMMARY_SQL})
    WHERE error_event_count >= 3 AND quality_pass_rate_pct <= 70"""

CLASSIFY_READINGS_SQL = """
    WITH limits (sensor_type, low, high, top) AS (
        VALUES ('temperature', 60, 85, 95), ('pressure', 1, 4, 4.5), ('vibration', 0.5, 7, 9),
               ('humidity', 30, 70, 75), ('rotation', 1000, 4000, 4500))
    SELECT reading_id, sensor_id, sensor_type, value, status,
           CASE WHEN sensor_type = 'flow_rate' THEN
                    CASE WHEN value < 5 THEN 'critical' WHEN value < 10 THEN 'warning'
                         WHEN value <= 30 THEN 'normal' WHEN value > 30 THEN 'out_of_range' END
                WHEN value < low THEN 'out_of_range' WHEN value <= high THEN 'normal'
                WHEN value <= top THEN 'warning' WHEN value > top THEN 'critical'
           END AS derived_status,
           status = derived_status AS agrees
    FROM sensor_readings LEFT JOIN sensors USING (sensor_id) LEFT JOIN limits USING (sensor_type)"""

READINGS_BEFORE_ERRORS_SQL = """
    SELECT e.*, count(r.reading_id) AS reading_count,
           count(*) FILTER (status = 'warning') AS warning_count,
           count(*) FILTER (status = 'critical') AS critical_count,
           max(reading_time) FILTER (status = 'critical') AS last_critical_time
    FROM (SELECT DISTINCT event_id, machine_id, event_time
          FROM production_events WHERE event_type = 'error') e
    LEFT JOIN sensor_readings r
        ON r.machine_id = e.machine_id
        AND reading_time >= event_time - INTERVAL 24 HOUR AND reading_time < event_time
    GROUP BY ALL"""

MACHINE_RUN_TIME_SQL = """
    WITH switches AS (
        SELECT DISTINCT machine_id, event_time, event_type
        FROM production_events WHERE event_type IN ('start', 'stop')),
    paired AS (
        SELECT *, CASE WHEN event_type = 'start' AND lead(event_type) OVER turns = 'stop'
                       THEN epoch_us(lead(event_time) OVER turns) - epoch_us(event_time) END AS run
        FROM switches
        WINDOW turns AS (PARTITION BY machine_id ORDER BY event_time, event_type DESC))
    SELECT machine_id, count(run) AS run_count, coalesce(sum(run), 0) / 60000000 AS run_minutes,
           count(*) FILTER (event_type = 'start') - count(run) AS unmatched_starts,
           count(*) FILTER (event_type = 'stop') - count(run) AS unmatched_stops
    FROM paired GROUP BY machine_id"""

_MACHINE_REPORTS = {
    "machines_by_severity": MACHINES_BY_SEVERITY_SQL,
    "lowest_pass_rate": LOWEST_PASS_RATE_SQL,
    "longest_maintenance": LONGEST_MAINTENANCE_SQL,
    "at_risk_machines": f"SELECT *, NULL AS rank FROM ({AT_RISK_MACHINES_SQL})",
}

_REPORTED_MACHINES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, rank, machine_id FROM ({sql})"
    for name, sql in _MACHINE_REPORTS.items()
)

FACTORY_ANALYTICS_RUN_SQL = f"""
    WITH sensor_readings AS (
        FROM main.sensor_readings WHERE value IS NOT NULL AND length(status) <= 20),
    production_events AS (
        FROM main.production_events
        WHERE length(event_type) <= 30 AND coalesce(length(description), 0) <= 200),
    quality_inspections AS (
        FROM main.quality_inspections
        WHERE defect_count IS NOT NULL AND length(inspector_name) <= 50 AND length(result) <= 20
          AND coalesce(length(notes), 0) <= 500)
    SELECT report, rank, machine_id, factory, sensor_critical_count, error_event_count,
           total_maintenance_minutes, total_inspection_count, quality_pass_rate_pct
    FROM ({_REPORTED_MACHINES}) JOIN ({MACHINE_HEALTH_SUMMARY_SQL}) USING (machine_id)
    UNION ALL BY NAME
    SELECT 'criticals_by_factory' AS report, rank, factory, criticals AS sensor_critical_count
    FROM ({CRITICALS_BY_FACTORY_SQL})"""
