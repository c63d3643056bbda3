"""DuckDB reference queries for the streaming jobs' final output with default parameters."""

from lakesteward.plans.audit.sql import AUDIT_SIGNALS_SQL, SIGNAL_EVENTS
from lakesteward.plans.factory.sql import MACHINE_HEALTH_SUMMARY_SQL

INGEST_AUDIT_STREAM_SQL = """
    SELECT DISTINCT ON (event_id) event_id, event_time, event_date, user_identity.email AS email,
           service_name, action_name,
           coalesce(request_params['full_name_arg'], request_params['table_full_name'])
               AS object_name
    FROM audit_log"""

AUDIT_SIGNALS_STREAM_SQL = f"SELECT * EXCLUDE (user_count) FROM ({AUDIT_SIGNALS_SQL})"

# Assumes no row arrives behind the watermark, e.g. when all rows arrive in one micro-batch.
HOURLY_SIGNALS_STREAM_SQL = f"""
    SELECT date_trunc('hour', event_time) AS hour_start, signal,
           if(hour_start + INTERVAL 90 MINUTE <= max(max(event_time)) OVER (), 'closed', 'open')
               AS status,
           count(*) AS event_count, count(*) > 25 AS alert
    FROM ({SIGNAL_EVENTS})
    GROUP BY hour_start, signal"""

AUDIT_SESSIONS_STREAM_SQL = """
    WITH events AS (
        SELECT user_identity.email AS email, event_time, action_name,
               event_time > INTERVAL 30 MINUTE + lag(event_time) OVER (
                   PARTITION BY user_identity.email ORDER BY event_time) AS after_gap
        FROM audit_log WHERE email IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY email ORDER BY event_time) AS gaps
        FROM events)
    SELECT email, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS event_count, count(*) FILTER (action_name = 'getTable') AS read_count
    FROM numbered GROUP BY email, gaps"""

CURRENT_GRANTS_STREAM_SQL = """
    SELECT g.*, max(seq) AS last_seq, arg_max(operation, seq) AS last_operation,
           arg_max(operation, seq) = 'GRANT' AS in_force
    FROM (SELECT DISTINCT principal, privilege, securable_type, securable
          FROM grant_log WHERE operation = 'GRANT' AND privilege IS NOT NULL) g
    JOIN grant_log e USING (principal, securable_type, securable)
    WHERE operation = 'REVOKE ALL' OR operation IN ('GRANT', 'REVOKE') AND e.privilege = g.privilege
    GROUP BY ALL"""

LINEAGE_EDGES_STREAM_SQL = """
    SELECT source_table_full_name, target_table_full_name, min(event_time) AS first_seen,
           max(event_time) AS last_seen,
           first(job_name ORDER BY event_time DESC, job_name DESC) AS last_job
    FROM lineage_log
    WHERE source_table_full_name IS NOT NULL AND target_table_full_name IS NOT NULL
    GROUP BY ALL"""

MACHINE_HEALTH_STREAM_SQL = f"""
    SELECT * EXCLUDE (machine_name, production_line, factory, machine_status)
    FROM ({MACHINE_HEALTH_SUMMARY_SQL})"""

CRITICAL_ALERTS_STREAM_SQL = """
    SELECT machine_id, time_bucket(INTERVAL 6 HOUR, reading_time) - to_hours(back) AS window_start,
           factory, count(*) AS critical_count, max(reading_time) AS last_critical_time
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM sensor_readings WHERE status = 'critical')
    LEFT JOIN machines USING (machine_id)
    GROUP BY ALL
    HAVING count(*) >= 3"""
