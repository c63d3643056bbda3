"""DuckDB SQL equivalents of the audit jobs, using their default parameters."""

TABLE_READS = """
    SELECT event_id, event_time, event_date, user_identity.email AS email,
           request_params['full_name_arg'] AS table_full_name
    FROM audit_log WHERE action_name = 'getTable' AND table_full_name IS NOT NULL"""

USER_READS = f"SELECT DISTINCT * FROM ({TABLE_READS}) WHERE email IS NOT NULL"

_RECENCY_RANK = "row_number() OVER (ORDER BY event_time DESC, event_id DESC) AS rank"

RECENT_USER_ACTIONS_SQL = f"""
    SELECT {_RECENCY_RANK}, event_id, event_time, user_identity.email AS user, service_name,
           action_name,
           CASE WHEN a.request_params IS NOT NULL THEN coalesce(array_to_string(
               [concat(k, '=', a.request_params[k]) FOR k IN list_sort(map_keys(a.request_params))],
               ';'), '') END AS request_params
    FROM audit_log a
    WHERE user_identity.email = 'etl.bot@corp.example' AND event_date >= '2025-03-29'
    QUALIFY rank <= 50"""

RECENT_CATALOG_ACTIONS_SQL = f"""
    SELECT {_RECENCY_RANK}, event_id, event_time, user_identity.email AS user, action_name,
           request_params['full_name_arg'] AS object
    FROM audit_log
    WHERE event_date >= '2025-03-29' AND service_name = 'catalog'
      AND action_name IN ('createTable', 'generateTemporaryTableCredential', 'updatePermissions',
                          'createShare', 'updateShare', 'createRecipient', 'getTable')
    QUALIFY rank <= 50"""

TABLE_ACCESS_COUNTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, table_full_name, email) AS rank,
           table_full_name AS object, email AS accessed_by, count(*) AS access_count
    FROM ({TABLE_READS})
    WHERE event_date >= '2025-03-23' AND table_full_name LIKE 'main.sales_hub%'
    GROUP BY table_full_name, email
    QUALIFY rank <= 50"""

SIGNAL_EVENTS = """
    SELECT *, CASE action_name WHEN 'getTable' THEN 'sensitive_read'
                               WHEN 'createShare' THEN 'share_created'
                               ELSE 'permission_change' END AS signal
    FROM audit_log
    WHERE action_name IN ('updatePermissions', 'createShare')
       OR action_name = 'getTable' AND request_params['full_name_arg'] IN (
              SELECT concat_ws('.', catalog_name, schema_name, table_name) FROM asset_tags
              WHERE tag_name = 'sensitivity' AND tag_value = 'confidential')"""

AUDIT_SIGNALS_SQL = f"""
    SELECT event_date, signal, count(*) AS event_count,
           count(DISTINCT user_identity.email) AS user_count, count(*) > 100 AS alert
    FROM ({SIGNAL_EVENTS}) GROUP BY event_date, signal"""

UNUSUAL_ACCESS_DAYS_SQL = f"""
    SELECT *, median(table_count) OVER (PARTITION BY email) AS usual_count
    FROM (SELECT email, event_date, count(DISTINCT table_full_name) AS table_count
          FROM ({USER_READS}) GROUP BY ALL)
    QUALIFY table_count >= 10 AND table_count > 3 * usual_count"""


def _build_top_three_sql(counts_sql: str, order_by: str) -> str:
    return f"""
        SELECT table_full_name,
               row_number() OVER (PARTITION BY table_full_name ORDER BY {order_by}) AS rank,
               * EXCLUDE (table_full_name)
        FROM ({counts_sql}) WHERE table_full_name IS NOT NULL
        QUALIFY rank <= 3"""


FREQUENT_TABLE_USERS_SQL = _build_top_three_sql(
    f"""SELECT table_full_name, email, count(*) AS read_count, max(event_time) AS last_read
        FROM ({USER_READS}) GROUP BY ALL""",
    "read_count DESC, email",
)

FREQUENT_TABLE_QUERIES_SQL = _build_top_three_sql(
    r"""SELECT request_params['table_full_name'] AS table_full_name,
               translate(
                   trim(regexp_replace(request_params['statement_text'], '[ \t\r\n]+', ' ', 'g'),
                        ' '),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS statement,
               count(DISTINCT event_id) AS run_count,
               count(DISTINCT user_identity.email) AS user_count
        FROM audit_log WHERE action_name = 'submitQuery' AND statement <> '' GROUP BY ALL""",
    "run_count DESC, statement",
)

FREQUENT_JOIN_COLUMNS_SQL = _build_top_three_sql(
    """SELECT request_params['table_full_name'] AS table_full_name,
              trim(piece, ' ') AS column_name, count(DISTINCT event_id) AS join_count
       FROM (SELECT *, unnest(string_split(request_params['join_columns'], ',')) AS piece
             FROM audit_log WHERE action_name = 'submitQuery')
       WHERE column_name <> '' GROUP BY ALL""",
    "join_count DESC, column_name",
)
