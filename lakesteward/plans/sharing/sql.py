"""DuckDB reference queries for the sharing jobs, using their default parameters."""

from lakesteward.plans.orders.model import ORDER_TABLES
from lakesteward.plans.orders.sql import EXACT_SUMMARY
from lakesteward.plans.shared_sql import (
    POLICY_BOUND_COLUMNS,
    ACTIVE_GRANTS,
    TABLES,
    TAGS,
)

SHARE_ENTITLEMENTS_SQL = f"""
    SELECT DISTINCT share_name, table_full_name, principal AS recipient, granted_at
    FROM (SELECT table_full_name, unnest(share_names) AS share_name FROM ({TABLES}))
    LEFT JOIN ({ACTIVE_GRANTS})
        ON securable = share_name AND securable_type = 'SHARE' AND privilege = 'SELECT'
    WHERE share_name IS NOT NULL"""

SHARED_CONFIDENTIAL_TABLES_SQL = f"""
    SELECT share_name, recipient, granted_at, table_full_name, count(*) AS confidential_columns,
           bool_or(table_full_name IN (SELECT table_full_name FROM ({POLICY_BOUND_COLUMNS})))
               AS is_protected
    FROM ({SHARE_ENTITLEMENTS_SQL}) JOIN ({TAGS}) USING (table_full_name)
    WHERE recipient IS NOT NULL AND confidential AND column_name IS NOT NULL
    GROUP BY ALL"""

_CONTENTS = {name: name for name in ORDER_TABLES} | {
    "order_analysis_summary": f"({EXACT_SUMMARY})"
}

_SIZES = " UNION ALL ".join(
    f"SELECT 'main.sales_hub.{name}' AS table_full_name, count(*) AS size FROM {relation}"
    for name, relation in _CONTENTS.items()
)

EXPORT_RECIPIENT_SHARE_SQL = f"""
    SELECT DISTINCT table_full_name,
           CASE WHEN policy_id IS NOT NULL THEN 'refused'
                WHEN size IS NOT NULL THEN 'exported' ELSE 'no_data' END AS outcome,
           CASE WHEN policy_id IS NULL THEN size END AS row_count
    FROM ({SHARE_ENTITLEMENTS_SQL})
    LEFT JOIN ({POLICY_BOUND_COLUMNS}) USING (table_full_name)
    LEFT JOIN ({_SIZES}) USING (table_full_name)
    WHERE recipient = 'partner_alpha'"""
