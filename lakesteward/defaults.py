"""Site defaults: the names and dates that jobs use unless the caller overrides them.

Jobs never read the system clock or the current user, so reruns are deterministic.
"""

from datetime import date, datetime

CATALOG = "main"
SALES_SCHEMA = "main.sales_hub"
CUSTOMER_TABLE = f"{SALES_SCHEMA}.customer"
SUPPLIER_TABLE = f"{SALES_SCHEMA}.supplier"
ORDER_SUMMARY_TABLE = f"{SALES_SCHEMA}.order_analysis_summary"
INSPECTIONS_TABLE = "warehouse.factory.quality_inspections"

PERSONAL_SCHEMA_PREFIX = "ws_"
TEAM_PREFIX = "team_"

ANALYST = "analyst.one@corp.example"
STEWARD = "steward@corp.example"
SCHEMA_OWNER = "hub.owner@corp.example"
OPERATOR = "operator@corp.example"
SERVICE_USER = "etl.bot@corp.example"
VISITOR = "visitor@corp.example"
CUSTOMER_READERS = (ANALYST, STEWARD, SCHEMA_OWNER, SERVICE_USER, VISITOR)
ALL_USERS_GROUP = "account users"
RECIPIENT = "partner_alpha"

SIGNAL_THRESHOLD = 100

# A machine is at risk if its error count >= ERROR_COUNT_THRESHOLD and pass rate <= LOW_PASS_RATE.
ERROR_COUNT_THRESHOLD = 3
LOW_PASS_RATE = 70.0

REPORT_DATE = date(2025, 3, 30)
RECENT_SINCE = date(2025, 3, 23)
NEW_ORDERS_SINCE = datetime(2000, 7, 1)
SCORE_INSPECTIONS_SINCE = datetime(2025, 3, 22)
BACKFILL_CUTOFFS = (datetime(2025, 3, 16),)
