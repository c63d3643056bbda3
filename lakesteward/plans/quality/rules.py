"""Data quality constraints for the order and factory tables."""

from lakesteward.operators.constraints import ValueRule
from lakesteward.plans.factory import model as factory
from lakesteward.plans.orders import model as orders

REQUIRED_COLUMNS = {
    **orders.PRIMARY_KEYS,
    "sensor_readings": ("value", "status"),
    "quality_inspections": ("inspector_name", "defect_count"),
}

PRIMARY_KEYS = {**orders.PRIMARY_KEYS, **factory.PRIMARY_KEYS}

FOREIGN_KEYS = (*orders.FOREIGN_KEYS, *factory.FOREIGN_KEYS)

# Value constraints documented in the column descriptions.
VALUE_RULES = (
    ValueRule("order_status", "orders", "o_orderstatus IN ('O', 'F', 'P')"),
    ValueRule("discount_range", "lineitem", "l_discount BETWEEN 0 AND 0.1"),
    ValueRule(
        "reading_status",
        "sensor_readings",
        "status IN ('normal', 'warning', 'critical')",
    ),
    ValueRule(
        "event_type",
        "production_events",
        "event_type IN ('start', 'stop', 'maintenance', 'error', 'calibration')",
    ),
    ValueRule(
        "instant_duration",
        "production_events",
        "event_type NOT IN ('start', 'stop') OR duration_minutes IS NULL",
    ),
    ValueRule(
        "inspection_result",
        "quality_inspections",
        "result IN ('pass', 'fail', 'warning')",
    ),
    ValueRule(
        "pass_defects", "quality_inspections", "result <> 'pass' OR defect_count = 0"
    ),
)
