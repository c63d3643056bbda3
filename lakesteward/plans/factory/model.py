"""Factory table schemas and the thresholds for each sensor type."""

from dataclasses import dataclass, replace

from lakesteward.operators.constraints import ForeignKey
from lakesteward.sources.specs import Field, TableSpec

SENSORS = TableSpec(
    "sensors",
    "One row for each installed sensor",
    (
        Field("sensor_id", "bigint", "Identifies the sensor"),
        Field("sensor_name", "string", "Name shown to operators; not unique"),
        Field("sensor_type", "string", "What is measured; decides which limits apply"),
        Field("unit", "string", "Unit of the sensor's readings"),
        Field("location", "string", "Where the sensor is mounted"),
        Field(
            "installed_date",
            "string",
            "Day of installation, as text in the form entered",
        ),
    ),
)

MACHINES = TableSpec(
    "machines",
    "One row for each machine of the fleet",
    (
        Field("machine_id", "bigint", "Identifies the machine"),
        Field("machine_name", "string", "Name shown to operators; not unique"),
        Field("production_line", "string", "The line that the machine works in"),
        Field("factory", "string", "The site that the line belongs to"),
        Field(
            "status",
            "string",
            "Whether the machine is running, in maintenance or stopped",
        ),
    ),
)

SENSOR_READINGS = TableSpec(
    "sensor_readings",
    "One row for each measurement received",
    (
        Field(
            "reading_id", "bigint", "Identifies the reading; repeats if it was resent"
        ),
        Field("sensor_id", "bigint", "The sensor that measured"),
        Field("machine_id", "bigint", "The machine that was measured"),
        Field("reading_time", "timestamp_ntz", "When the value was taken, in UTC"),
        Field("value", "decimal(10,2)", "The measurement, in the sensor's unit"),
        Field(
            "status",
            "string",
            "normal, warning or critical",
            max_length=20,
            default="normal",
        ),
    ),
)

PRODUCTION_EVENTS = TableSpec(
    "production_events",
    "One row for each change in a machine's operation",
    (
        Field("event_id", "bigint", "Identifies the event; repeats if it was resent"),
        Field("machine_id", "bigint", "The machine concerned"),
        Field(
            "event_type",
            "string",
            "start, stop, maintenance, error or calibration",
            max_length=30,
        ),
        Field("event_time", "timestamp_ntz", "When it happened, in UTC"),
        Field(
            "duration_minutes",
            "int",
            "How long; null for start and stop",
            required=False,
        ),
        Field(
            "description",
            "string",
            "The operator's account",
            required=False,
            max_length=200,
        ),
    ),
)

QUALITY_INSPECTIONS = TableSpec(
    "quality_inspections",
    "One row for each check of a machine's output",
    (
        Field(
            "inspection_id",
            "bigint",
            "Identifies the inspection; repeats if it was resent",
        ),
        Field("machine_id", "bigint", "The machine whose output was checked"),
        Field("inspector_name", "string", "Who checked it", max_length=50),
        Field("inspection_time", "timestamp_ntz", "When it was checked, in UTC"),
        Field("result", "string", "pass, warning or fail", max_length=20),
        Field("defect_count", "int", "Defects found; 0 on a pass", default=0),
        Field(
            "notes", "string", "The inspector's remarks", required=False, max_length=500
        ),
    ),
)

WAREHOUSE_TABLES = (SENSOR_READINGS, PRODUCTION_EVENTS, QUALITY_INSPECTIONS)

# Files have no string length limit, so the lake accepts inspections that the warehouse rejects.
LAKE_TABLES = (
    SENSORS,
    MACHINES,
    replace(
        QUALITY_INSPECTIONS,
        fields=tuple(
            replace(field, max_length=None) for field in QUALITY_INSPECTIONS.fields
        ),
    ),
)
LAKE_FORMATS = {
    "sensors": "parquet",
    "machines": "delta",
    "quality_inspections": "iceberg",
}

PRIMARY_KEYS = {spec.name: (spec.id_column,) for spec in WAREHOUSE_TABLES}

FOREIGN_KEYS = (
    ForeignKey("sensor_readings", "sensor_id", "sensors", "sensor_id"),
    *(
        ForeignKey(spec.name, "machine_id", "machines", "machine_id")
        for spec in WAREHOUSE_TABLES
    ),
)


@dataclass(frozen=True)
class SensorLimits:
    """Status thresholds: normal from ``low`` to ``high``, warning from there to ``critical``.

    ``critical`` is below ``low`` for quantities where low values are dangerous. A value equal to
    a threshold gets the less severe status.
    """

    low: float
    high: float
    critical: float


# Documented thresholds for each sensor type, in that type's unit.
SENSOR_LIMITS = {
    "temperature": SensorLimits(60, 85, 95),
    "pressure": SensorLimits(1, 4, 4.5),
    "vibration": SensorLimits(0.5, 7, 9),
    "humidity": SensorLimits(30, 70, 75),
    "flow_rate": SensorLimits(10, 30, 5),
    "rotation": SensorLimits(1000, 4000, 4500),
}
