"""Per-machine health summary, independent of where the master and fact tables are stored.

Each measure is additive over fact rows, so the same definitions work for batch aggregation,
aggregate pushdown to a database, and streaming aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lakesteward.functions.numbers import rounded_ratio
from lakesteward.operators.combine import attach_rollups
from lakesteward.sources.warehouse import row_count_expr

HEALTH_TABLE = "machine_health_summary"
HEALTH_COMMENT = (
    "Per machine: sensor alarms, errors, maintenance time and inspection results"
)


def compute_reading_measures(readings: DataFrame) -> DataFrame:
    """Compute row-level warning and critical counts for sensor readings."""
    status = col("status")
    return readings.select(
        "machine_id",
        _row_count_if(readings, status == "warning").alias("sensor_warning_count"),
        _row_count_if(readings, status == "critical").alias("sensor_critical_count"),
    )


def compute_event_measures(events: DataFrame) -> DataFrame:
    """Compute row-level event measures. Error and calibration durations don't count as downtime."""
    event_type = col("event_type")
    downtime = when(event_type == "maintenance", col("duration_minutes")).otherwise(0)
    return events.select(
        "machine_id",
        _row_count_if(events, event_type == "error").alias("error_event_count"),
        downtime.cast("bigint").alias("total_maintenance_minutes"),
    )


def compute_inspection_measures(inspections: DataFrame) -> DataFrame:
    """Compute row-level inspection measures. Warnings count in the total, not as pass or fail."""
    result = col("result")
    return inspections.select(
        "machine_id",
        row_count_expr(inspections).alias("total_inspection_count"),
        _row_count_if(inspections, result == "pass").alias("passed_inspection_count"),
        _row_count_if(inspections, result == "fail").alias("failed_inspection_count"),
        col("defect_count").cast("bigint").alias("total_defect_count"),
    )


def aggregate_by_machine(measures: DataFrame) -> DataFrame:
    """Sum row-level measures by machine ID, including IDs missing from the master table."""
    measure_cols = [name for name in measures.columns if name != "machine_id"]
    return measures.groupBy("machine_id").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def compute_pass_rate() -> Column:
    """Return the percentage of inspections passed, to one decimal, or null if there are none."""
    passed = col("passed_inspection_count")
    total = col("total_inspection_count")
    return rounded_ratio(passed * 100, total, 1).alias("quality_pass_rate_pct")


def machine_health(
    machines: DataFrame,
    readings: DataFrame | None = None,
    events: DataFrame | None = None,
    inspections: DataFrame | None = None,
) -> DataFrame:
    """Return every machine with measures from the given facts, ignoring unknown machine IDs."""
    fact_sources = (
        (readings, compute_reading_measures),
        (events, compute_event_measures),
        (inspections, compute_inspection_measures),
    )
    rollups = [
        aggregate_by_machine(compute_measures(df))
        for df, compute_measures in fact_sources
        if df is not None
    ]
    machine_dim = machines.select(
        "machine_id",
        "machine_name",
        "production_line",
        "factory",
        col("status").alias("machine_status"),
    )
    health = attach_rollups(machine_dim, rollups, "machine_id")
    return health if inspections is None else health.select("*", compute_pass_rate())


def _row_count_if(facts: DataFrame, condition: Column) -> Column:
    return when(condition, row_count_expr(facts)).otherwise(0)
