"""Rankings of machines and factories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from lakesteward import defaults
from lakesteward.operators.ranking import rank_rows, top_ranked
from lakesteward.plans.factory.health import (
    compute_event_measures,
    aggregate_by_machine,
)

MACHINE_LABELS = ("machine_id", "machine_name", "factory")


def count_machines_by_line(machines: DataFrame) -> DataFrame:
    """Machines of any status per factory and production line."""
    counts = machines.groupBy("factory", "production_line").agg(
        count("*").alias("machines")
    )
    return rank_rows(counts, ["factory", "production_line"])


def rank_machine_downtime(events: DataFrame) -> DataFrame:
    """Every machine id with events, ranked by errors and then by maintenance minutes."""
    downtime = aggregate_by_machine(compute_event_measures(events)).select(
        "machine_id",
        col("total_maintenance_minutes").alias("maintenance_min"),
        col("error_event_count").alias("error_events"),
    )
    return rank_rows(
        downtime, [desc("error_events"), desc("maintenance_min"), "machine_id"]
    )


def machines_by_severity(health: DataFrame) -> DataFrame:
    """Rank all health rows by critical reading count, then by error count."""
    order = [desc("sensor_critical_count"), desc("error_event_count"), "machine_id"]
    return rank_rows(health, order).select("rank", *health.columns)


def lowest_pass_rate(health: DataFrame, limit: int = 5) -> DataFrame:
    """Return the inspected machines with the lowest pass rate."""
    inspected_df = health.filter(col("total_inspection_count") > 0).select(
        *MACHINE_LABELS, "quality_pass_rate_pct", "failed_inspection_count"
    )
    return top_ranked(inspected_df, ["quality_pass_rate_pct", "machine_id"], limit)


def criticals_by_factory(health: DataFrame) -> DataFrame:
    """Rank factories by total critical readings across their machines."""
    totals = health.groupBy("factory").agg(
        F.sum("sensor_critical_count").alias("criticals")
    )
    return rank_rows(totals, [desc("criticals"), "factory"])


def longest_maintenance(health: DataFrame, limit: int = 10) -> DataFrame:
    """The machines with the most maintenance minutes."""
    maintenance_df = health.select(*MACHINE_LABELS, "total_maintenance_minutes")
    return top_ranked(
        maintenance_df, [desc("total_maintenance_minutes"), "machine_id"], limit
    )


def at_risk_machines(
    health: DataFrame,
    min_errors: int = defaults.ERROR_COUNT_THRESHOLD,
    max_pass_rate: float = defaults.LOW_PASS_RATE,
) -> DataFrame:
    """Return the machines with both a high error count and a low pass rate.

    Uninspected machines have a null pass rate and are excluded.
    """
    return health.filter(
        (col("error_event_count") >= min_errors)
        & (col("quality_pass_rate_pct") <= max_pass_rate)
    ).select(*MACHINE_LABELS, "error_event_count", "quality_pass_rate_pct")
