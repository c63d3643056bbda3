"""Standard factory reports built from the machine health summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakesteward.operators.combine import union_all
from lakesteward.plans.factory import reports

REPORTED_MEASURES = (
    "sensor_critical_count",
    "error_event_count",
    "total_maintenance_minutes",
    "total_inspection_count",
    "quality_pass_rate_pct",
)


def build_standard_reports(health: DataFrame) -> DataFrame:
    """Union the five standard reports, with the same health measures on every machine row."""
    measures = health.select("machine_id", "factory", *REPORTED_MEASURES)
    machines_by_report = {
        "lowest_pass_rate": reports.lowest_pass_rate(health).select(
            "rank", "machine_id"
        ),
        "longest_maintenance": reports.longest_maintenance(health).select(
            "rank", "machine_id"
        ),
        "at_risk_machines": reports.at_risk_machines(health).select("machine_id"),
    }
    factory_counts = reports.criticals_by_factory(health)
    report_dfs = {
        "machines_by_severity": reports.machines_by_severity(measures),
        **{
            name: df.join(measures, "machine_id")
            for name, df in machines_by_report.items()
        },
        "criticals_by_factory": factory_counts.withColumnRenamed(
            "criticals", "sensor_critical_count"
        ),
    }
    return union_all(
        df.select(lit(name).alias("report"), "*") for name, df in report_dfs.items()
    )
