"""Factory jobs that run on a directory of tables.

Fact tables are read from ``warehouse`` if provided, otherwise from the directory that holds the
master data. Jobs write to a scratch workspace when none is provided. If the workspace already
contains the health summary, ranking jobs read only that table.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.plans.factory import (
    health,
    history,
    loading,
    prediction,
    readings,
    reports,
)
from lakesteward.plans.factory.analytics import build_standard_reports
from lakesteward.plans.factory.deliveries import backfill
from lakesteward.plans.factory.model import LAKE_FORMATS
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.warehouse import TableWarehouse, Warehouse
from lakesteward.sources.workspace import Workspace

FEEDS = {
    "readings": "sensor_readings",
    "events": "production_events",
    "inspections": "quality_inspections",
}

# Grouping keys and sum columns a warehouse can use to pre-aggregate each feed for health measures.
HEALTH_TALLIES = {
    "readings": (["machine_id", "status"], []),
    "events": (["machine_id", "event_type"], ["duration_minutes"]),
    "inspections": (["machine_id", "result"], ["defect_count"]),
}


def publish_factory_lake(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, str] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Publish sensors, machines and inspections as external tables with comments.

    ``formats`` overrides the storage format per table. Rows missing a required value are dropped;
    all others are written unchanged. Returns one row per table, reconciling the input with the
    data read back by table name.
    """
    workspace = workspace or Workspace.scratch(spark)
    table_formats = {**LAKE_FORMATS, **(formats or {})}
    return loading.publish_lake(Dataset(spark, data_dir), workspace, table_formats)


def load_factory_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Validate the three raw feeds against their table specs and append them to the warehouse.

    Rows with a missing required value or a string over the length limit are quarantined with their
    rejection reasons, never truncated. Defaults apply only to columns absent from the feed. Returns
    one row per table, accounting for every input row. Loads are idempotent, keyed by ``load_id``
    or, if omitted, by a checksum of the rows.
    """
    workspace = workspace or Workspace.scratch(spark)
    target = warehouse or TableWarehouse(workspace)
    return loading.load_warehouse(Dataset(spark, data_dir), target, workspace, load_id)


def factory_analytics_run(
    spark: SparkSession,
    data_dir: str,
    lake: Workspace | None = None,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Run the factory pipeline from the raw feeds to the five reports; safe to restart.

    Publishes the lake, loads the warehouse and saves the resulting health summary to the workspace.
    Rejected rows are excluded from all metrics. Returns one row per report and machine or factory.
    """
    lake = lake or Workspace.scratch(spark)
    workspace = workspace or Workspace.scratch(spark)
    warehouse = warehouse or TableWarehouse(workspace)
    publish_factory_lake(spark, data_dir, workspace=lake)
    load_factory_warehouse(spark, data_dir, warehouse, workspace, load_id)
    return build_standard_reports(
        machine_health_summary(spark, data_dir, warehouse, workspace, lake)
    )


def upsert_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.BACKFILL_CUTOFFS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert readings, one batch per period, into a table keyed by reading id.

    Keeps the latest row per id and breaks ties on the remaining columns, so the result is
    independent of arrival order. Incomplete rows are quarantined and never overwrite existing
    rows. Returns the target table.
    """
    feed = Dataset(spark, data_dir).raw("sensor_readings")
    return backfill(feed, cutoffs, workspace or Workspace.scratch(spark))


def machine_health_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
    lake: Workspace | None = None,
) -> DataFrame:
    """Join machine master data with the warehouse facts and save one health row per machine.

    All fact rows are counted, and codes must match exactly. Machines without facts get zero counts
    and a null pass rate; facts for unknown machines are dropped. If ``lake`` is provided, master
    data is read from the table published there.
    """
    workspace = workspace or Workspace.scratch(spark)
    facts = {
        feed: _read_health_facts(spark, data_dir, warehouse, feed) for feed in FEEDS
    }
    health_df = health.machine_health(
        (lake or Dataset(spark, data_dir)).table("machines"), **facts
    )
    return workspace.save(health.HEALTH_TABLE, health_df, health.HEALTH_COMMENT)


def sensor_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count warning and critical readings per machine id, including unknown machines."""
    facts = _read_health_facts(spark, data_dir, warehouse, "readings")
    return health.aggregate_by_machine(health.compute_reading_measures(facts))


def event_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Total errors and maintenance minutes per machine id, known to the master or not."""
    facts = _read_health_facts(spark, data_dir, warehouse, "events")
    return health.aggregate_by_machine(health.compute_event_measures(facts))


def quality_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate inspections, results and defects per machine id, including unknown machines."""
    facts = _read_health_facts(spark, data_dir, warehouse, "inspections")
    return health.aggregate_by_machine(health.compute_inspection_measures(facts))


def machines_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines per factory and production line.

    Names compare exactly, so a factory spelled with a stray space shows up as another one.
    """
    return reports.count_machines_by_line(Dataset(spark, data_dir).table("machines"))


def reading_stats(
    spark: SparkSession,
    data_dir: str,
    extra_keys: Sequence[str] = (),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count and average readings per status, pushing aggregation down to the source.

    Ranked by count, descending. The mean is exact to two decimal places but mixes units unless
    ``extra_keys`` such as ``sensor_id`` separate them.
    """
    facts = _read_preaggregated_feed(
        spark, data_dir, warehouse, "readings", ["status", *extra_keys], ["value"]
    )
    return readings.compute_reading_stats(facts, extra_keys)


def critical_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count each machine's critical readings.

    Counts exact matches on status ``critical``, including duplicates. Omits machines with none.
    """
    facts = _read_health_facts(
        spark, data_dir, warehouse, "readings", status="critical"
    )
    return readings.critical_readings(facts)


def machine_downtime(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank machines by error events and maintenance minutes.

    Only maintenance is downtime. It is null for a machine whose events are all maintenance without
    a duration.
    """
    return reports.rank_machine_downtime(
        _read_health_facts(spark, data_dir, warehouse, "events")
    )


def machines_by_severity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rank all machines in the health summary by severity, worst first.

    Orders by critical readings, then error events, both descending, then by machine id.
    """
    return reports.machines_by_severity(
        _load_or_compute_health(spark, data_dir, warehouse, workspace, *FEEDS)
    )


def lowest_pass_rate(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find the inspected machines with the lowest pass rate.

    A warning counts as an inspection but not as a pass. Ties in the rounded rate are broken by
    ascending machine id.
    """
    health_df = _load_or_compute_health(
        spark, data_dir, warehouse, workspace, "inspections"
    )
    return reports.lowest_pass_rate(health_df, limit)


def criticals_by_factory(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rank factories by critical reading count.

    Includes every factory in the master data, with 0 for those without critical readings.
    """
    return reports.criticals_by_factory(
        _load_or_compute_health(spark, data_dir, warehouse, workspace, "readings")
    )


def longest_maintenance(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find the machines that spent the most time in maintenance.

    Null durations are ignored. Ties are broken by ascending machine id.
    """
    health_df = _load_or_compute_health(spark, data_dir, warehouse, workspace, "events")
    return reports.longest_maintenance(health_df, limit)


def at_risk_machines(
    spark: SparkSession,
    data_dir: str,
    min_errors: int = defaults.ERROR_COUNT_THRESHOLD,
    max_pass_rate: float = defaults.LOW_PASS_RATE,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find the machines with both a high error count and a low pass rate.

    Both thresholds are inclusive. Uninspected machines have a null pass rate and are excluded.
    """
    health_df = _load_or_compute_health(
        spark, data_dir, warehouse, workspace, "events", "inspections"
    )
    return reports.at_risk_machines(health_df, min_errors, max_pass_rate)


def classify_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify readings by sensor type thresholds and compare with the reported status.

    Returns one row per reading. A value equal to a threshold gets the less severe status. The
    derived status is null if the value is null, the sensor is unknown or its type has no thresholds.
    """
    facts = _read_feed(spark, data_dir, warehouse, "readings")
    return readings.classify_readings(facts, Dataset(spark, data_dir).table("sensors"))


def reading_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily reading percentiles per sensor type and unit, for reviewing thresholds.

    The median, 95th and 99th percentiles are observed values, with a rank error of at most 0.05%
    of the group size.
    """
    facts = _read_feed(spark, data_dir, warehouse, "readings")
    return readings.estimate_reading_percentiles(
        facts, Dataset(spark, data_dir).table("sensors")
    )


def readings_before_errors(
    spark: SparkSession,
    data_dir: str,
    window_hours: float = 24.0,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count a machine's sensor readings in the lookback window before each of its errors.

    Returns one row per distinct error event, with total, warning and critical reading counts. The
    window includes its start time and excludes the error time.
    """
    return history.count_readings_before_errors(
        _read_feed(spark, data_dir, warehouse, "events"),
        _read_feed(spark, data_dir, warehouse, "readings"),
        timedelta(hours=window_hours),
    )


def machine_run_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pair start and stop events and sum each machine's run time.

    A run is a start whose next start/stop event is a stop; stops sort first on equal timestamps.
    Unmatched starts and stops are counted because they indicate missing events.
    """
    return history.compute_machine_run_time(
        _read_feed(spark, data_dir, warehouse, "events")
    )


def predict_inspection_failures(
    spark: SparkSession,
    data_dir: str,
    score_since: datetime = defaults.SCORE_INSPECTIONS_SINCE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict the failure probability of recent inspections with a model trained on earlier ones.

    Returns one row per distinct inspection at or after ``score_since``, with its actual outcome and
    a score from 0 to 1. Features use only the machine's readings and events before the inspection.
    """
    facts = {feed: _read_feed(spark, data_dir, warehouse, feed) for feed in FEEDS}
    return prediction.predict_failures(**facts, score_since=score_since)


def _read_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, feed: str
) -> DataFrame:
    return (warehouse or Dataset(spark, data_dir)).table(FEEDS[feed])


def _read_preaggregated_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    feed: str,
    keys: Sequence[str],
    sums: Sequence[str],
    **equal_to: str,
) -> DataFrame:
    """Read a feed with any pushdown the warehouse supports, or in full from ``data_dir``."""
    if warehouse:
        return warehouse.tally(FEEDS[feed], keys, sums, **equal_to)
    return Dataset(spark, data_dir).table(FEEDS[feed])


def _read_health_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    feed: str,
    **equal_to: str,
) -> DataFrame:
    return _read_preaggregated_feed(
        spark, data_dir, warehouse, feed, *HEALTH_TALLIES[feed], **equal_to
    )


def _load_or_compute_health(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    workspace: Workspace | None,
    *feeds: str,
) -> DataFrame:
    """Return the stored health summary if it exists, or compute it from only the given feeds."""
    if stored_df := workspace and workspace.find(health.HEALTH_TABLE):
        return stored_df
    facts = {
        feed: _read_health_facts(spark, data_dir, warehouse, feed) for feed in feeds
    }
    return health.machine_health(Dataset(spark, data_dir).table("machines"), **facts)
