"""Streaming jobs over a folder of tables; each returns its output table when the query terminates.

Rerunning a job with the same workspace and parameters resumes after the last processed file.
Without a workspace, the job starts from the beginning in a scratch workspace.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.files import Location
from lakesteward.sources.workspace import Workspace
from lakesteward.streaming import audit, factory, governance
from lakesteward.streaming.runner import AVAILABLE_NOW, TriggerConfig


def ingest_audit_stream(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Ingest nested audit events exactly once into a flat table partitioned by day.

    Duplicates are dropped no matter how late they arrive. Events with missing fields are kept.
    """
    audit_log = _read_stream(spark, data_dir, "audit_log", pace)
    return audit.ingest_events(
        audit_log, _resolve_folder(spark, workspace, "audit_events"), pace
    )


def audit_signals_stream(
    spark: SparkSession,
    data_dir: str,
    threshold: int = defaults.SIGNAL_THRESHOLD,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Incrementally update the dashboard's daily signal counts and alerts.

    Late rows always count toward their event date, so the counts match those of
    ``audit_signals``.
    """
    audit_log = _read_stream(spark, data_dir, "audit_log", pace)
    tags = Dataset(spark, data_dir).table("asset_tags")
    folder = _resolve_folder(spark, workspace, "daily_signals")
    return audit.stream_daily_signals(audit_log, tags, threshold, folder, pace)


def hourly_signals_stream(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 25,
    delay_minutes: float = 30.0,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Count signals per hour for paging alerts; rows are immutable once closed.

    An hour changes from ``open`` to ``closed`` when a signal occurs ``delay_minutes`` past its end.
    Late events are added as ``correction`` rows, so the totals match ``audit_signals``.
    """
    audit_log = _read_stream(spark, data_dir, "audit_log", pace)
    tags = Dataset(spark, data_dir).table("asset_tags")
    folder = _resolve_folder(spark, workspace, "hourly_signals")
    watermark_delay = timedelta(minutes=delay_minutes)
    return audit.emit_hourly_signals(
        audit_log, tags, threshold, watermark_delay, folder, pace
    )


def audit_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: float = 30.0,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Sessionize incoming audit events by user.

    A session ends after more than ``gap_minutes`` of inactivity. Open sessions are also stored,
    and a late event may extend a session or merge two sessions.
    """
    audit_log = _read_stream(spark, data_dir, "audit_log", pace)
    folder = _resolve_folder(spark, workspace, "audit_sessions")
    return audit.stream_sessions(
        audit_log, timedelta(minutes=gap_minutes), folder, pace
    )


def current_grants_stream(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Maintain the current state of each grant from out-of-order events.

    Returns one row per grant ever issued, with its latest event by ``seq`` and whether it is
    active.
    """
    grant_log = _read_stream(spark, data_dir, "grant_log", pace)
    return governance.stream_grant_state(
        grant_log, _resolve_folder(spark, workspace, "grant_states"), pace
    )


def lineage_edges_stream(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Incrementally aggregate lineage events into a table-level lineage graph.

    Returns one row per source-target pair, with its first and last seen times and its latest job.
    """
    lineage_log = _read_stream(spark, data_dir, "lineage_log", pace)
    return governance.stream_lineage_edges(
        lineage_log, _resolve_folder(spark, workspace, "lineage_edges"), pace
    )


def machine_health_stream(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Incrementally update each machine's health metrics from readings, events and inspections.

    The metrics match ``machine_health_summary`` regardless of how the three streams interleave.
    """
    return factory.stream_machine_health(
        Dataset(spark, data_dir).table("machines"),
        _read_stream(spark, data_dir, "sensor_readings", pace),
        _read_stream(spark, data_dir, "production_events", pace),
        _read_stream(spark, data_dir, "quality_inspections", pace),
        _resolve_folder(spark, workspace, "machine_health"),
        pace,
    )


def critical_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    min_criticals: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Alert when a machine has at least ``min_criticals`` critical readings in a sliding window.

    Windows are 24 hours long and slide every 6 hours. Returns one row per machine and window that
    has reached the threshold, including open windows. Late readings are counted.
    """
    readings = _read_stream(spark, data_dir, "sensor_readings", pace)
    machines = Dataset(spark, data_dir).table("machines")
    folder = _resolve_folder(spark, workspace, "critical_alerts")
    return factory.stream_critical_alerts(
        readings, machines, min_criticals, folder, pace
    )


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    return Dataset(spark, data_dir).stream(name, pace.files_per_batch)


def _resolve_folder(
    spark: SparkSession, workspace: Workspace | None, name: str
) -> Location:
    return (workspace or Workspace.scratch(spark)).folder(name)
