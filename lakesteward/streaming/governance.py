"""Streaming tables built from the grant and lineage logs.

Both merges use only min and max aggregates, so they tolerate out-of-order and duplicate events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lakesteward.plans.access.grants import GRANT_KEY, grant_events, grant_states
from lakesteward.plans.lineage.flows import SOURCE_TABLE, TARGET_TABLE
from lakesteward.sources.change_log import ChangeLog
from lakesteward.sources.files import Location
from lakesteward.streaming.runner import TriggerConfig, upsert_batches

GRANT_STATE_SCHEMA = """
    principal string, privilege string, securable_type string, securable string, grant_seq bigint,
    granted_at timestamp_ntz, revoke_seq bigint, last_seq bigint, last_operation string,
    in_force boolean"""

EDGE_SCHEMA = f"""
    {SOURCE_TABLE} string, {TARGET_TABLE} string, first_seen timestamp_ntz,
    last_seen timestamp_ntz, last_job string"""


def stream_grant_state(
    grant_log: DataFrame, folder: Location, trigger: TriggerConfig
) -> DataFrame:
    """Maintain the current state of each grant and return those granted at least once."""
    return (
        upsert_batches(
            grant_events(grant_log),
            ChangeLog(folder, GRANT_STATE_SCHEMA, grant_states),
            trigger,
        )
        .filter(col("grant_seq").isNotNull())
        .select(*GRANT_KEY, "last_seq", "last_operation", "in_force")
    )


def stream_lineage_edges(
    lineage_log: DataFrame, folder: Location, trigger: TriggerConfig
) -> DataFrame:
    """Maintain one row per table lineage edge, with its first and last seen times and latest job."""
    return upsert_batches(
        _extract_edge_events(lineage_log),
        ChangeLog(folder, EDGE_SCHEMA, _aggregate_edges),
        trigger,
    )


def _extract_edge_events(lineage_log: DataFrame) -> DataFrame:
    return lineage_log.dropna(subset=[SOURCE_TABLE, TARGET_TABLE]).select(
        SOURCE_TABLE,
        TARGET_TABLE,
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        col("job_name").alias("last_job"),
    )


def _aggregate_edges(sightings: DataFrame) -> DataFrame:
    # Break timestamp ties by the greatest job name; nulls sort lowest.
    latest = F.max(struct("last_seen", "last_job"))
    return sightings.groupBy(SOURCE_TABLE, TARGET_TABLE).agg(
        F.min("first_seen").alias("first_seen"),
        latest.last_seen.alias("last_seen"),
        latest.last_job.alias("last_job"),
    )
