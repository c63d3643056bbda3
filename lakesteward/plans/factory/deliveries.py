"""Sensor reading upserts that keep the primary key unique despite duplicate or conflicting rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.ranking import top_per_group
from lakesteward.plans.factory.model import SENSOR_READINGS
from lakesteward.sources.merge_table import MergeTable
from lakesteward.sources.schemas import DECLARED_SCHEMAS
from lakesteward.sources.specs import select_valid_rows, quarantine_invalid_rows
from lakesteward.sources.workspace import Workspace

# For duplicate IDs, keep the first row when sorted by these columns in descending order.
DEDUP_ORDER_COLUMNS = ("reading_time", "value", "status", "sensor_id", "machine_id")

KEYED_TABLE = "keyed_sensor_readings"


def upsert_batch(batch: DataFrame, batch_name: str, workspace: Workspace) -> DataFrame:
    """Quarantine invalid rows under ``batch_name``, upsert the valid rows and return the table.

    Deduplication depends only on row values, so upserts are idempotent and order-independent. IDs
    increase over time, so partitioning by ID range limits how much data each batch rewrites.
    """
    quarantine_invalid_rows(
        batch, SENSOR_READINGS, workspace.folder(f"{KEYED_TABLE}_rejects"), batch_name
    )
    valid_df = select_valid_rows(batch, SENSOR_READINGS)
    table = MergeTable.by_id_range(
        workspace.folder(KEYED_TABLE),
        DECLARED_SCHEMAS["sensor_readings"],
        "reading_id",
        valid_df,
    )
    table.merge(valid_df, _merge_and_deduplicate)
    return table.read()


def backfill(
    readings: DataFrame, cutoffs: Sequence[datetime], workspace: Workspace
) -> DataFrame:
    """Split historical readings at ``cutoffs`` and upsert one batch per period."""
    for cutoff in sorted(cutoffs):
        is_before_cutoff = (col("reading_time") < timestamp_literal(cutoff)) & col(
            "reading_time"
        ).isNotNull()
        upsert_batch(
            readings.filter(is_before_cutoff),
            f"before_{cutoff:%Y%m%dT%H%M%S}",
            workspace,
        )
        readings = readings.filter(~is_before_cutoff)
    return upsert_batch(readings, "latest", workspace)


def _merge_and_deduplicate(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    dedup_order = [desc(name) for name in DEDUP_ORDER_COLUMNS]
    return top_per_group(
        stored.unionByName(delivered), ["reading_id"], dedup_order, 1
    ).drop("rank")
