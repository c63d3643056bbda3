"""Streaming tables built from the factory feeds: machine health and critical reading alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, window

from lakesteward.operators.combine import attach_rollups, union_all
from lakesteward.operators.ranking import top_per_group
from lakesteward.plans.factory import health
from lakesteward.sources.change_log import ChangeLog
from lakesteward.sources.files import Location
from lakesteward.sources.merge_table import MergeTable
from lakesteward.streaming.runner import TriggerConfig, merge_batches, run

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

WINDOW_SCHEMA = """
    machine_id bigint, window_start timestamp_ntz, factory string, critical_count bigint,
    last_critical_time timestamp_ntz, alert boolean"""


def stream_machine_health(
    machines: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    inspections: DataFrame,
    folder: Location,
    trigger: TriggerConfig,
) -> DataFrame:
    """Maintain one health row per machine from the reading, event and inspection streams.

    The running totals are bounded at one row per machine, so they are kept in Spark's state store.
    Each batch upserts the changed totals, including those of unknown machines. The machine
    dimension is joined afterwards, so a late-arriving machine still gets all of its earlier facts.
    """
    measures = [
        health.compute_reading_measures(readings),
        health.compute_event_measures(events),
        health.compute_inspection_measures(inspections),
    ]
    totals = health.aggregate_by_machine(union_all(measures))

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return top_per_group(df, ["machine_id"], [desc("batch")], 1).drop("rank")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch.select("*", health.compute_pass_rate(), lit(batch_id).alias("batch"))
        )

    schema = f"{totals.schema.toNullable().toDDL()}, quality_pass_rate_pct double, batch bigint"
    table = ChangeLog(folder, schema, get_latest_totals)
    run(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        trigger,
    )
    stored_totals = table.read().select(totals.columns)
    machine_totals = attach_rollups(
        machines.select("machine_id"), [stored_totals], "machine_id"
    )
    return machine_totals.select("*", health.compute_pass_rate())


def stream_critical_alerts(
    readings: DataFrame,
    machines: DataFrame,
    threshold: int,
    folder: Location,
    trigger: TriggerConfig,
) -> DataFrame:
    """Count critical readings per machine over 24-hour sliding windows and return the alerts.

    Windows below the threshold are stored as well, since a late reading may push them over it.
    """

    def merge_counts(existing: DataFrame, counts: DataFrame) -> DataFrame:
        return (
            _merge_window_counts(union_all([counts, existing]))
            .join(machines.select("machine_id", "factory"), "machine_id", "left")
            .withColumn("alert", col("critical_count") >= threshold)
        )

    table = MergeTable(folder, WINDOW_SCHEMA, col("window_start").cast("date"))
    critical = readings.filter(col("status") == "critical").select(
        "machine_id", "reading_time"
    )
    return (
        merge_batches(critical, table, trigger, _count_by_window, merge_counts)
        .filter("alert")
        .drop("alert")
    )


def _count_by_window(critical: DataFrame) -> DataFrame:
    windowed_df = critical.select(
        "machine_id",
        window("reading_time", WINDOW_LENGTH, WINDOW_SLIDE).start.alias("window_start"),
        lit(1).alias("critical_count"),
        col("reading_time").alias("last_critical_time"),
    )
    return _merge_window_counts(windowed_df)


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("machine_id", "window_start").agg(
        F.sum("critical_count").alias("critical_count"),
        F.max("last_critical_time").alias("last_critical_time"),
    )
