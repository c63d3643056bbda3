"""Test that streaming results are independent of batching, arrival order and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lakesteward.plans.audit.jobs import audit_signals
from lakesteward.streaming import jobs, sql
from lakesteward.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    make_audit_event,
    grant_log,
    march,
    collect_sorted_rows,
    run_sql,
    tag,
    write_table,
    write_tables,
)

STREAM_SOURCES = {
    "ingest_audit_stream": ["audit_log"],
    "audit_signals_stream": ["audit_log"],
    "audit_sessions_stream": ["audit_log"],
    "current_grants_stream": ["grant_log"],
    "lineage_edges_stream": ["lineage_log"],
    "machine_health_stream": [
        "sensor_readings",
        "production_events",
        "quality_inspections",
    ],
    "critical_alerts_stream": ["sensor_readings"],
}


def append_source_file(base_dir: Path, table_name: str, rows: list) -> str:
    """Write rows to a new Parquet file in the source table and return the base directory."""
    source_dir = base_dir / f"{table_name}.parquet"
    write_table(
        source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table_name, rows
    )
    return str(base_dir)


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make streams fail after writing a micro-batch but before committing it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_matches_sql_after_late_data_and_batch_replay(
    spark, tmp_path, workspace, monkeypatch, name
):
    job = getattr(jobs, name)
    rows_by_table = generate_edge_case_tables(seed=2)

    def append_chunk(chunk_index: int) -> None:
        for source in STREAM_SOURCES[name]:
            append_source_file(tmp_path, source, rows_by_table[source][chunk_index::3])

    append_chunk(0)
    data_dir = write_tables(
        tmp_path, {table: rows_by_table[table] for table in ("machines", "asset_tags")}
    )
    job(spark, data_dir, workspace=workspace)
    append_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure_before_commit(patch)
        job(spark, data_dir, workspace=workspace)
    append_chunk(2)
    expected = run_sql(getattr(sql, f"{name.upper()}_SQL"), data_dir)
    assert_same_rows(job(spark, data_dir, workspace=workspace), expected)


def test_ingest_partitions_by_date_and_deduplicates_resent_events(
    spark, tmp_path, workspace
):
    events = [
        make_audit_event(1, march(1), "ann"),
        make_audit_event(2, march(2), None, table_full_name="t"),
    ]
    for file_rows in (events, [], events):
        data_dir = append_source_file(tmp_path, "audit_log", file_rows)
    ingested_df = jobs.ingest_audit_stream(
        spark, data_dir, TriggerConfig(files_per_batch=1), workspace
    )
    assert collect_sorted_rows(ingested_df, "event_id", "object_name") == [
        (1, None),
        (2, "t"),
    ]
    assert all("/event_date=2025-03-0" in path for path in ingested_df.inputFiles())


def test_ingest_supports_date_partitioned_source(spark, tmp_path, awkward_dir):
    audit_log_df = spark.read.parquet(f"{awkward_dir}/audit_log.parquet")
    audit_log_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "audit_log.parquet")
    )
    ingested_df = jobs.ingest_audit_stream(spark, str(tmp_path))
    assert_same_rows(ingested_df, run_sql(sql.INGEST_AUDIT_STREAM_SQL, awkward_dir))


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, workspace):
    def process_events_at(*minutes: int) -> list[tuple]:
        events = [
            make_audit_event(minute, march(2, 0, minute), "ann") for minute in minutes
        ]
        data_dir = append_source_file(tmp_path, "audit_log", events)
        return collect_sorted_rows(
            jobs.audit_sessions_stream(spark, data_dir, workspace=workspace)
        )

    assert len(process_events_at(-20, 40)) == 2
    assert process_events_at(10) == [("ann", march(2, 0, -20), march(2, 0, 40), 3, 3)]


def test_late_grant_does_not_override_newer_revoke(spark, tmp_path, workspace):
    grant_events = grant_log(
        ("GRANT", "ann", "SELECT", "TABLE", "t"),
        ("REVOKE ALL", "ann", None, "TABLE", "t"),
    )
    for event in reversed(grant_events):
        data_dir = append_source_file(tmp_path, "grant_log", [event])
        grant_states_df = jobs.current_grants_stream(
            spark, data_dir, workspace=workspace
        )
    assert collect_sorted_rows(grant_states_df) == [
        ("ann", "SELECT", "TABLE", "t", 2, "REVOKE ALL", False)
    ]


def test_late_events_emit_corrections_without_updating_closed_windows(
    spark, tmp_path, workspace
):
    def process_events_at(*hours: float) -> list[tuple]:
        events = [
            make_audit_event(0, march(9, hour), "ann", "createShare") for hour in hours
        ]
        append_source_file(tmp_path, "audit_log", events)
        data_dir = write_tables(tmp_path, {})
        signals_df = jobs.hourly_signals_stream(
            spark, data_dir, threshold=2, workspace=workspace
        )
        return collect_sorted_rows(signals_df.drop("signal"))

    two_am, three_am = march(9, 2), march(9, 3)
    assert process_events_at(2.1, 3.4) == [
        (two_am, "open", 1, False),
        (three_am, "open", 1, False),
    ]
    closed_row = (two_am, "closed", 2, False)
    open_row = (three_am, "open", 2, False)
    assert process_events_at(2.9, 3.6) == [closed_row, open_row]
    assert process_events_at(2.5) == [
        closed_row,
        (two_am, "correction", 1, True),
        open_row,
    ]


@pytest.mark.parametrize("batches", [1, 40])
def test_hourly_counts_sum_to_daily_totals_regardless_of_batching(
    spark, tmp_path, batches
):
    actions = ("getTable", "createShare", "login")
    events = [
        make_audit_event(
            n,
            march(9, n * 17 % 47),
            "ann",
            actions[n % 3],
            full_name_arg=f"a.b.t{n % 2}",
        )
        for n in range(240)
    ]
    for batch_index in range(batches):
        append_source_file(tmp_path, "audit_log", events[batch_index::batches])
    tags = [tag("a.b.t0", None, "sensitivity", "confidential")]
    data_dir = write_tables(tmp_path, {"asset_tags": tags})
    hourly_df = jobs.hourly_signals_stream(
        spark, data_dir, pace=TriggerConfig(files_per_batch=1)
    )
    daily_df = hourly_df.groupBy(hourly_df.hour_start.cast("date"), "signal").sum(
        "event_count"
    )
    expected_df = audit_signals(spark, data_dir)
    assert collect_sorted_rows(daily_df) == collect_sorted_rows(
        expected_df, "event_date", "signal", "event_count"
    )


def test_machine_health_includes_earlier_facts_for_late_arriving_machine(
    spark, tables, workspace
):
    rows_by_table = generate_edge_case_tables(seed=2)
    fact_tables = {
        name: rows_by_table[name] for name in STREAM_SOURCES["machine_health_stream"]
    }
    data_dir = tables(machines=rows_by_table["machines"][:1], **fact_tables)
    jobs.machine_health_stream(spark, data_dir, workspace=workspace)
    tables(machines=rows_by_table["machines"])
    health_df = jobs.machine_health_stream(spark, data_dir, workspace=workspace)
    assert_same_rows(health_df, run_sql(sql.MACHINE_HEALTH_STREAM_SQL, data_dir))
