"""Test factory and data quality jobs on small handwritten datasets."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lakesteward.plans.factory import jobs
from lakesteward.plans.factory.deliveries import KEYED_TABLE, upsert_batch
from lakesteward.plans.factory.sql import (
    FACTORY_ANALYTICS_RUN_SQL,
    UPSERT_SENSOR_READINGS_SQL,
)
from lakesteward.plans.quality import jobs as quality
from lakesteward.plans.quality.checks import ORPHANS_TABLE
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.files import Location
from tests.support import (
    Stopped,
    area_under_roc,
    assert_same_rows,
    march,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


def make_reading(
    reading_id=1, machine=1, time=march(1), value="1", status="normal", sensor=1
) -> tuple:
    return reading_id, sensor, machine, time, value and Decimal(value), status


def test_health_summary_keeps_idle_machines_and_avoids_join_fanout(spark, tables):
    data_dir = tables(
        machines=[(1,), (2,)],
        sensor_readings=[make_reading(status="critical")] * 2
        + [make_reading(machine=9, status="critical")],
        production_events=[
            (1, 1, "maintenance", march(1), 30),
            (2, 1, "error", march(1), 99),
        ],
        quality_inspections=[(1, 1, "Ann", march(1), "pass", 0)]
        + [(2, 1, "Ann", march(1), "warning", 1)] * 15,
    )
    health_df = jobs.machine_health_summary(spark, data_dir)
    assert collect_sorted_rows(health_df, "machine_id", *health_df.columns[5:]) == [
        (1, 0, 2, 1, 30, 16, 1, 0, 15, 6.3),
        (2, 0, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_downtime_is_null_only_if_no_event_has_a_usable_duration(spark, tables):
    events = [
        (1, 1, "maintenance"),
        (2, 2, "maintenance"),
        (3, 2, "calibration", march(1), 20),
    ]
    result_df = jobs.machine_downtime(spark, tables(production_events=events))
    assert collect_sorted_rows(result_df) == [(1, None, 0, 2), (2, 0, 0, 1)]


def test_value_at_threshold_gets_less_severe_status(spark, tables):
    cases = [
        (1, "0.99", "out_of_range"),
        (1, "4", "normal"),
        (1, "4.5", "warning"),
        (1, "4.51", "critical"),
        (2, "4.99", "critical"),
        (2, "5", "warning"),
        (2, "10", "normal"),
        (2, "30.01", "out_of_range"),
        (2, None, None),
        (3, "1", None),
    ]
    data_dir = tables(
        sensors=[(1, "", "pressure"), (2, "", "flow_rate")],
        sensor_readings=[
            make_reading(reading_id, sensor=sensor, value=value)
            for reading_id, (sensor, value, _) in enumerate(cases)
        ],
    )
    derived_statuses = collect_sorted_rows(
        jobs.classify_readings(spark, data_dir), "reading_id", "derived_status"
    )
    assert derived_statuses == [
        (reading_id, case[2]) for reading_id, case in enumerate(cases)
    ]


def test_run_time_pairs_only_consecutive_start_and_stop_events(spark, tables, any_skew):
    transitions = [
        (0, "stop"),
        (1, "start"),
        (2, "start"),
        (2, "start"),
        (4, "start"),
        (4, "stop"),
    ]
    transitions += [(500, "stop"), (501, "stop")]
    events = [
        (0, 1, event_type, march(1, hours))
        for hours, event_type in reversed(transitions)
    ]
    result_df = jobs.machine_run_time(spark, tables(production_events=events))
    assert collect_sorted_rows(result_df) == [(1, 2, (2 + 496) * 60.0, 1, 2)]


def test_error_lookback_window_includes_start_and_excludes_end(spark, tables, any_skew):
    times = (march(4, minutes=-1), march(4), march(4), march(5))
    data_dir = tables(
        sensor_readings=[make_reading(time=time, status="critical") for time in times],
        production_events=[(1, 1, "error", march(5))] * 2
        + [(2, 1, "error", march(20))],
    )
    assert collect_sorted_rows(jobs.readings_before_errors(spark, data_dir)) == [
        (1, 1, march(5), 2, 0, 2, march(4)),
        (2, 1, march(20), 0, 0, 0, None),
    ]


def test_load_appends_rows_fills_missing_columns_and_stores_rejects(
    spark, tables, workspace
):
    readings = [
        make_reading(1),
        make_reading(2, status=None),
        make_reading(3, value=None, status="s" * 21),
    ]
    data_dir = tables(sensor_readings=readings)
    first_report_df = jobs.load_factory_warehouse(spark, data_dir, workspace=workspace)
    assert collect_sorted_rows(first_report_df)[-1] == (
        "sensor_readings",
        3,
        2,
        0,
        1,
        1,
    )

    path = Path(data_dir, "sensor_readings.parquet")
    pq.write_table(pq.read_table(path).drop_columns("status"), path)
    second_report_df = jobs.load_factory_warehouse(spark, data_dir, workspace=workspace)
    assert collect_sorted_rows(second_report_df)[-1] == (
        "sensor_readings",
        3,
        1,
        0,
        2,
        2,
    )
    assert (
        collect_sorted_rows(workspace.table("sensor_readings"), "status")
        == [("normal",)] * 3
    )
    rejected_df = spark.read.parquet(workspace.folder("sensor_readings_rejects").uri)
    assert collect_sorted_rows(rejected_df, "reading_id") == [(2,), (3,), (3,)]


def test_restarting_interrupted_run_loads_rows_exactly_once(
    spark, awkward_dir, workspace, monkeypatch
):
    """Restart with one table committed and the others written but missing their commit markers."""
    original_write_text = Location.write_text

    def fail_unless_sensor_readings(self, text):
        if "sensor_readings" not in self.uri:
            raise Stopped
        original_write_text(self, text)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "write_text", fail_unless_sensor_readings)
        jobs.load_factory_warehouse(
            spark, awkward_dir, workspace=workspace, load_id="{a}/1"
        )
    reports_df = jobs.factory_analytics_run(
        spark, awkward_dir, workspace=workspace, load_id="{a}/1"
    )
    assert_same_rows(reports_df, run_sql(FACTORY_ANALYTICS_RUN_SQL, awkward_dir))


def test_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, workspace
):
    readings_df = Dataset(spark, awkward_dir).table("sensor_readings")
    for batch_id in (2, 0, 1, 2):
        batch_df = readings_df.filter(col("sensor_id") % 3 == batch_id)
        stored_df = upsert_batch(batch_df, str(batch_id), workspace)
    assert_same_rows(stored_df, run_sql(UPSERT_SENSOR_READINGS_SQL, awkward_dir))


def test_upsert_quarantines_invalid_readings_without_overwriting_valid_rows(
    spark, tables, workspace
):
    readings = [
        make_reading(),
        make_reading(time=march(20), value=None),
        make_reading(time=None),
    ]
    stored_df = jobs.upsert_sensor_readings(
        spark, tables(sensor_readings=readings), workspace=workspace
    )
    assert collect_sorted_rows(stored_df) == readings[:1]
    assert (
        spark.read.parquet(workspace.folder(f"{KEYED_TABLE}_rejects").uri).count() == 2
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    exact_sql = """
        SELECT sensor_type, unit, reading_time::DATE, list(value ORDER BY value)
        FROM sensor_readings JOIN sensors USING (sensor_id) WHERE value IS NOT NULL GROUP BY ALL"""
    groups = [list(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()]
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.reading_percentiles(spark, data_dir))
    }
    assert len(estimates) == len(groups)
    for *key, values in groups:
        count, *quantiles = estimates[tuple(key)]
        rank_tolerance = 0.002 * count + 1
        assert count == len(values)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def test_predicts_failures_on_held_out_inspections(spark):
    scored_df = jobs.predict_inspection_failures(spark, sample_dir("sf0.01"))
    assert area_under_roc(scored_df, "failed") >= 0.65


def test_failure_scores_have_no_label_or_temporal_leakage(spark, tables):
    training_inspections = [
        (day, 1, "Ann", march(day, 12), "fail" if day % 2 else "pass")
        for day in range(1, 20)
    ]
    readings = [
        make_reading(time=march(day), status="critical" if day % 2 else "normal")
        for day in range(1, 25)
    ]

    def compute_scores(inspection_result: str, later_readings: list) -> list[float]:
        held_out_inspections = [
            (day, 1, "Ann", march(day, 12), inspection_result) for day in (23, 24)
        ]
        data_dir = tables(
            quality_inspections=training_inspections + held_out_inspections,
            sensor_readings=readings + later_readings,
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                jobs.predict_inspection_failures(spark, data_dir)
            )
        ]

    score_after_critical, score_after_normal = compute_scores("pass", [])
    assert score_after_critical > 0.5 > score_after_normal
    readings_at_cutoff = [make_reading(time=march(24, 12), status="critical")] * 5
    assert compute_scores("fail", readings_at_cutoff) == pytest.approx(
        [score_after_critical, score_after_normal]
    )


def test_foreign_key_check_stores_orphans_excluding_null_keys(spark, tables, workspace):
    data_dir = tables(
        customer=[(1,)], orders=[(1, 1), (2, 7), (3, 7), (4, 5), (5, None)]
    )
    report_df = quality.check_foreign_keys(spark, data_dir, workspace)
    foreign_key = ("orders", "o_custkey", "customer")
    assert report_df.count() == 11
    assert collect_sorted_rows(report_df.filter("child_table = 'orders'")) == [
        (*foreign_key, 5, 1, 3, 2, 5)
    ]
    assert collect_sorted_rows(workspace.table(ORPHANS_TABLE)) == [
        (*foreign_key, 5, 1),
        (*foreign_key, 7, 2),
    ]


def test_primary_key_check_distinguishes_exact_duplicates_from_conflicts(spark, tables):
    line_items = [
        (1, 5, None, 1),
        (1, None, 5, 1),
        *[(2, 1, 1, 1)] * 2,
        (3, 1, 1, None),
        (4, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        quality.check_primary_keys(spark, tables(lineitem=line_items))
    ) == [
        ("lineitem", 1, 1, 2, 2, "repeated"),
        ("lineitem", 2, 1, 2, 1, "repeated"),
        ("lineitem", 3, None, 1, 1, "null_key"),
    ]
