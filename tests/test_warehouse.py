"""Test loading and querying fact tables in a JDBC warehouse.

The tests use the Derby database bundled with Spark, embedded in the test process. It
needs no server and opens no port.
"""

from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from lakesteward.plans.factory import jobs
from lakesteward.plans.factory.model import SENSOR_READINGS, WAREHOUSE_TABLES
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.warehouse import JdbcWarehouse
from tests.support import (
    assert_same_rows,
    march,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

FACTS = {
    "machines": [
        (1, "Press", "L1", "工場", "running"),
        (2, "Idle", "L1", "工場", "stopped"),
    ],
    "sensor_readings": [
        (reading_id, 1, machine_id, march(9, 2.5), Decimal(value), status)
        for reading_id, machine_id, value, status in [
            (1, 1, "0.01", "critical"),
            (1, 1, "0.01", "critical"),
            (2, 1, "0.03", "critical "),
            (3, 1, "-5.00", "Critical"),
            (2**40, 9, "0.02", "critical"),
        ]
    ],
    "production_events": [
        (1, 1, "maintenance", march(1), 30, "it's 定期"),
        (2, 1, "error", march(2), None, None),
    ],
    "quality_inspections": [(1, 1, "Ann", march(3), "pass", 0, None)],
}


def new_database_url() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("facts"), FACTS)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir) -> JdbcWarehouse:
    jdbc_warehouse = JdbcWarehouse(spark, new_database_url(), "APP", connections=3)
    jobs.load_factory_warehouse(spark, data_dir, jdbc_warehouse)
    return jdbc_warehouse


@pytest.mark.parametrize("name", [spec.name for spec in WAREHOUSE_TABLES])
def test_jdbc_round_trip_preserves_rows(spark, data_dir, warehouse, name):
    assert_same_rows(warehouse.table(name), Dataset(spark, data_dir).table(name))


@pytest.mark.parametrize(
    "job", [jobs.machine_health_summary, jobs.reading_stats, jobs.critical_readings]
)
def test_jdbc_and_file_sources_produce_same_results(spark, data_dir, warehouse, job):
    assert_same_rows(job(spark, data_dir, warehouse=warehouse), job(spark, data_dir))


def test_jdbc_read_uses_one_partition_per_connection(warehouse):
    assert warehouse.table("sensor_readings").rdd.getNumPartitions() == 3


def test_filters_and_aggregates_are_pushed_down_with_exact_text(spark, warehouse):
    exact_text_warehouse = JdbcWarehouse(spark, warehouse.url, "APP", exact_text=True)
    critical_df = exact_text_warehouse.table("sensor_readings").filter(
        "status = 'critical'"
    )
    plan = get_physical_plan(critical_df.groupBy("machine_id").count())
    assert "status = 'critical'" in plan and "COUNT(*)" in plan


def test_filters_and_aggregates_run_in_database_by_default(spark, data_dir, warehouse):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(jobs.critical_readings(spark, data_dir, warehouse))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert """WHERE "status" = 'critical' GROUP BY""" in plan
    assert collect_sorted_rows(
        warehouse.tally("sensor_readings", ["status"], ["value"])
    ) == [
        ("Critical", 1, Decimal("-5.00"), 1),
        ("critical", 3, Decimal("0.04"), 3),
        ("critical ", 1, Decimal("0.03"), 1),
    ]


@pytest.mark.parametrize("job", [jobs.machine_health_summary, jobs.reading_stats])
def test_summaries_fetch_no_raw_rows(spark, data_dir, warehouse, monkeypatch, job):
    monkeypatch.delattr(JdbcWarehouse, "table")
    assert job(spark, data_dir, warehouse=warehouse).count() > 0


def test_warehouse_load_is_idempotent(spark, data_dir, warehouse):
    report_df = jobs.load_factory_warehouse(spark, data_dir, warehouse)
    assert collect_sorted_rows(report_df)[-1] == ("sensor_readings", 5, 0, 0, 5, 4)
    assert warehouse.table("sensor_readings").count() == 5


def test_task_retry_does_not_duplicate_rows(spark, data_dir, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(self, url, table, properties):
        for _ in range(2):
            original_jdbc(self, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    readings_df = Dataset(spark, data_dir).table("sensor_readings")
    jdbc_warehouse = JdbcWarehouse(spark, new_database_url(), "APP")
    jdbc_warehouse.create_if_absent(SENSOR_READINGS)
    jdbc_warehouse.append(SENSOR_READINGS, readings_df, "first")
    assert collect_sorted_rows(
        jdbc_warehouse.table("sensor_readings")
    ) == collect_sorted_rows(readings_df)
