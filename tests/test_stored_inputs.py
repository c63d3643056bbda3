"""Tests for jobs that read catalog tables and reports that read only a stored summary."""

import pytest

from lakesteward.plans.assist.jobs import answer_data_questions
from lakesteward.plans.factory import jobs as factory
from lakesteward.plans.orders import jobs as orders
from lakesteward.registry import JOBS
from lakesteward.sources.scratch import new_scratch_schema
from lakesteward.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sample_dir
from tests.test_jobs_against_sql import get_reference_sql

REPORTS = (
    "segment_net_revenue segment_order_count top_customers top_customer_names"
    " customers_by_supplier_count machines_by_severity lowest_pass_rate criticals_by_factory"
    " longest_maintenance at_risk_machines"
).split()


@pytest.fixture(scope="module")
def analysis(spark) -> Workspace:
    """Simulate a new session in which both summaries have data files but no catalog entries."""
    previous_workspace = Workspace.scratch(spark)
    orders.order_analysis_summary(spark, sample_dir(), previous_workspace)
    factory.machine_health_summary(spark, sample_dir(), workspace=previous_workspace)
    return Workspace(spark, new_scratch_schema(), previous_workspace.location.uri)


@pytest.mark.parametrize("name", REPORTS)
def test_report_reads_stored_summary_without_fact_tables(
    spark, analysis, tmp_path, name
):
    result_df = JOBS[name](spark, str(tmp_path / "absent"), workspace=analysis)
    assert_same_rows(result_df, run_sql(get_reference_sql(name), sample_dir()))


def test_questions_are_answered_from_the_stored_summary(spark, analysis, tables):
    answer_df = answer_data_questions(
        spark, tables(), ["How many buyers?"], workspace=analysis
    )
    assert collect_sorted_rows(answer_df, "value") == [(150,)]


def test_job_reads_catalog_tables_written_by_upstream_job(spark, workspace):
    orders.ingest_order_tables(spark, sample_dir(), 20, workspace)
    summary_df = orders.order_analysis_summary(
        spark, f"schema:{workspace.schema.strip('`')}"
    )
    order_count_sql = (
        "SELECT count(DISTINCT l_orderkey) FROM lineitem WHERE l_orderkey IN"
    )
    first_orders_sql = "(SELECT o_orderkey FROM orders ORDER BY 1 LIMIT 20)"
    expected = run_sql(f"{order_count_sql} {first_orders_sql}", sample_dir())[0][
        0
    ].as_py()
    assert summary_df.groupBy().sum("order_count").first()[0] == expected
