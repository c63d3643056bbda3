"""Order jobs, tested on a small handwritten dataset."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from lakesteward.operators.constraints import ForeignKey
from lakesteward.plans.orders import documentation, jobs, loading, summary
from lakesteward.plans.orders.model import COLUMN_COMMENTS
from lakesteward.sources.workspace import Workspace
from tests.support import (
    Stopped,
    assert_estimates_within_tolerance,
    collect_sorted_rows,
    sample_dir,
)

OLD = datetime(1999, 1, 1)
NEW = datetime(2000, 7, 1)


@pytest.fixture
def data_dir(tables) -> str:
    """Customers 1-3 have purchases, 4 has no matching nation, and 5's only order has no lines."""
    return tables(
        nation=[(0, "JAPAN")],
        customer=[
            (1, "Ann", 0, 0.0, "AUTOMOBILE"),
            (2, "Bo", 0, 0.0, "AUTOMOBILE"),
            (3, None, 0, 0.0, None),
            (4, "Di", 7, 0.0, "AUTOMOBILE"),
            (5, "Ed", 0, 0.0, "AUTOMOBILE"),
        ],
        orders=[
            (order_key, customer_key, "O", 0.0, order_date)
            for order_key, customer_key, order_date in [
                (10, 1, OLD),
                (11, 1, NEW),
                (12, 2, NEW),
                (13, 3, None),
                (14, 3, NEW),
                (15, 4, OLD),
                (9, 5, OLD),
            ]
        ],
        # Order, part, supplier, line number, quantity, price and discount.
        lineitem=[
            (10, 1, 1, 1, 1.0, 0.01, 0.5),
            (10, 1, 1, 1, 1.0, 0.01, 0.5),
            (11, 2, 1, None, 1.0, 0.01, 0.5),
            (12, 1, None, 1, 2.0, 0.01, 0.5),
            (13, None, None, 1, None, 5.0, None),
            (15, 1, 1, 1, 1.0, 9.0, 0.0),
        ],
    )


def test_summary_includes_duplicates_and_rounds_once_per_customer(
    spark, data_dir, workspace
):
    assert collect_sorted_rows(
        jobs.order_analysis_summary(spark, data_dir, workspace)
    ) == [
        (1, "Ann", "AUTOMOBILE", "JAPAN", 2, 0.02, 3.0, 1, 2),
        (2, "Bo", "AUTOMOBILE", "JAPAN", 1, 0.01, 2.0, 0, 1),
        (3, None, None, "JAPAN", 1, None, None, 0, 0),
    ]
    assert workspace.comment(summary.SUMMARY_TABLE)


def test_view_sums_rounded_revenue_and_reflects_summary_updates(
    spark, tables, data_dir, workspace
):
    assert collect_sorted_rows(
        jobs.segment_revenue_view(spark, data_dir, workspace)
    ) == [
        ("AUTOMOBILE", 2, 3, 0.03, 5.0, 1),
        (None, 1, 1, None, None, 2),
    ]
    jobs.order_analysis_summary(
        spark, tables(lineitem=[(10, 1, 1, 1, 1.0, 8.0, 0.0)]), workspace
    )
    assert collect_sorted_rows(workspace.table(summary.SEGMENT_VIEW)) == [
        ("AUTOMOBILE", 1, 1, 8, 1)
    ]


def test_ingest_loads_only_line_items_of_selected_orders(spark, data_dir, workspace):
    for order_count in (100, 2):
        report_df = jobs.ingest_order_tables(spark, data_dir, order_count, workspace)
    assert collect_sorted_rows(
        report_df.filter("table_name IN ('lineitem', 'orders', 'part')")
    ) == [
        ("lineitem", 2, 1, 10, 10),
        ("orders", 2, 2, 9, 10),
        ("part", 0, 0, None, None),
    ]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, data_dir, workspace):
    rebuilt_rows = collect_sorted_rows(jobs.order_analysis_summary(spark, data_dir))
    changes = ["updated", "inserted", "unchanged"]
    for _ in range(2):
        refreshed_df = jobs.refresh_order_summary(spark, data_dir, NEW, workspace)
        assert collect_sorted_rows(refreshed_df) == [
            (*row, change) for row, change in zip(rebuilt_rows, changes)
        ]


def test_data_dictionary_lists_stored_comments_and_keys(spark, data_dir, workspace):
    first_run = jobs.document_order_tables(spark, data_dir, workspace).collect()
    entries = {entry.column_name: entry for entry in first_run}
    assert all(entry.table_comment for entry in first_run)
    assert {name for name, entry in entries.items() if entry.documented} == set(
        COLUMN_COMMENTS
    )
    assert sum(entry.in_primary_key for entry in first_run) == 8
    assert sum(entry.parent_table is not None for entry in first_run) == 7
    assert entries["l_orderkey"].parent_table == "orders"
    assert entries["l_orderkey"].not_null and not entries["l_linenumber"].not_null
    assert workspace.table("lineitem").count() == 6
    assert jobs.document_order_tables(spark, data_dir, workspace).collect() == first_run


def test_failed_key_declaration_does_not_block_other_keys(spark, workspace):
    workspace.save("nodes", spark.range(2).withColumn("up", lit(0)))
    foreign_keys = [
        ForeignKey("nodes", "id", "gone", "id"),
        ForeignKey("nodes", "up", "nodes", "id"),
    ]
    documentation.declare_keys(workspace, "nodes", ["absent"], foreign_keys)
    dictionary_df = documentation.build_data_dictionary(workspace, ["nodes"])
    assert collect_sorted_rows(
        dictionary_df, "column_name", "in_primary_key", "parent_table"
    ) == [
        ("id", False, None),
        ("up", False, "nodes"),
    ]


def test_run_writes_nothing_if_a_source_is_unreadable(spark, data_dir, workspace):
    # Simulate a corrupt Parquet file.
    Path(data_dir, "part.parquet").write_text("not Parquet at all")
    with pytest.raises(loading.UnreadableSourceError, match="part"):
        jobs.order_analytics_run(spark, data_dir, workspace=workspace)
    assert workspace.location.is_empty()


def test_interrupted_run_skips_completed_tables_on_resume(
    spark, data_dir, workspace, monkeypatch
):
    original_save, saved_tables = Workspace.save, []

    def fail_on_first_summary_save(self, name, df, *args):
        saved_tables.append(name)
        if name == summary.SUMMARY_TABLE and saved_tables.count(name) == 1:
            original_save(self, name, df.limit(1))
            raise Stopped
        return original_save(self, name, df, *args)

    monkeypatch.setattr(Workspace, "save", fail_on_first_summary_save)
    with pytest.raises(Stopped):
        jobs.order_analytics_run(spark, data_dir, "monday", workspace)
    assert collect_sorted_rows(
        jobs.order_analytics_run(spark, data_dir, "monday", workspace)
    ) == [
        ("segment_net_revenue", 1, None, "AUTOMOBILE", 0.03),
        ("segment_net_revenue", 2, None, None, None),
        ("top_customer_names", 1, "Ann", "AUTOMOBILE", 0.02),
        ("top_customer_names", 2, "Bo", "AUTOMOBILE", 0.01),
        ("top_customer_names", 3, None, None, None),
    ]
    assert saved_tables.count("lineitem") == 1


def test_preview_returns_distinct_source_rows(spark):
    preview_df = jobs.preview_customers(spark, sample_dir())
    customers_df = spark.read.parquet(f"{sample_dir()}/customer.parquet")
    preview_rows = set(collect_sorted_rows(preview_df))
    assert len(preview_rows) == 10 and preview_rows <= set(
        collect_sorted_rows(customers_df, *preview_df.columns)
    )


def test_approx_distinct_counts_are_within_tolerance(spark):
    exact_sql = """
        SELECT c_mktsegment, n_name, count(*), count(DISTINCT o_orderkey),
               count(DISTINCT l_suppkey), count(DISTINCT l_partkey)
        FROM lineitem, orders, customer, nation
        WHERE l_orderkey = o_orderkey AND o_custkey = c_custkey AND c_nationkey = n_nationkey
        GROUP BY ALL"""
    data_dir = sample_dir("sf0.1")
    assert_estimates_within_tolerance(
        jobs.approx_order_breadth(spark, data_dir), exact_sql, data_dir
    )


def test_approx_distinct_count_is_zero_when_all_keys_are_null(spark, data_dir):
    assert collect_sorted_rows(jobs.approx_order_breadth(spark, data_dir)) == [
        ("AUTOMOBILE", "JAPAN", 4, 3, 1, 2),
        (None, "JAPAN", 1, 1, 0, 0),
    ]


def test_top_customers_includes_duplicates_and_ranks_null_revenue_last(spark, data_dir):
    assert collect_sorted_rows(jobs.top_customers(spark, data_dir)) == [
        (1, 1, "Ann", "AUTOMOBILE", "JAPAN", 2, 0.02, 3.0, 1, 2),
        (2, 2, "Bo", "AUTOMOBILE", "JAPAN", 1, 0.01, 2.0, 0, 1),
        (3, 3, None, None, "JAPAN", 1, None, None, 0, 0),
    ]
