"""Order jobs that read tables from a data directory.

Jobs write to a scratch workspace if none is provided. If the provided workspace contains the
customer summary, reports read it instead of the source tables.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesteward import defaults
from lakesteward.functions.numbers import cast_decimals_to_double
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.subset import preview
from lakesteward.plans.orders import documentation, loading, refresh, reports, summary
from lakesteward.plans.orders.model import ORDER_TABLES, Sales
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.workspace import Workspace


def ingest_order_tables(
    spark: SparkSession,
    data_dir: str,
    order_count: int = 5000,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Load a referentially consistent subset of the order tables and return load statistics.

    Master tables are copied in full. Only the ``order_count`` orders with the lowest keys and
    their line items are loaded, so joins still match. Returns one row per table with its row
    count and the distinct count, minimum and maximum of its first column.
    """
    workspace = workspace or Workspace.scratch(spark)
    loading.ingest_working_set(Dataset(spark, data_dir), workspace, order_count)
    return loading.build_load_report(workspace)


def document_order_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the order tables with comments and keys, and return their data dictionary.

    Returns one row per column, read from the stored metadata. Keys are recorded but not enforced,
    and a primary key column is declared NOT NULL only if it contains no nulls.
    """
    workspace = workspace or Workspace.scratch(spark)
    documentation.publish_order_tables(Dataset(spark, data_dir), workspace)
    return documentation.build_data_dictionary(workspace, ORDER_TABLES)


def order_analysis_summary(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write a per-customer summary of orders, net revenue, quantity, suppliers and parts.

    Returns one row per customer with a matching nation and at least one line item. Line items
    are not deduplicated. Revenue is price net of discount, summed exactly and rounded to cents
    once per customer.
    """
    workspace = workspace or Workspace.scratch(spark)
    return cast_decimals_to_double(
        summary.write_summary(_read_sales(spark, data_dir), workspace)
    )


def segment_revenue_view(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the customer summary, then create and query the segment view over it.

    Returns one row per segment, including null, ranked by revenue. The view counts only customers
    with purchases and sums their rounded revenues. It stays current when the summary is
    overwritten.
    """
    workspace = workspace or Workspace.scratch(spark)
    summary.write_summary(_read_sales(spark, data_dir), workspace)
    return cast_decimals_to_double(
        reports.rank_segments(summary.create_segment_view(workspace))
    )


def order_analytics_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run the idempotent order pipeline from ingestion through reporting.

    Nothing is written unless all seven sources can be opened. Returns the segments ranked by
    revenue and the top five customers. A restart with the same ``run_id`` skips completed tables.
    """
    workspace = workspace or Workspace.scratch(spark)
    results = loading.run_order_analytics(Dataset(spark, data_dir), workspace, run_id)
    return cast_decimals_to_double(results)


def refresh_order_summary(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = defaults.NEW_ORDERS_SINCE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Incrementally refresh the stored summary with new orders and report which customers changed.

    Orders dated before ``new_since`` or with a null date form the baseline. The result matches a
    full rebuild, with each customer marked as inserted, updated or unchanged.
    """
    sales = _read_sales(spark, data_dir)
    is_new = col("o_orderdate").isNotNull() & (
        col("o_orderdate") >= timestamp_literal(new_since)
    )
    change_log = refresh.get_summary_change_log(workspace or Workspace.scratch(spark))
    refresh.write_baseline(
        change_log, sales._replace(orders=sales.orders.filter(~is_new))
    )
    refresh.refresh_customers(change_log, sales, is_new)
    return cast_decimals_to_double(change_log.read().drop("version"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line item with its order, customer and nation, to drill into the summary."""
    return summary.join_order_lines(_read_sales(spark, data_dir)).drop(
        "l_orderkey", "o_custkey"
    )


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per market segment as a post-load check.

    Includes customers with no orders and the null segment, so the counts sum to the table's row
    count.
    """
    return reports.count_customers_by_segment(
        Dataset(spark, data_dir).table("customer")
    )


def table_totals(
    spark: SparkSession,
    data_dir: str,
    table: str = "customer",
    column: str = "c_acctbal",
) -> DataFrame:
    """Return the row count and a column's maximum, to compare with a read under access policies."""
    return reports.compute_table_totals(Dataset(spark, data_dir).table(table), column)


def segment_net_revenue(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rank the market segments by net revenue."""
    customer_summary = _find_stored_summary(workspace) or summary.build_order_summary(
        _read_sales(spark, data_dir)
    )
    return cast_decimals_to_double(reports.segment_net_revenue(customer_summary))


def segment_order_count(
    spark: SparkSession,
    data_dir: str,
    segment: str = "AUTOMOBILE",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Count a market segment's orders using the same rules as the customer summary.

    Always returns one row. An order is counted if it has a line item and its customer has a
    matching nation.
    """
    if stored_summary := _find_stored_summary(workspace):
        return reports.count_segment_orders_from_summary(stored_summary, segment)
    return reports.segment_order_count(_read_sales(spark, data_dir), segment)


def top_customers(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    workspace: Workspace | None = None,
) -> DataFrame:
    """List the top customers by net revenue, with all their summary metrics.

    Ties are broken by ascending customer key. Customers with no priced line items sort last.
    """
    if stored_summary := _find_stored_summary(workspace):
        return cast_decimals_to_double(
            reports.get_top_customers_by_revenue(stored_summary, limit)
        )
    return cast_decimals_to_double(
        reports.top_customers(_read_sales(spark, data_dir), limit)
    )


def top_customer_names(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    workspace: Workspace | None = None,
) -> DataFrame:
    """List the names of the top customers by net revenue."""
    customer_summary = _find_stored_summary(workspace) or summary.build_order_summary(
        _read_sales(spark, data_dir)
    )
    return cast_decimals_to_double(reports.top_customer_names(customer_summary, limit))


def most_ordered_parts(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """List the top parts by total quantity ordered.

    Includes all line items with a matching part, even those with no matching order. Ties are
    broken by ascending part key.
    """
    lineitem, part = Dataset(spark, data_dir).tables("lineitem", "part")
    return cast_decimals_to_double(reports.most_ordered_parts(lineitem, part, limit))


def customers_by_supplier_count(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    workspace: Workspace | None = None,
) -> DataFrame:
    """List the top customers by distinct supplier count.

    The distinct count of supplier keys is exact. Ties are broken by ascending customer key.
    """
    if stored_summary := _find_stored_summary(workspace):
        return reports.get_top_customers_by_supplier_count(stored_summary, limit)
    return reports.customers_by_supplier_count(_read_sales(spark, data_dir), limit)


def approx_order_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, supplier and part counts per segment and nation.

    The line count is exact. The three distinct counts use HyperLogLog sketches to avoid shuffling
    every key and are typically accurate to within 1%.
    """
    return reports.estimate_distinct_counts(_read_sales(spark, data_dir))


def preview_customers(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("c_custkey", "c_name", "c_mktsegment", "c_acctbal"),
    limit: int = 10,
) -> DataFrame:
    """Preview a few customer rows to inspect the data and confirm that the table is readable."""
    return preview(Dataset(spark, data_dir).table("customer"), columns, limit)


def _read_sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.read(Dataset(spark, data_dir))


def _find_stored_summary(workspace: Workspace | None) -> DataFrame | None:
    return workspace and workspace.find(summary.SUMMARY_TABLE)
