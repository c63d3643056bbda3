"""Build the per-customer order summary.

A single aggregation with sums and three distinct counts would shuffle four wide copies of every
line item. Instead, sums are pre-aggregated to one row per order before any join, which also makes
the order count a plain count. The remaining distinct counts need only two narrow copies.
Every aggregation uses map-side partial aggregation, and distinct values are shuffled by customer
and value, so a skewed order or customer key never ends up in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lakesteward.functions.numbers import as_money
from lakesteward.plans.orders.model import Sales
from lakesteward.sources.workspace import Workspace

SUMMARY_TABLE = "order_analysis_summary"
SEGMENT_VIEW = "segment_revenue_view"


def build_customer_profiles(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Join customers to their nation name, dropping customers with no matching nation."""
    return customer.join(nation, col("c_nationkey") == col("n_nationkey")).select(
        "c_custkey", "c_name", "c_mktsegment", col("n_name").alias("nation")
    )


def join_order_lines(sales: Sales) -> DataFrame:
    """Join line items to their order, customer and nation, dropping unmatched rows."""
    profiles = build_customer_profiles(sales.customer, sales.nation)
    customer_orders = sales.orders.join(profiles, col("o_custkey") == col("c_custkey"))
    return sales.lineitem.join(customer_orders, col("l_orderkey") == col("o_orderkey"))


def aggregate_line_items(lineitem: DataFrame, group_key: str) -> DataFrame:
    """Aggregate unrounded net revenue, quantity and line count by ``group_key``."""
    return lineitem.groupBy(group_key).agg(
        F.sum(as_money("l_extendedprice") * (1 - as_money("l_discount"))).alias(
            "net_revenue"
        ),
        F.sum(as_money("l_quantity")).alias("total_quantity"),
        count("*").alias("line_count"),
    )


def compute_customer_totals(
    orders: DataFrame, lineitem: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute order count, net revenue and quantity per customer.

    Revenue is rounded once, after the final sum. ``extra_aggs`` are additional aggregate
    expressions over the customer's orders that have line items.
    """
    return (
        aggregate_line_items(lineitem, "l_orderkey")
        .join(orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            count("*").alias("order_count"),
            F.round(F.sum("net_revenue"), 2).cast("decimal(38,2)").alias("net_revenue"),
            F.sum("total_quantity").alias("total_quantity"),
            *extra_aggs,
        )
    )


def count_distinct_suppliers_and_parts(
    orders: DataFrame, lineitem: DataFrame
) -> DataFrame:
    """Return exact distinct counts of suppliers and parts per customer."""
    return (
        lineitem.join(orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            count_distinct("l_suppkey").alias("distinct_suppliers"),
            count_distinct("l_partkey").alias("distinct_parts"),
        )
    )


def compute_customer_metrics(
    orders: DataFrame, lineitem: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Combine each customer's totals with their distinct supplier and part counts."""
    # Both sides have the same keys. A left join lets Spark prune the distinct counts when unused.
    distinct_counts = count_distinct_suppliers_and_parts(orders, lineitem)
    return compute_customer_totals(orders, lineitem, *extra_aggs).join(
        distinct_counts, "c_custkey", "left"
    )


def build_order_summary(sales: Sales, *extra_aggs: Column) -> DataFrame:
    """Return one summary row per customer that has a nation, an order and a line item.

    Amounts are exact decimals.
    """
    profiles = build_customer_profiles(sales.customer, sales.nation)
    return profiles.join(
        compute_customer_metrics(sales.orders, sales.lineitem, *extra_aggs), "c_custkey"
    )


def write_summary(sales: Sales, workspace: Workspace) -> DataFrame:
    """Create or replace the summary table and return the saved table."""
    comment = "Per customer: orders, net revenue, quantity and the number of suppliers and parts"
    return workspace.save(SUMMARY_TABLE, build_order_summary(sales), comment)


def create_segment_view(workspace: Workspace) -> DataFrame:
    """Create or replace the view that aggregates the summary table by market segment."""
    query = f"""
        SELECT c_mktsegment, count(*) AS customers, sum(order_count) AS orders,
               sum(net_revenue) AS net_revenue, sum(total_quantity) AS quantity
        FROM {workspace.qualified(SUMMARY_TABLE)}
        GROUP BY ALL"""
    return workspace.define_view(
        SEGMENT_VIEW, query, "Totals of the buyers in each segment"
    )
