"""Rankings and aggregates for customers, segments and parts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    zeroifnull,
)

from lakesteward.operators.ranking import rank_rows, top_ranked
from lakesteward.operators.subset import subset_children
from lakesteward.plans.orders.model import Sales
from lakesteward.plans.orders.summary import (
    count_distinct_suppliers_and_parts,
    build_customer_profiles,
    compute_customer_totals,
    aggregate_line_items,
    join_order_lines,
)
from lakesteward.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
BREADTH_SKETCH_BITS = 14


def count_customers_by_segment(customer: DataFrame) -> DataFrame:
    """Rank segments by descending customer count, including customers with no orders."""
    counts = customer.groupBy("c_mktsegment").agg(count("*").alias("customers"))
    return rank_rows(counts, [desc("customers"), asc_nulls_last("c_mktsegment")])


def compute_table_totals(df: DataFrame, column: str) -> DataFrame:
    """Return the row count and a column's maximum as a quick check for row filters or masking."""
    return df.agg(count("*").alias("row_count"), F.max(column).alias("max_value"))


def segment_net_revenue(summary: DataFrame) -> DataFrame:
    """Sum rounded customer revenue per segment and rank the totals in descending order."""
    totals = summary.groupBy("c_mktsegment").agg(
        F.sum("net_revenue").alias("net_revenue")
    )
    return rank_segments(totals)


def rank_segments(segments: DataFrame) -> DataFrame:
    """Rank segments by ``net_revenue`` in descending order."""
    return rank_rows(segments, [desc("net_revenue"), asc_nulls_last("c_mktsegment")])


def segment_order_count(sales: Sales, segment: str) -> DataFrame:
    """Return one row with the segment's order count, using the same rules as the summary."""
    segment_customers = build_customer_profiles(sales.customer, sales.nation).filter(
        col("c_mktsegment") == segment
    )
    orders_with_lines = sales.lineitem.select(
        col("l_orderkey").alias("o_orderkey")
    ).distinct()
    return (
        subset_children(sales.orders, "o_custkey", segment_customers, "c_custkey")
        .join(orders_with_lines, "o_orderkey")
        .agg(lit(segment).alias("c_mktsegment"), count("*").alias("order_count"))
    )


def count_segment_orders_from_summary(summary: DataFrame, segment: str) -> DataFrame:
    """Compute the same result as ``segment_order_count`` from the customer summary."""
    order_count = zeroifnull(F.sum("order_count")).alias("order_count")
    segment_customers = summary.filter(col("c_mktsegment") == segment)
    return segment_customers.agg(lit(segment).alias("c_mktsegment"), order_count)


def get_top_customers_by_revenue(summary: DataFrame, limit: int) -> DataFrame:
    """Return the summary rows with the highest net revenue."""
    return top_ranked(summary, [desc("net_revenue"), "c_custkey"], limit)


def top_customer_names(summary: DataFrame, limit: int) -> DataFrame:
    """Return the rank, name, segment and revenue of the top customers by net revenue."""
    return get_top_customers_by_revenue(summary, limit).select(
        "rank", "c_name", "c_mktsegment", "net_revenue"
    )


def top_customers(sales: Sales, limit: int) -> DataFrame:
    """Compute the same result as ``get_top_customers_by_revenue`` without a stored summary.

    Distinct counts are computed only for the top customers.
    """
    profiles = build_customer_profiles(sales.customer, sales.nation)
    totals = profiles.join(
        compute_customer_totals(sales.orders, sales.lineitem), "c_custkey"
    )
    top_customers_df = materialize(get_top_customers_by_revenue(totals, limit))
    customer_orders = materialize(
        subset_children(
            sales.orders.select("o_orderkey", "o_custkey"),
            "o_custkey",
            top_customers_df,
            "c_custkey",
        )
    )
    return (
        top_customers_df.join(
            count_distinct_suppliers_and_parts(customer_orders, sales.lineitem),
            "c_custkey",
        )
        .select(*top_customers_df.columns, "distinct_suppliers", "distinct_parts")
        .orderBy("rank")
    )


def customers_by_supplier_count(sales: Sales, limit: int) -> DataFrame:
    """Return the top customers by distinct supplier count, computed from their line items."""
    profiles = build_customer_profiles(sales.customer, sales.nation)
    distinct_counts = profiles.join(
        count_distinct_suppliers_and_parts(sales.orders, sales.lineitem), "c_custkey"
    )
    return get_top_customers_by_supplier_count(distinct_counts, limit)


def get_top_customers_by_supplier_count(summary: DataFrame, limit: int) -> DataFrame:
    """Return the top customers in the summary by distinct supplier count."""
    supplier_counts = summary.select(
        "c_custkey", "c_name", "c_mktsegment", "distinct_suppliers"
    )
    return top_ranked(supplier_counts, [desc("distinct_suppliers"), "c_custkey"], limit)


def most_ordered_parts(lineitem: DataFrame, part: DataFrame, limit: int) -> DataFrame:
    """Return the top parts by total quantity ordered, excluding keys missing from ``part``."""
    part_totals = (
        aggregate_line_items(lineitem, "l_partkey")
        .join(part, col("l_partkey") == col("p_partkey"))
        .select("p_partkey", "p_name", "total_quantity", "line_count")
    )
    return top_ranked(part_totals, [desc("total_quantity"), "p_partkey"], limit)


def estimate_distinct_counts(sales: Sales) -> DataFrame:
    """Estimate distinct orders, suppliers and parts per segment and nation using HyperLogLog."""

    def estimate_cardinality(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, BREADTH_SKETCH_BITS))

    return (
        join_order_lines(sales)
        .groupBy("c_mktsegment", "nation")
        .agg(
            count("*").alias("line_count"),
            estimate_cardinality("o_orderkey").alias("approx_orders"),
            estimate_cardinality("l_suppkey").alias("approx_suppliers"),
            estimate_cardinality("l_partkey").alias("approx_parts"),
        )
    )
