"""Keeping a stored customer summary current as orders arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, desc, lit, when

from lakesteward.operators.ranking import top_per_group
from lakesteward.operators.subset import subset_children
from lakesteward.plans.orders.model import Sales
from lakesteward.plans.orders.summary import build_order_summary
from lakesteward.sources.change_log import ChangeLog
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

SUMMARY_SCHEMA = """
    c_custkey bigint, c_name string, c_mktsegment string, nation string, order_count bigint,
    net_revenue decimal(38,2), total_quantity decimal(38,2), distinct_suppliers bigint,
    distinct_parts bigint, change string, version bigint"""


def get_summary_change_log(workspace: Workspace) -> ChangeLog:
    """The stored summary; ``change`` tells what the last load to touch a customer did."""
    return ChangeLog(
        workspace.folder("refreshed_order_summary"), SUMMARY_SCHEMA, _get_latest_records
    )


def write_baseline(summary: ChangeLog, sales: Sales) -> None:
    """Fill the table from the orders known so far. Once that is done, this does nothing."""
    if not summary.version():
        summary.upsert(
            build_order_summary(sales).withColumn("change", lit("unchanged"))
        )


def refresh_customers(summary: ChangeLog, sales: Sales, is_new: Column) -> None:
    """Upsert the customers who have lines in the orders that meet ``is_new``.

    Distinct counts and rounded revenue can't be added up, so those customers are recomputed from
    all their orders. Nothing is derived from the stored rows, which makes a rerun harmless.
    """
    buyers = (
        sales.orders.filter(is_new).select(col("o_custkey").alias("buyer")).distinct()
    )
    # Both are stored, so that a small load is seen to be small and the lines aren't shuffled.
    orders = sales.orders.select("o_orderkey", "o_custkey", is_new.alias("is_new"))
    their_orders = materialize(
        subset_children(orders, "o_custkey", materialize(buyers), "buyer")
    )
    change = when(bool_and("is_new"), "inserted").when(bool_or("is_new"), "updated")
    rebuilt = build_order_summary(
        sales._replace(orders=their_orders), change.alias("change")
    )
    summary.upsert(
        rebuilt.dropna(subset="change").withColumn("version", lit(summary.version()))
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return top_per_group(rows, ["c_custkey"], [desc("version")], 1).drop("rank")
