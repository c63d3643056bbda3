"""Load the order tables into a workspace, standalone or as the first stage of the pipeline."""

from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from lakesteward.operators.combine import run_concurrently, union_all
from lakesteward.operators.subset import subset_children, subset_parents
from lakesteward.plans.orders.model import MASTER_TABLES, ORDER_TABLES, Sales
from lakesteward.plans.orders.reports import segment_net_revenue, top_customer_names
from lakesteward.plans.orders.summary import (
    SUMMARY_TABLE,
    create_segment_view,
    write_summary,
)
from lakesteward.sources.dataset import TableSource
from lakesteward.sources.workspace import Workspace

RUN_PROPERTY = "lakesteward.run_id"


class UnreadableSourceError(Exception):
    """Raised before any writes when one or more source tables cannot be read."""


def read_order_tables(source: TableSource) -> dict[str, DataFrame]:
    """Read all seven order tables, or raise a single error listing every unreadable table."""
    tables, failures = {}, {}
    for name in ORDER_TABLES:
        try:
            tables[name] = source.table(name)
        except (AnalysisException, Py4JJavaError) as error:
            failures[name] = error
    if failures:
        causes = ExceptionGroup("Errors per table", list(failures.values()))
        raise UnreadableSourceError(f"Cannot read {', '.join(failures)}") from causes
    return tables


def copy_tables(tables: Mapping[str, DataFrame], workspace: Workspace) -> None:
    """Copy the given tables to the workspace, overwriting any with the same name."""
    run_concurrently(
        workspace.spark, lambda name: workspace.save(name, tables[name]), tables
    )


def ingest_working_set(
    source: TableSource, workspace: Workspace, order_count: int
) -> None:
    """Load the full master tables, the first ``order_count`` orders by key and their line items."""
    tables = read_order_tables(source)
    master_tables = {name: tables[name] for name in MASTER_TABLES}
    orders = subset_parents(tables["orders"], "o_orderkey", order_count)
    copy_tables({**master_tables, "orders": orders}, workspace)
    stored_orders = workspace.table("orders")
    line_items = subset_children(
        tables["lineitem"], "l_orderkey", stored_orders, "o_orderkey"
    )
    workspace.save("lineitem", line_items)


def build_load_report(workspace: Workspace) -> DataFrame:
    """Return each order table's row count and its first column's distinct count, min and max."""

    def compute_table_stats(name: str) -> DataFrame:
        df = workspace.table(name)
        key = df[0].cast("bigint")
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return union_all(compute_table_stats(name) for name in ORDER_TABLES)


def run_order_analytics(
    source: TableSource, workspace: Workspace, run_id: str | None = None, limit: int = 5
) -> DataFrame:
    """Load and summarize orders, create the view, and report top customers and segment revenue.

    Every stage overwrites its output, so an interrupted run is safe to restart. If ``run_id`` is
    given, it is recorded on each completed table, and a restart with that ID skips those tables.
    """
    tables = read_order_tables(source)

    def run_stage(name: str, build_table: Callable[[], DataFrame]) -> None:
        if run_id is None:
            build_table()
        elif (
            not workspace.has(name)
            or workspace.properties(name).get(RUN_PROPERTY) != run_id
        ):
            build_table()
            workspace.set_property(name, RUN_PROPERTY, run_id)

    def load_table(name: str) -> None:
        run_stage(name, lambda: workspace.save(name, tables[name]))

    run_concurrently(workspace.spark, load_table, tables)
    run_stage(SUMMARY_TABLE, lambda: write_summary(Sales.read(workspace), workspace))
    create_segment_view(workspace)

    summary = workspace.table(SUMMARY_TABLE)
    reports = {
        "top_customer_names": top_customer_names(summary, limit),
        "segment_net_revenue": segment_net_revenue(summary),
    }
    return union_all(
        df.select(lit(report_name).alias("question"), "*")
        for report_name, df in reports.items()
    )
