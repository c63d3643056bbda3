"""Lineage jobs that read tables from a data directory. Graph traversals have no depth limit."""

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.plans.lineage import flows, structure, tracing
from lakesteward.sources.dataset import Dataset


def direct_upstreams(
    spark: SparkSession,
    data_dir: str,
    target: str = defaults.ORDER_SUMMARY_TABLE,
    limit: int = 20,
) -> DataFrame:
    """List the latest lineage events for a target table.

    Returns table-level events only, including duplicates and loads from external sources.
    """
    return flows.direct_upstreams(_read_lineage_log(spark, data_dir), target, limit)


def cross_source_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-catalog flows and how many of them originate in external systems.

    Returns one row per pair of different catalogs. A flow is a distinct source-target table pair.
    """
    lineage_df, tables_df = Dataset(spark, data_dir).tables(
        "lineage_log", "catalog_tables"
    )
    return flows.count_cross_catalog_flows(lineage_df, tables_df)


def trace_upstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all upstream tables of each certified table.

    Returns one row per table and upstream table, with the shortest path length. ``is_origin``
    flags upstream tables that have no upstream dependencies of their own.
    """
    return tracing.find_upstream_tables(
        _read_lineage_log(spark, data_dir), _read_certified_tables(spark, data_dir)
    )


def trace_column_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all upstream columns of each column in a certified table.

    Returns one row per column and source column, with the shortest path length. Table-level
    lineage is ignored.
    """
    return tracing.find_column_sources(
        _read_lineage_log(spark, data_dir), _read_certified_tables(spark, data_dir)
    )


def trace_downstream_impact(
    spark: SparkSession, data_dir: str, table: str = defaults.CUSTOMER_TABLE
) -> DataFrame:
    """Find all tables downstream of a table, with their owners and reader counts.

    Returns one row per downstream table, with the shortest path length.
    """
    inputs = Dataset(spark, data_dir).tables(
        "lineage_log", "catalog_tables", "audit_log"
    )
    return tracing.compute_downstream_impact(*inputs, table)


def trace_column_impact(
    spark: SparkSession, data_dir: str, table: str = defaults.CUSTOMER_TABLE
) -> DataFrame:
    """Find the downstream columns affected by a change to each column of a table.

    Returns one row per changed column and downstream column, with the shortest path length and
    the downstream table's owner.
    """
    lineage_df, tables_df = Dataset(spark, data_dir).tables(
        "lineage_log", "catalog_tables"
    )
    return tracing.compute_column_impact(lineage_df, tables_df, table)


def propagate_confidential_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns derived from confidential columns that lack the tag and so are not masked.

    Each row includes the nearest upstream confidential column, the current sensitivity value, if
    any, and whether the table is shared. Tags are not modified.
    """
    inputs = Dataset(spark, data_dir).tables(
        "lineage_log", "asset_tags", "catalog_tables"
    )
    return tracing.find_untagged_derived_columns(*inputs)


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables with circular dependencies (strongly connected components).

    Returns one row per table in a cycle. Each component is labeled with its minimum table name.
    Self-loops do not count as cycles.
    """
    return structure.find_cycles(_read_lineage_log(spark, data_dir))


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort tables topologically into waves, so each is rebuilt after all its sources.

    Tables without sources are in wave 0. ``wave`` is null for tables in or downstream of a cycle.
    """
    return structure.compute_rebuild_order(_read_lineage_log(spark, data_dir))


def lineage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into connected components that can be migrated or retired independently.

    Returns one row per table in the lineage log. Edge direction is ignored, and each component
    (island) is labeled with its minimum table name.
    """
    return structure.find_connected_components(_read_lineage_log(spark, data_dir))


def _read_lineage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("lineage_log")


def _read_certified_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.get_certified_tables(
        Dataset(spark, data_dir).table("catalog_tables")
    )
