"""Upstream lineage tracing and downstream impact analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from lakesteward.operators.combine import attach_rollups
from lakesteward.operators.traversal import (
    find_reachable_edges,
    find_nearest_origin,
    find_reachable_nodes,
    reverse_edges,
)
from lakesteward.plans.audit.events import get_user_reads
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import COLUMN_KEY
from lakesteward.plans.lineage.flows import (
    get_column_edges,
    get_column_flows,
    build_column_node,
    get_table_edges,
)
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.scratch import materialize


def get_certified_tables(tables_df: DataFrame) -> DataFrame:
    """Return the ``table_full_name`` of every certified table."""
    return (
        assets.add_table_full_name(tables_df)
        .filter("certified")
        .select("table_full_name")
    )


def find_upstream_tables(lineage_df: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Return all upstream tables of each start table. Start tables must be distinct."""
    origins = start_tables.select(col("table_full_name").alias("origin"))
    return _traverse_upstream(get_table_edges(lineage_df), origins).toDF(
        "table_full_name", "upstream_table", "depth", "is_origin"
    )


def find_column_sources(lineage_df: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Return all upstream columns of each derived column in the start tables."""
    flows = get_column_flows(lineage_df)
    derived_columns = flows.select("target.*").join(
        start_tables.hint("merge"), "table_full_name", "left_semi"
    )
    origins = materialize(
        derived_columns.distinct().select(build_column_node().alias("origin"))
    )
    edges = reverse_edges(find_reachable_edges(reverse_edges(flows), origins))
    return (
        _traverse_upstream(edges, origins)
        .select("origin.*", "node.*", "depth", "is_origin")
        .toDF(*COLUMN_KEY, "source_table", "source_column", "depth", "is_origin")
    )


def compute_downstream_impact(
    lineage_df: DataFrame, tables_df: DataFrame, audit_df: DataFrame, table_name: str
) -> DataFrame:
    """Return all tables downstream of a table, each with its owner and distinct reader count."""
    origins = create_literal_df(
        lineage_df.sparkSession, [(table_name,)], "origin string"
    )
    downstream_tables = find_nearest_origin(
        get_table_edges(lineage_df), origins
    ).select(col("node").alias("table_full_name"), "depth")
    owners = assets.add_table_full_name(tables_df).select(
        "table_full_name", "table_owner"
    )
    reader_counts = (
        get_user_reads(audit_df)
        .groupBy("table_full_name")
        .agg(count_distinct("email").alias("reader_count"))
    )
    tables_with_owners = downstream_tables.join(owners, "table_full_name", "left")
    return attach_rollups(tables_with_owners, [reader_counts], "table_full_name")


def compute_column_impact(
    lineage_df: DataFrame, tables_df: DataFrame, table_name: str
) -> DataFrame:
    """Return all columns downstream of each column in a table, with their table owners."""
    origins = get_column_flows(lineage_df).select(col("source").alias("origin"))
    origins = origins.filter(col("origin.table_full_name") == table_name).distinct()
    owners = assets.add_table_full_name(tables_df).select(
        "table_full_name", "table_owner"
    )
    return (
        find_reachable_nodes(get_column_edges(lineage_df, origins), origins)
        .select(col("origin.column_name").alias("changed_column"), "node.*", "depth")
        .join(owners, "table_full_name", "left")
        .select("changed_column", *COLUMN_KEY, "depth", "table_owner")
    )


def find_untagged_derived_columns(
    lineage_df: DataFrame, tags_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Return derived columns missing the confidential tag, with the nearest confidential source."""
    sensitivity_tags = assets.column_tags(tags_df).filter(
        col("tag_name") == assets.SENSITIVITY
    )
    confidential_columns = sensitivity_tags.filter(assets.is_confidential()).select(
        build_column_node().alias("origin")
    )
    non_confidential_tags = sensitivity_tags.filter(~assets.is_confidential())
    sharing_status = assets.add_table_full_name(tables_df).select(
        "table_full_name", assets.is_shared().alias("is_shared")
    )
    # Force sort-merge joins: tags and tables grow with the catalog, but compress so well that
    # Spark would otherwise broadcast them.
    return (
        find_nearest_origin(
            get_column_edges(lineage_df, confidential_columns), confidential_columns
        )
        .select("node.*", "depth", "origin")
        .join(non_confidential_tags.hint("merge"), COLUMN_KEY, "left")
        .join(sharing_status.hint("merge"), "table_full_name", "left")
        .select(
            *COLUMN_KEY,
            "depth",
            col("origin.table_full_name").alias("origin_table"),
            col("origin.column_name").alias("origin_column"),
            col("tag_value").alias("current_value"),
            coalesce("is_shared", lit(False)).alias("is_shared"),
        )
    )


def _traverse_upstream(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each origin's upstream nodes; ``is_origin`` flags nodes with no incoming edges."""
    # Materialize the aggregate before joining so Spark can split partitions skewed by a hot source.
    target_nodes = materialize(
        edges.select(
            col("target").alias("node"), lit(False).alias("is_origin")
        ).distinct()
    )
    return (
        find_reachable_nodes(reverse_edges(edges), origins)
        .join(target_nodes, "node", "left")
        .select("origin", "node", "depth", "is_origin")
        .fillna(True, ["is_origin"])
    )
