"""Table lineage graph analysis: cycles, connected components and topological rebuild order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    posexplode,
    when,
)

from lakesteward.operators.components import strong_components, weak_components
from lakesteward.operators.skew import with_group_totals
from lakesteward.operators.traversal import compute_longest_path_depths
from lakesteward.plans.lineage.flows import get_table_edges, get_table_flows
from lakesteward.sources.scratch import materialize


def find_cycles(lineage_df: DataFrame) -> DataFrame:
    """Return tables in dependency cycles, each with its component's name and size."""
    components = _label_components(
        strong_components(get_table_edges(lineage_df)), "cycle"
    )
    return components.filter(col("cycle_size") > 1)


def find_connected_components(lineage_df: DataFrame) -> DataFrame:
    """Return each table in the log with the name and size of its weakly connected component."""
    flows = materialize(get_table_flows(lineage_df).distinct())
    edges = flows.filter(col("source") != col("target"))
    node_components = (
        flows.select(explode(array_compact(array("source", "target"))).alias("node"))
        .distinct()
        .join(weak_components(edges), "node", "left")
        .select("node", coalesce("component", "node").alias("component"))
    )
    return _label_components(materialize(node_components), "island")


def compute_rebuild_order(lineage_df: DataFrame) -> DataFrame:
    """Return each connected table's topological level, or null if in or downstream of a cycle."""
    edges = get_table_edges(lineage_df)
    in_degrees = (
        edges.select(posexplode(array("source", "target")).alias("is_target", "node"))
        .groupBy("node")
        .agg(F.sum("is_target").alias("source_count"))
    )
    level = when(col("source_count") == 0, 0).otherwise(col("depth"))
    return in_degrees.join(compute_longest_path_depths(edges), "node", "left").select(
        col("node").alias("table_full_name"), "source_count", level.alias("wave")
    )


def _label_components(node_components: DataFrame, prefix: str) -> DataFrame:
    name_col = f"{prefix}_name"
    size_col = f"{prefix}_size"
    labeled_nodes = with_group_totals(
        node_components,
        "component",
        F.min("node").alias(name_col),
        count("*").alias(size_col),
    )
    return labeled_nodes.select(
        col("node").alias("table_full_name"), name_col, size_col
    )
