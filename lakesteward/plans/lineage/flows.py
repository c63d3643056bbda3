"""Build table-level and column-level graphs from the lineage log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    struct,
)

from lakesteward.functions.names import extract_catalog
from lakesteward.functions.numbers import indicator
from lakesteward.operators.ranking import top_ranked
from lakesteward.operators.traversal import find_reachable_edges, simple_edges
from lakesteward.plans.catalog.assets import add_table_full_name

SOURCE_TABLE = "source_table_full_name"
TARGET_TABLE = "target_table_full_name"
SOURCE_COLUMN = "source_column_name"
TARGET_COLUMN = "target_column_name"


def get_table_flows(lineage_df: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` table of every lineage record.

    ``source`` is null for external loads, and ``target`` is null for read-only queries.
    """
    return lineage_df.select(
        col(SOURCE_TABLE).alias("source"), col(TARGET_TABLE).alias("target")
    )


def get_table_edges(lineage_df: DataFrame) -> DataFrame:
    """Return distinct table edges from table- and column-level records, excluding self-loops."""
    return simple_edges(get_table_flows(lineage_df))


def build_column_node(
    table: str = "table_full_name", column: str = "column_name"
) -> Column:
    """Build a column's graph node as a struct that sorts by table name, then column name."""
    return struct(col(table).alias("table_full_name"), col(column).alias("column_name"))


def get_column_flows(lineage_df: DataFrame) -> DataFrame:
    """Return ``source`` and ``target`` column nodes for every record that specifies both."""
    column_lineage_df = lineage_df.dropna(
        subset=[SOURCE_TABLE, SOURCE_COLUMN, TARGET_TABLE, TARGET_COLUMN]
    )
    return column_lineage_df.select(
        build_column_node(SOURCE_TABLE, SOURCE_COLUMN).alias("source"),
        build_column_node(TARGET_TABLE, TARGET_COLUMN).alias("target"),
    )


def get_column_edges(
    lineage_df: DataFrame, origins: DataFrame | None = None
) -> DataFrame:
    """Return distinct column edges, excluding self-loops.

    If ``origins`` is provided, edges unreachable from those nodes may be pruned.
    """
    flows = get_column_flows(lineage_df)
    return (
        simple_edges(flows) if origins is None else find_reachable_edges(flows, origins)
    )


def direct_upstreams(lineage_df: DataFrame, target: str, limit: int) -> DataFrame:
    """Return the latest table-level flows into ``target``, keeping duplicates and external loads."""
    is_table_level = col(SOURCE_COLUMN).isNull() & col(TARGET_COLUMN).isNull()
    flows = lineage_df.filter(is_table_level & (col(TARGET_TABLE) == target))
    order = [desc("event_time"), asc_nulls_last(SOURCE_TABLE)]
    return top_ranked(
        flows.select(SOURCE_TABLE, TARGET_TABLE, "event_time"), order, limit
    )


def count_cross_catalog_flows(lineage_df: DataFrame, tables: DataFrame) -> DataFrame:
    """Count distinct cross-catalog table flows per source and target catalog.

    ``foreign_flows`` counts flows whose source is a foreign table in an external system.
    """
    source_catalog = extract_catalog(SOURCE_TABLE)
    target_catalog = extract_catalog(TARGET_TABLE)
    table_types = add_table_full_name(tables).select(
        col("table_full_name").alias(SOURCE_TABLE), "table_type"
    )
    return (
        lineage_df.filter(source_catalog != target_catalog)
        .groupBy(SOURCE_TABLE, target_catalog.alias("target_catalog"))
        .agg(
            count_distinct(TARGET_TABLE).alias("flows"),
            F.max("event_time").alias("last_seen"),
        )
        .join(table_types, SOURCE_TABLE, "left")
        .groupBy(source_catalog.alias("source_catalog"), "target_catalog")
        .agg(
            count("*").alias("source_tables"),
            F.sum("flows").alias("flows"),
            F.sum(col("flows") * indicator(col("table_type") == "FOREIGN")).alias(
                "foreign_flows"
            ),
            F.max("last_seen").alias("last_seen"),
        )
    )
