"""DuckDB SQL equivalents of the lineage jobs with their default parameters."""

from lakesteward.plans.audit.sql import USER_READS
from lakesteward.plans.shared_sql import TABLES, TAGS

_TABLE_EDGES = """
    SELECT DISTINCT source_table_full_name AS source, target_table_full_name AS target
    FROM lineage_log WHERE source <> target"""

_COLUMN_EDGES = """
    SELECT DISTINCT [source_table_full_name, source_column_name] AS source,
                    [target_table_full_name, target_column_name] AS target
    FROM lineage_log WHERE list_count(source || target) = 4 AND source <> target"""


def _build_shortest_paths_sql(
    edges: str, origins: str, from_col: str = "source", to_col: str = "target"
) -> str:
    """Build a query for the minimum depth from each origin to itself and every reachable node."""
    return f"""
        WITH RECURSIVE edges AS MATERIALIZED ({edges}),
        paths (origin, node, depth) USING KEY (origin, node) AS (
            SELECT DISTINCT origin, origin, 0 FROM ({origins}) starts (origin)
            UNION ALL
            SELECT DISTINCT p.origin, e.{to_col}, p.depth + 1
            FROM paths p
            JOIN edges e ON e.{from_col} = p.node
            ANTI JOIN recurring.paths seen ON seen.origin = p.origin AND seen.node = e.{to_col})
        FROM paths"""


_CERTIFIED = f"SELECT table_full_name FROM ({TABLES}) WHERE certified"
_CERTIFIED_COLUMNS = f"SELECT target FROM edges WHERE target[1] IN ({_CERTIFIED})"
_CUSTOMER_COLUMNS = (
    "SELECT source FROM edges WHERE source[1] = 'main.sales_hub.customer'"
)
_CONFIDENTIAL_COLUMNS = f"""
    SELECT [table_full_name, column_name] FROM ({TAGS})
    WHERE confidential AND column_name IS NOT NULL"""

DIRECT_UPSTREAMS_SQL = """
    SELECT row_number() OVER (ORDER BY event_time DESC, source_table_full_name) AS rank,
           source_table_full_name, target_table_full_name, event_time
    FROM lineage_log
    WHERE source_column_name IS NULL AND target_column_name IS NULL
      AND target_table_full_name = 'main.sales_hub.order_analysis_summary'
    QUALIFY rank <= 20"""

CROSS_SOURCE_FLOWS_SQL = f"""
    SELECT split_part(source_table_full_name, '.', 1) AS source_catalog,
           split_part(target_table_full_name, '.', 1) AS target_catalog,
           count(DISTINCT source_table_full_name) AS source_tables, count(DISTINCT pair) AS flows,
           count(DISTINCT pair) FILTER (table_type = 'FOREIGN') AS foreign_flows,
           max(event_time) AS last_seen
    FROM (SELECT *, [source_table_full_name, target_table_full_name] AS pair FROM lineage_log)
    LEFT JOIN ({TABLES}) ON table_full_name = source_table_full_name
    WHERE list_count(pair) = 2 AND source_catalog <> target_catalog
    GROUP BY ALL"""

TRACE_UPSTREAM_TABLES_SQL = f"""
    SELECT origin AS table_full_name, node AS upstream_table, depth,
           node NOT IN (SELECT target FROM ({_TABLE_EDGES})) AS is_origin
    FROM ({_build_shortest_paths_sql(_TABLE_EDGES, _CERTIFIED, "target", "source")})
    WHERE depth > 0"""

TRACE_COLUMN_SOURCES_SQL = f"""
    SELECT origin[1] AS table_full_name, origin[2] AS column_name, node[1] AS source_table,
           node[2] AS source_column, depth,
           NOT EXISTS (FROM ({_COLUMN_EDGES}) WHERE target = node) AS is_origin
    FROM ({_build_shortest_paths_sql(_COLUMN_EDGES, _CERTIFIED_COLUMNS, "target", "source")})
    WHERE depth > 0"""

TRACE_DOWNSTREAM_IMPACT_SQL = f"""
    SELECT node AS table_full_name, depth, table_owner, count(DISTINCT email) AS reader_count
    FROM ({_build_shortest_paths_sql(_TABLE_EDGES, "SELECT 'main.sales_hub.customer'")})
    LEFT JOIN ({TABLES}) t ON t.table_full_name = node
    LEFT JOIN ({USER_READS}) r ON r.table_full_name = node
    WHERE depth > 0
    GROUP BY ALL"""

TRACE_COLUMN_IMPACT_SQL = f"""
    SELECT origin[2] AS changed_column, node[1] AS table_full_name, node[2] AS column_name, depth,
           table_owner
    FROM ({_build_shortest_paths_sql(_COLUMN_EDGES, _CUSTOMER_COLUMNS)})
    LEFT JOIN ({TABLES}) t ON t.table_full_name = node[1]
    WHERE depth > 0"""

PROPAGATE_CONFIDENTIAL_TAGS_SQL = f"""
    SELECT node[1] AS table_full_name, node[2] AS column_name, depth, origin[1] AS origin_table,
           origin[2] AS origin_column, tag_value AS current_value,
           coalesce(t.is_shared, false) AS is_shared
    FROM (FROM ({_build_shortest_paths_sql(_COLUMN_EDGES, _CONFIDENTIAL_COLUMNS)})
          QUALIFY row_number() OVER (PARTITION BY node ORDER BY depth, origin) = 1)
    LEFT JOIN (FROM ({TAGS}) WHERE tag_name = 'sensitivity') g
        ON g.table_full_name = node[1] AND g.column_name = node[2]
    LEFT JOIN ({TABLES}) t ON t.table_full_name = node[1]
    WHERE depth > 0"""

_ALL_PATHS = _build_shortest_paths_sql(_TABLE_EDGES, "SELECT source FROM edges")

LINEAGE_CYCLES_SQL = f"""
    WITH reach AS MATERIALIZED ({_ALL_PATHS})
    SELECT there.origin AS table_full_name, min(there.node) AS cycle_name, count(*) AS cycle_size
    FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin
    GROUP BY there.origin
    HAVING count(*) > 1"""

LINEAGE_REBUILD_ORDER_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_TABLE_EDGES}),
    nodes AS (SELECT DISTINCT unnest([source, target]) AS node FROM links),
    endless AS MATERIALIZED (
        SELECT DISTINCT node FROM ({_ALL_PATHS})
        WHERE origin IN (SELECT table_full_name FROM ({LINEAGE_CYCLES_SQL}))),
    walks (node, steps) AS (
        SELECT node, 0 FROM nodes WHERE node NOT IN (SELECT target FROM links)
        UNION
        SELECT target, steps + 1 FROM walks JOIN links ON source = node
        WHERE target NOT IN (FROM endless))
    SELECT node AS table_full_name,
           (SELECT count(*) FROM links WHERE target = nodes.node) AS source_count,
           (SELECT max(steps) FROM walks WHERE walks.node = nodes.node) AS wave
    FROM nodes"""

LINEAGE_ISLANDS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([source, target]) AS near, unnest([target, source]) AS far
        FROM ({_TABLE_EDGES})),
    lowest (node, island_name) USING KEY (node) AS (
        SELECT DISTINCT node, node
        FROM (SELECT unnest([source_table_full_name, target_table_full_name]) AS node
              FROM lineage_log)
        WHERE node IS NOT NULL
        UNION ALL
        SELECT far, min(changed.island_name)
        FROM lowest changed
        JOIN links ON near = changed.node
        JOIN recurring.lowest held ON held.node = far AND held.island_name > changed.island_name
        GROUP BY far)
    SELECT node AS table_full_name, island_name,
           count(*) OVER (PARTITION BY island_name) AS island_size
    FROM lowest"""
