"""Weakly and strongly connected components of a graph.

Both functions take the result of ``simple_edges`` and return rows of ``node`` and ``component``,
where the component id is an arbitrary node of that component.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lakesteward.operators.combine import union_all
from lakesteward.operators.skew import SaltedTable, with_group_totals
from lakesteward.operators.traversal import find_min_origin, reverse_edges, simple_edges
from lakesteward.sources.scratch import delete_materialized, materialize, row_count

# Trimming stops once an iteration retains at least this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.75


def weak_components(edges: DataFrame) -> DataFrame:
    """Assign each node in the edge list to its weakly connected component.

    Uses randomised contraction (after Bögeholz, Brand and Todor, 2020): each iteration merges nodes
    into neighbours that sort early in a new pseudo-random order. The graph shrinks by a constant
    factor each time, so the number of iterations is logarithmic regardless of graph diameter.
    """
    leader_mappings = []
    while row_count(edges):
        leaders = _elect_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        endpoints = ("source_component", "target_component")
        contracted = simple_edges(
            _with_labels(edges, leaders, "component").select(
                least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
            )
        )
        if len(leader_mappings) > 1:
            delete_materialized(edges)
        edges = contracted
    return reduce(
        _propagate_components, reversed(leader_mappings), _empty_components(edges)
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components. Nodes on no cycle are omitted or form singletons.

    A chain of nodes with in-degree and out-degree 1 is either entirely on a cycle or entirely off
    it, so each is first contracted to one node. A long chain or ring then takes one search step.
    """
    edges = _trim_edges(edges)
    chain_nodes = materialize(
        _degrees(edges).filter((col("inward") == 1) & (col("outward") == 1))
    )
    chains = weak_components(simple_edges(_with_labels(edges, chain_nodes, "inward")))
    leaders = materialize(
        _propagate_components(
            chains, _degrees(edges).select("node", col("node").alias("component"))
        )
    )
    contracted = _with_labels(edges, leaders, "component").select(
        "source_component", "target_component"
    )
    components = materialize(
        _search_strong_components(simple_edges(contracted.toDF("source", "target")))
    )
    with_sizes = with_group_totals(components, "component", F.count("*").alias("size"))

    # A chain is a ring if it has as many edges as nodes.
    internal_edges = contracted.filter(
        col("source_component") == col("target_component")
    )
    edge_counts = internal_edges.groupBy(
        col("source_component").alias("component")
    ).count()
    rings = (
        leaders.groupBy("component").count().join(edge_counts, ["component", "count"])
    )
    cyclic = with_sizes.filter(col("size") > 1).select("node", "component")
    cyclic = cyclic.union(rings.select("component", "component")).toDF(
        "leader", "component"
    )
    return (
        SaltedTable(leaders.toDF("node", "leader"), ["leader"])
        .join(cyclic)
        .drop("leader")
    )


def _search_strong_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components by forward-backward search.

    Each node is labelled with its minimum ancestor and minimum descendant in a pseudo-random order.
    If both are the same node, it belongs to that node's component. Nodes that differ on either
    label can't share a cycle, so the edges between them are removed before the next iteration.
    """
    components = [_empty_components(edges)]
    for seed in count():
        edges = _trim_edges(edges)
        if not row_count(edges):
            return union_all(components)
        labels = materialize(_find_min_reachable(edges, seed))
        is_resolved = col("firsts.ancestor") == col("firsts.descendant")
        components.append(
            labels.filter(is_resolved).select(
                "node", col("firsts.ancestor").alias("component")
            )
        )
        labelled = _with_labels(edges, labels.filter(~is_resolved), "firsts")
        remaining_edges = labelled.filter(col("source_firsts") == col("target_firsts"))
        edges = materialize(remaining_edges.select("source", "target"))


def _random_sort_key(node_col: str, seed: int) -> Column:
    """Build a pseudo-random sort key for nodes, using the node id as a tiebreaker."""
    return struct(
        xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("node")
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum neighbour or that neighbour's minimum, whichever sorts first.

    Two nodes that select each other get the same leader, as do all nodes that select either one.
    A hub and its leaves therefore merge in one iteration, regardless of the hub's sort position.
    """
    min_neighbours = materialize(
        edges.unionByName(reverse_edges(edges))
        .groupBy(col("source").alias("node"))
        .agg(F.min(_random_sort_key("target", seed)).node.alias("pick"))
    )
    two_hop = SaltedTable(min_neighbours, ["pick"]).join(
        min_neighbours.toDF("pick", "next_pick")
    )
    min_key = least(_random_sort_key("pick", seed), _random_sort_key("next_pick", seed))
    leaders = materialize(two_hop.select("node", min_key.node.alias("component")))
    delete_materialized(min_neighbours)
    return leaders


def _empty_components(edges: DataFrame) -> DataFrame:
    return edges.limit(0).toDF("node", "component")


def _with_labels(edges: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Inner-join labels to both endpoints, adding ``source_<label>`` and ``target_<label>``."""
    labelled = edges
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select("node", label).toDF(
            endpoint, f"{endpoint}_{label}"
        )
        labelled = (
            SaltedTable(edges, [endpoint]).extended(labelled).join(endpoint_labels)
        )
    return labelled


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("is_target", "node")
    )
    in_degree = F.sum("is_target")
    out_degree = F.sum(1 - col("is_target"))
    return endpoints.groupBy("node").agg(
        in_degree.alias("inward"), out_degree.alias("outward")
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Assign the nodes of an earlier iteration to the final components of their leaders."""
    final = later.toDF("component", "final")
    return earlier.join(final, "component", "left").select(
        "node", coalesce("final", "component").alias("component")
    )


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges of nodes with zero in- or out-degree, repeating while the graph shrinks enough."""
    previous_count = float("inf")
    edge_count = row_count(edges)
    while 0 < edge_count < TRIM_RATIO_THRESHOLD * previous_count:
        internal_nodes = materialize(
            _degrees(edges).filter((col("inward") > 0) & (col("outward") > 0))
        )
        edges = materialize(
            _with_labels(edges, internal_nodes, "inward").select("source", "target")
        )
        delete_materialized(internal_nodes)
        previous_count = edge_count
        edge_count = row_count(edges)
    return edges


def _find_min_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum ancestor and descendant in a pseudo-random order.

    Both searches run in one traversal over a graph that contains a copy for each direction.
    """

    def tag_node(node_col: str, is_forward: Column) -> Column:
        return struct(is_forward.alias("forwards"), col(node_col).alias("id"))

    tagged_edges = union_all(
        df.select(
            *(
                tag_node(name, lit(is_forward)).alias(name)
                for name in ("source", "target")
            )
        )
        for is_forward, df in ((True, edges), (False, reverse_edges(edges)))
    )
    start_nodes = (
        edges.select(explode(array("source", "target")).alias("id"))
        .distinct()
        .withColumn("forwards", explode(lit([True, False])))
        .select(tag_node("id", col("forwards")), _random_sort_key("id", seed))
        .toDF("node", "origin")
    )
    origin_node = col("origin.node")
    is_forward = col("node.forwards")
    labels = struct(
        F.max(when(is_forward, origin_node)).alias("ancestor"),
        F.max(when(~is_forward, origin_node)).alias("descendant"),
    )
    min_origins = find_min_origin(tagged_edges, start_nodes)
    return min_origins.groupBy(col("node.id").alias("node")).agg(labels.alias("firsts"))
