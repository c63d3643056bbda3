"""Graph traversal and connected components, compared with a reference breadth-first search."""

from collections import defaultdict
from functools import cache
from itertools import pairwise
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql.functions import col

from lakesteward.operators import components, traversal
from lakesteward.sources.dataset import create_literal_df
from tests.support import simulate_executor_loss, collect_sorted_rows

PATHS = (
    range(14),  # Chain that takes several passes to traverse.
    (0, 5),  # Shortcut along the chain.
    (7, 20, 9),  # Diamond on the chain.
    (30, 31, 32, 30),  # Cycle.
    (32, 33, 34),  # Bridge to the next cycle.
    (34, 35, 36, 37, 38, 39, 34),
    (36, 34),
    (39, 40, 40),  # Tail ending in a self-loop.
    *((50, leaf) for leaf in range(51, 60)),  # Hub node.
    (0, 1),
)
RAW_EDGES = [edge for path in PATHS for edge in pairwise(path)]
EDGES = frozenset(edge for edge in RAW_EDGES if edge[0] != edge[1])
NODES = sorted({node for edge in EDGES for node in edge})


@cache
def depths_from(origin: int, edges: frozenset = EDGES) -> dict[int, int]:
    depths, queue = {origin: 0}, [origin]
    for node in queue:
        for source, target in edges:
            if source == node and target not in depths:
                depths[target] = depths[node] + 1
                queue.append(target)
    return depths


def collect_components(components_df) -> set[frozenset]:
    groups = defaultdict(set)
    for node, component in components_df.select("node", "component").collect():
        groups[component].add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


@pytest.fixture(scope="module")
def edges(spark):
    edge_rows = [*RAW_EDGES, (None, 0), (3, None)]
    return traversal.simple_edges(
        create_literal_df(spark, edge_rows, "source int, target int")
    )


@pytest.fixture(params=["plain", "shortcuts"])
def any_depth(request, monkeypatch) -> None:
    """Run a test twice: with the defaults, then with shortcuts allowed after the first pass."""
    if request.param == "shortcuts":
        monkeypatch.setattr(traversal, "PLAIN_PASSES", 1)


def make_origins_df(spark, *nodes: int):
    return create_literal_df(spark, [(node,) for node in nodes], "origin int")


def test_reachable_nodes_have_shortest_path_depth_per_origin(spark, edges, any_skew):
    origins = [*NODES, 99]
    result_df = traversal.find_reachable_nodes(edges, make_origins_df(spark, *origins))
    assert collect_sorted_rows(result_df, "origin", "node", "depth") == sorted(
        (origin, node, depth)
        for origin in origins
        for node, depth in depths_from(origin).items()
        if depth
    )


def test_long_cycle_traversal_takes_few_passes_and_survives_executor_loss(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=traversal.materialize)
    monkeypatch.setattr(traversal, "PLAIN_PASSES", 1)
    monkeypatch.setattr(traversal, "materialize", materialize_spy)
    cycle_df = spark.range(300).selectExpr(
        "int(id) AS source", "int((id + 1) % 300) AS target"
    )
    leaf_edges_df = cycle_df.selectExpr("source", "-1 - source AS target")
    result_df = traversal.find_reachable_nodes(
        cycle_df.union(leaf_edges_df), make_origins_df(spark, 0)
    ).filter("node > 0")
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df, "node", "depth") == [
        (node, node) for node in range(1, 300)
    ]
    assert materialize_spy.call_count < 35


def build_graph(spark, *paths):
    edge_rows = [edge for path in paths for edge in pairwise(path)]
    return traversal.simple_edges(
        create_literal_df(spark, edge_rows, "source int, target int")
    )


@pytest.fixture(scope="module")
def broom(spark):
    """Build a chain of ten edges from node 0, which also has a hundred leaves."""
    return build_graph(spark, range(11), *((0, leaf) for leaf in range(100, 200)))


def test_later_passes_prune_shallow_edges(spark, broom, monkeypatch):
    steps_spy = Mock(wraps=traversal._steps)
    monkeypatch.setattr(traversal, "_steps", steps_spy)
    result_df = traversal.find_reachable_nodes(broom, make_origins_df(spark, 0))
    assert collect_sorted_rows(result_df, "node", "depth") == [
        *((node, node) for node in range(1, 11)),
        *((leaf, 1) for leaf in range(100, 200)),
    ]
    assert collect_sorted_rows(steps_spy.call_args.args[0]) == list(
        pairwise(range(4, 11))
    )


def test_hash_collisions_do_not_affect_depths(spark, edges, monkeypatch):
    monkeypatch.setattr(traversal, "_hashed", lambda node: col(node) % 7)
    result_df = traversal.find_reachable_nodes(edges, make_origins_df(spark, 30))
    assert (
        collect_sorted_rows(result_df, "node", "depth")
        == sorted(depths_from(30).items())[1:]
    )


def test_reachable_edges_include_all_edges_downstream_of_origins(spark, edges):
    reachable_edges = set(
        collect_sorted_rows(
            traversal.find_reachable_edges(edges, make_origins_df(spark, 2, 34))
        )
    )
    assert reachable_edges >= {
        edge for edge in EDGES if edge[0] in depths_from(2) | depths_from(34)
    }
    assert reachable_edges <= {edge for edge in EDGES if edge[0] not in (0, 1, 50)}


def test_hash_collisions_do_not_add_reachable_nodes(spark, edges, monkeypatch):
    monkeypatch.setattr(traversal, "_hashed", lambda node: col(node) % 13)
    origins_df = make_origins_df(spark, 11)
    result_df = traversal.find_nearest_origin(
        traversal.find_reachable_edges(edges, origins_df), origins_df
    )
    assert collect_sorted_rows(result_df, "node", "depth") == [(12, 1), (13, 2)]


@pytest.fixture(scope="module")
def tapering(spark):
    """Build chains from node 0 with a shrinking frontier. A node's depth is its ID modulo 100."""
    lengths = enumerate((5, 5, 5, 5, 9, 9, 13))
    return build_graph(
        spark, *((0, *range(100 * n + 1, 100 * n + 1 + size)) for n, size in lengths)
    )


@pytest.fixture
def no_shortcuts(monkeypatch) -> None:
    """Allow two passes without the frontier shrinking, and fail the test if shortcuts are built."""
    monkeypatch.setattr(traversal, "PLAIN_PASSES", 2)
    monkeypatch.setattr(
        traversal, "_steps_with_shortcuts", Mock(side_effect=AssertionError)
    )


def test_search_with_shrinking_frontier_builds_no_shortcuts(
    spark, tapering, no_shortcuts
):
    actual = collect_sorted_rows(
        traversal.find_reachable_nodes(tapering, make_origins_df(spark, 0)),
        "node",
        "depth",
    )
    assert actual == [
        (node, node % 100) for (node,) in collect_sorted_rows(tapering, "target")
    ]


def test_nearest_origin_breaks_ties_by_lowest_id(spark, edges, any_depth):
    origins = (20, 8, 2, 31)
    nearest = {
        node: min(
            (depths_from(candidate)[node], candidate)
            for candidate in origins
            if node in depths_from(candidate)
        )
        for origin in origins
        for node in depths_from(origin)
        if node not in origins
    }
    result_df = traversal.find_nearest_origin(edges, make_origins_df(spark, *origins))
    assert collect_sorted_rows(result_df, "node", "depth", "origin") == sorted(
        (node, *best) for node, best in nearest.items()
    )


def test_nearest_origin_excludes_finalized_nodes_from_later_passes(
    spark, broom, monkeypatch
):
    original = traversal._GraphSearch._improvements
    improvements_spy = create_autospec(original, side_effect=original)
    monkeypatch.setattr(traversal._GraphSearch, "_improvements", improvements_spy)
    result_df = traversal.find_nearest_origin(broom, make_origins_df(spark, 0))
    assert collect_sorted_rows(result_df, "node") == collect_sorted_rows(
        broom, "target"
    )
    visited_df = improvements_spy.call_args.args[-1]
    assert collect_sorted_rows(visited_df, "node") == [(5,), (6,), (7,), (8,)]


def test_longest_path_depths_are_null_in_and_downstream_of_cycles(edges, any_depth):
    def longest_depth(node: int) -> int:
        return max(
            (longest_depth(source) + 1 for source, target in EDGES if target == node),
            default=0,
        )

    assert collect_sorted_rows(
        traversal.compute_longest_path_depths(edges), "node", "depth"
    ) == [
        (node, None if node in depths_from(30) else longest_depth(node))
        for node in sorted({target for _, target in EDGES})
    ]


def test_longest_path_depths_prune_edges_of_finalized_nodes(
    tapering, no_shortcuts, monkeypatch
):
    steps_spy = Mock(wraps=traversal._steps)
    monkeypatch.setattr(traversal, "_steps", steps_spy)
    actual = collect_sorted_rows(
        traversal.compute_longest_path_depths(tapering), "node", "depth"
    )
    assert actual == [
        (node, node % 100) for (node,) in collect_sorted_rows(tapering, "target")
    ]
    assert [call.args[0].count() for call in steps_spy.call_args_list[:4]] == [
        51,
        16,
        4,
        0,
    ]


def test_weak_components_ignore_direction(edges):
    undirected_edges = EDGES | {(target, source) for source, target in EDGES}
    expected = {frozenset(depths_from(node, undirected_edges)) for node in NODES}
    assert collect_components(components.weak_components(edges)) == expected


def test_long_chain_is_a_single_weak_component(spark):
    chain_df = spark.range(1000).selectExpr("id AS source", "id + 1 AS target")
    assert collect_components(components.weak_components(chain_df)) == {
        frozenset(range(1001))
    }


def test_strong_components_exclude_nodes_between_cycles(edges):
    expected = {frozenset(range(30, 33)), frozenset(range(34, 40))}
    assert collect_components(components.strong_components(edges)) == expected


def test_strong_components_distinguish_long_cycle_from_chain_between_cycles(spark):
    paths = [(*range(2000), 0), (3001, *range(3000, 5001), 4999), range(6000, 8000)]
    edge_rows = [edge for path in paths for edge in pairwise(path)]
    edges_df = create_literal_df(spark, edge_rows, "source int, target int")
    actual = collect_components(
        components.strong_components(traversal.simple_edges(edges_df))
    )
    assert actual == {
        frozenset(nodes) for nodes in (range(2000), (3000, 3001), (4999, 5000))
    }
