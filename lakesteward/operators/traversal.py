"""Directed graph traversal to arbitrary depth using iterative joins.

Edges are rows of ``source`` and ``target``; a node is any orderable value, including a struct.
Each pass expands several hops and is then materialized to shared storage, which keeps query plans
short and makes the search resilient to executor loss.

After the first pass, the search keeps only edges that can follow a walk of that length, and only
the results those edges could improve. Later passes and shortcuts shuffle only this pruned data.

Most searches converge within ``PLAIN_PASSES``. The rest add shortcut edges by pointer doubling, at
most one per node and length, so that a long chain takes a logarithmic number of further passes.
Shortcuts represent real walks and the search runs to convergence, so results remain exact.
Passes that shrink the frontier enough aren't counted, as such a search soon converges on its own.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, repeat
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from lakesteward.operators.combine import union_all
from lakesteward.operators.ranking import top_per_group
from lakesteward.operators.skew import MANY_PARTNERS, SaltedTable
from lakesteward.sources.scratch import delete_materialized, materialize, row_count

HOPS_PER_PASS = 4
PLAIN_PASSES = 9

# Number of passes that each quadruple the shortcut length, up to a few million edges.
DOUBLING_PASSES = 11

# A set of edges or rows counts as shrinking if each step retains at most this fraction.
DWINDLING_SHARE = 0.75


def simple_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialize the result for cheap reuse."""
    non_loop_edges = raw_edges.filter(col("source") != col("target"))
    return materialize(non_loop_edges.select("source", "target").distinct())


def find_reachable_edges(raw_edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return a superset of the ``simple_edges`` reachable from any ``origin``.

    Searching these from the origins gives the same results as searching the full graph. Pruning
    uses node hashes, so other edges are fully shuffled only once and never materialized or searched.
    """
    origin_hashes = materialize(origins.select(_hashed("origin").alias("source")))
    source_hashes = (
        _find_deep_edge_hashes(raw_edges, origin_hashes).select("source").hint("merge")
    )
    return simple_edges(_join_on_hash(raw_edges, "source", source_hashes, "left_semi"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of every edge."""
    return edges.select(col("target").alias("source"), col("source").alias("target"))


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``origin`` with every other ``node`` it can reach and the minimum ``depth``."""
    seeds = _init_frontier(origins.withColumn("node", col("origin")))
    # Origins are traversed independently, so one node may have many frontier rows at once.
    search = _GraphSearch(
        ["origin", "node"], ["depth"], min(row_count(seeds), MANY_PARTNERS)
    )
    return search.run(edges, seeds).filter(col("depth") > 0)


def find_nearest_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable non-origin ``node`` with its nearest ``origin`` (lowest on ties)."""
    seeds = _init_frontier(origins.withColumn("node", col("origin")))
    return (
        _GraphSearch(["node"], ["depth", "origin"])
        .run(edges, seeds)
        .filter(col("depth") > 0)
    )


def find_min_origin(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``origin`` of the seeds reaching it, itself included."""
    candidates = _GraphSearch(["node"], ["origin", "depth"]).run(
        edges, _init_frontier(seeds)
    )
    return candidates.groupBy("node").agg(F.min("origin").alias("origin"))


def compute_longest_path_depths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has incoming edges with the ``depth`` of the longest path to it.

    The depth is null for nodes in or downstream of a cycle. The nodes that end a walk of k edges
    are a subset of those for k - 1, and a node's depth is the largest k whose set contains it. Once
    the set stops shrinking, only nodes of unbounded depth remain. No edge leaves the set, so as it
    shrinks, edges whose source is outside it are pruned.
    """
    search = _GraphSearch(["node"], ["depth"])
    outgoing = SaltedTable(_steps(edges), ["node"])
    frontier = edges.select(
        col("target").alias("node"), lit(1).alias("depth")
    ).distinct()
    finalized, frontier_sizes, frontier_depth, retained_count = [], [], 1, float("inf")
    while not _needs_shortcuts(frontier_sizes):
        frontier_depth += HOPS_PER_PASS
        reached = frontier.unionByName(search.hops(outgoing, frontier))
        max_depths = materialize(
            reached.groupBy("node").agg(F.max("depth").alias("depth"))
        )
        finalized.append(max_depths.filter(col("depth") < frontier_depth))
        frontier = max_depths.filter(col("depth") == frontier_depth)
        level_counts = (
            count_if(col("depth") == depth)
            for depth in (frontier_depth - 1, frontier_depth)
        )
        last_level_size, unresolved_count = max_depths.agg(*level_counts).first()
        if not last_level_size:
            return union_all([*finalized, frontier.drop("depth")])
        frontier_sizes.append(last_level_size)
        if unresolved_count <= DWINDLING_SHARE * retained_count:
            sources = frontier.select(col("node").alias("source")).hint("merge")
            edges = materialize(edges.join(sources, "source", "left_semi"))
            retained_count = unresolved_count
            outgoing = SaltedTable(_steps(edges), ["node"])
    return union_all(
        [*finalized, _compute_remaining_depths(edges, frontier, frontier_depth)]
    )


@dataclass(frozen=True)
class _GraphSearch:
    """Propagates rows along edges while they improve on the best known result for their ``keys``.

    Rows have a ``node`` and a ``depth``, which ``advance`` combines with the length of each step.
    Lower values are preferred in the ``preference`` columns.
    """

    keys: Sequence[str]
    preference: Sequence[str]
    rows_per_node: int = 1
    advance: Callable[[Column, Column], Column] = add

    def run(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return the seeds and all improved rows; one per key if depth is the first preference."""
        # Names are much larger in memory than on disk, so avoid broadcasting edges or seeds here.
        outgoing = SaltedTable(
            _steps(edges).hint("merge"), ["node"], self.rows_per_node
        )
        frontier = visited = seeds
        finalized, frontier_sizes = [], []
        for pass_number in count(1):
            improved = self._improvements(outgoing, frontier, visited)
            visited = visited.unionByName(improved)
            frontier = improved.filter(col("depth") == pass_number * HOPS_PER_PASS)
            frontier_sizes.append(frontier.count())
            if not frontier_sizes[-1]:
                return union_all([*finalized, visited])
            if pass_number == 1:
                edge_hashes = _find_deep_edge_hashes(edges)
                edges = materialize(
                    _join_on_hash(
                        edges, "source", edge_hashes.select("source"), "left_semi"
                    )
                )
                outgoing = SaltedTable(_steps(edges), ["node"], self.rows_per_node)
                finalized.append(
                    _join_on_hash(
                        visited, "node", edge_hashes.select("target"), "left_anti"
                    )
                )
                visited = materialize(
                    _join_on_hash(
                        visited, "node", edge_hashes.select("target"), "left_semi"
                    )
                )
            if _needs_shortcuts(frontier_sizes):
                return union_all(
                    [*finalized, self.finish_with_shortcuts(edges, frontier, visited)]
                )

    def finish_with_shortcuts(
        self, edges: DataFrame, frontier: DataFrame, visited: DataFrame
    ) -> DataFrame:
        """Expand the frontier with shortcuts until convergence and return the best row per key."""
        steps_by_pass = _steps_with_shortcuts(edges)
        while not frontier.isEmpty():
            outgoing = SaltedTable(next(steps_by_pass), ["node"], self.rows_per_node)
            frontier = self._improvements(outgoing, frontier, visited)
            visited = materialize(self._best(visited.unionByName(frontier)))
        return visited

    def hops(self, outgoing: SaltedTable, frontier: DataFrame) -> DataFrame:
        """Expand one pass, deduplicating between hops so converging paths don't multiply rows."""
        depth = self.advance(col("depth"), col("length"))
        reached = []
        for hops_left in reversed(range(HOPS_PER_PASS)):
            expanded = outgoing.join(frontier).withColumns(
                {"node": col("target"), "depth": depth}
            )
            frontier = (
                self._best(expanded)
                if hops_left
                else expanded.select(*frontier.columns)
            )
            reached.append(frontier)
        return union_all(reached)

    def _improvements(
        self, outgoing: SaltedTable, frontier: DataFrame, visited: DataFrame
    ) -> DataFrame:
        known_costs = visited.select(
            *(col(key).alias(f"_{key}") for key in self.keys),
            self._merit.alias("_merit"),
        )
        same_key = (col(key) == col(f"_{key}") for key in self.keys)
        is_no_better = [*same_key, self._merit >= col("_merit")]
        candidates = self._best(self.hops(outgoing, frontier))
        return materialize(candidates.join(known_costs, is_no_better, "left_anti"))

    def _best(self, rows: DataFrame) -> DataFrame:
        primary_col, *tiebreakers = self.preference
        best_rows = rows.groupBy(*self.keys).agg(F.min(self._merit).alias(primary_col))
        return (
            best_rows.select(*self.keys, f"{primary_col}.*")
            if tiebreakers
            else best_rows
        )

    @property
    def _merit(self) -> Column:
        primary_col, *tiebreakers = self.preference
        return struct(*self.preference) if tiebreakers else col(primary_col)


def _needs_shortcuts(frontier_sizes: Sequence[int]) -> bool:
    """Return whether ``PLAIN_PASSES`` is exhausted, given each pass's row count at its last depth."""
    running_min = accumulate(frontier_sizes, min)
    shrinking_passes = sum(
        size <= DWINDLING_SHARE * min_size
        for min_size, size in zip(running_min, frontier_sizes[1:])
    )
    return len(frontier_sizes) - shrinking_passes >= PLAIN_PASSES


def _init_frontier(seeds: DataFrame) -> DataFrame:
    return materialize(seeds.withColumn("depth", lit(0)))


def _steps(edges: DataFrame) -> DataFrame:
    # Spark infers this filter for all hops but the last. Making it explicit lets all reuse one shuffle.
    valid_edges = edges.filter(col("target").isNotNull())
    return valid_edges.select(
        col("source").alias("node"), "target", lit(1).alias("length")
    )


def _hashed(node: str) -> Column:
    # Cast to string, since equal values of different numeric types hash differently.
    return xxhash64(col(node).cast("string"))


def _join_on_hash(rows: DataFrame, node: str, hashes: DataFrame, how: str) -> DataFrame:
    return rows.join(hashes.toDF("_hash"), _hashed(node) == col("_hash"), how)


def _find_deep_edge_hashes(edges: DataFrame, *origin_hashes: DataFrame) -> DataFrame:
    """Return hashed endpoints for a superset of the edges that follow a ``HOPS_PER_PASS``-hop walk.

    Each step prunes edges with no predecessor unless their hashed ``source`` is in ``origin_hashes``,
    so everything reachable from an origin is also retained. Hash collisions only retain extra edges.
    """
    edge_hashes = edges.select(
        *(_hashed(endpoint).alias(endpoint) for endpoint in ("source", "target"))
    )
    for step in range(HOPS_PER_PASS):
        reachable_sources = union_all(
            [edge_hashes.select(col("target").alias("source")), *origin_hashes]
        ).hint("merge")
        pruned_hashes = materialize(
            edge_hashes.join(reachable_sources, "source", "left_semi").distinct()
        )
        if step:
            delete_materialized(edge_hashes)
        edge_hashes = pruned_hashes
    return edge_hashes


def _steps_with_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the steps for each further pass: the original edges plus all shortcuts found so far.

    Each node keeps one shortcut and extends it with its target's shortcut. A shortcut must end where
    another starts, so dead-end branches are pruned from their leaves and stop diverting shortcuts.
    """

    def select_longest(steps: DataFrame) -> DataFrame:
        order_cols = [desc("length"), "target"]
        return materialize(top_per_group(steps, ["node"], order_cols, 1).drop("rank"))

    def double_shortcuts(shortcuts: DataFrame) -> DataFrame:
        chained = shortcuts.join(
            shortcuts.toDF("target", "beyond", "rest"), "target"
        ).select("node", "beyond", col("length") + col("rest"))
        start_nodes = shortcuts.select(col("node").alias("target"))
        return select_longest(
            base_steps.union(chained).join(start_nodes, "target", "left_semi")
        )

    steps = base_steps = _steps(edges)
    shortcuts = select_longest(base_steps)
    for _ in range(DOUBLING_PASSES):
        intermediate = double_shortcuts(shortcuts)
        shortcuts = double_shortcuts(intermediate)
        steps = union_all([steps, intermediate, shortcuts])
        yield steps
    yield from repeat(steps)


def _compute_remaining_depths(
    edges: DataFrame, frontier: DataFrame, frontier_depth: int
) -> DataFrame:
    """Finish ``compute_longest_path_depths`` for nodes at ``frontier_depth`` or deeper.

    A walk with as many edges as there are such nodes must contain a cycle. Each node starts with
    that hop budget and each hop decrements it. A node reached with zero budget has unbounded depth.
    """

    def decrement_budget(remaining: Column, length: Column) -> Column:
        return greatest(remaining - length, lit(0))

    hop_budget = frontier.count()
    seeds = frontier.withColumn("depth", lit(hop_budget))
    remaining_budgets = _GraphSearch(
        ["node"], ["depth"], advance=decrement_budget
    ).finish_with_shortcuts(edges, seeds, seeds)
    return remaining_budgets.withColumn(
        "depth", when(col("depth") > 0, frontier_depth + hop_budget - col("depth"))
    )
