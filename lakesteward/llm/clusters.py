"""Connected components of a near-duplicate graph, computed by per-partition graph contraction."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from lakesteward.llm.arrays import mix64
from lakesteward.llm.tasks import map_groups, materialize_and_clean_shuffle
from lakesteward.sources.scratch import delete_materialized

LINKS_PER_TASK = 250_000


def with_cluster_min(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``cluster_first``, the minimum ``first`` in each ``node``'s connected component.

    ``links`` holds (``left``, ``right``) edges between long node ids. The result is materialized.
    """
    labelled_df = materialize_and_clean_shuffle(
        nodes.join(connected_components(links), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    cluster_min_df = materialize_and_clean_shuffle(
        labelled_df.groupBy("component").agg(F.min("first").alias("cluster_first"))
    )
    result_df = materialize_and_clean_shuffle(
        labelled_df.join(cluster_min_df, "component").drop("component")
    )
    delete_materialized(labelled_df, cluster_min_df)
    return result_df


def connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Map each ``node`` in ``links`` to its ``component``, identified by an arbitrary member.

    Edges are hash-partitioned so that high-degree nodes don't cause skew. Each task contracts its
    edges to one root per local component. Roots that different tasks assign to the same node are
    connected, and form a much smaller graph for the next iteration.
    """
    links = materialize_and_clean_shuffle(links.select("left", "right").distinct())
    size = links.count()
    if not size:
        return links.toDF("node", "component")
    partition_id = pmod(xxhash64("left", "right"), lit(ceil(size / LINKS_PER_TASK)))
    local_roots_df = map_groups(
        links.withColumn("part", partition_id),
        ["part"],
        partial(_contract, depth),
        "node long, root long",
    )
    roots_df = materialize_and_clean_shuffle(
        local_roots_df.groupBy("node").agg(
            sort_array(collect_set("root")).alias("roots")
        )
    )
    delete_materialized(links)

    min_root = col("roots")[0].alias("left")
    root_links_df = roots_df.select(min_root, explode("roots").alias("right")).filter(
        "left <> right"
    )
    root_components_df = connected_components(root_links_df, depth + 1).toDF(
        "left", "component"
    )
    return (
        roots_df.select("node", min_root)
        .join(root_components_df, "left", "left")
        .select("node", coalesce("component", "left").alias("component"))
    )


def find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(size)``."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


def _contract(seed: int, links: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of one edge partition and their local roots.

    Root priority is randomized on every iteration, so that even a sorted chain contracts quickly.
    """
    endpoints = np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()])
    priorities = mix64(mix64(endpoints) + np.uint64(seed))
    _, first_indices, local_ids = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return nodes, nodes[find_local_roots(len(nodes), *np.split(local_ids, 2))]
