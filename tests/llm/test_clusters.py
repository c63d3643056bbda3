from random import Random

import pytest

from lakesteward.llm import clusters
from lakesteward.sources.dataset import create_literal_df


def reference_component_labels(node_count, edges):
    labels = list(range(node_count))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("links_per_task", [250_000, 150])
def test_finds_connected_components_in_chain_star_and_random_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", links_per_task)
    rng = Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (800, leaf) for leaf in range(500, 800)
    ]
    edges += [(rng.randrange(900, 1300), rng.randrange(900, 1300)) for _ in range(300)]
    result = clusters.with_cluster_min(
        spark.range(1400).selectExpr("id AS node", "id AS first"),
        create_literal_df(spark, edges, "left long, right long"),
    )
    actual = [row.cluster_first for row in result.orderBy("node").collect()]
    assert actual == reference_component_labels(1400, edges)
