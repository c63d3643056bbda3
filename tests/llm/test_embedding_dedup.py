from collections import Counter

import numpy as np
import pytest

from lakesteward.llm import embedding_dedup, jobs
from lakesteward.llm.embedding_dedup import (
    cosine_upper_bounds,
    group_similar_vectors,
    quantise,
)
from lakesteward.llm.sql import EMBEDDING_GROUPS_SQL
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.llm.test_clusters import reference_component_labels
from tests.support import assert_same_rows, run_sql, sample_dir

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    unit_vectors = unit(np.random.default_rng(0).standard_t(5, (200, dimensions)))
    margins = (
        cosine_upper_bounds(quantise(unit_vectors), quantise(unit_vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert margins.min() >= 0
    assert np.median(margins) < 0.05


@pytest.mark.parametrize("tile", [2048, 60])
def test_matches_brute_force_near_similarity_threshold(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_TILE", tile)
    rng = np.random.default_rng(tile)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=700)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors[600:] = vectors[0]
    labels = (rng.random(700) < 0.2).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_component_labels(700, np.argwhere(adjacency))

    rows = zip(range(700), vectors.tolist(), labels.tolist())
    result = group_similar_vectors(documents(spark, rows, SCHEMA)).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == Counter(
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [
        (10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
    ]
    singletons += [(33, [1.0, 1.0], 2), (None, [-1.0, -1.0], 1)]
    duplicates = [(2, [1.0, 1.0], 1)] * 2 + [
        (1, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    vectors = corpora.with_conflicting_columns(
        documents(spark, singletons + duplicates, SCHEMA)
    )
    result = group_similar_vectors(vectors).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
        + [(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in duplicates]
    )
    assert corpora.preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert group_similar_vectors(documents(spark, [], SCHEMA)).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        jobs.embedding_groups(spark, data_dir), run_sql(EMBEDDING_GROUPS_SQL, data_dir)
    )
