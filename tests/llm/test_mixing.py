from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from lakesteward.llm import jobs, mixing
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import sample_dir

SCHEMA = "doc_id long, text string, source string"


def generate_skewed_corpus():
    rng = Random(0)
    sources = rng.choices(["hot", "a", None], [6, 2, 1], k=900)
    return [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]


def run_mix_sources(spark, rows, budget=1.5):
    docs = corpora.with_conflicting_columns(documents(spark, rows, SCHEMA))
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), budget
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 600, "é": 250, "語": 0, None: 140}
    rows = [
        (doc_id, "w\n" * size or None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    result = run_mix_sources(spark, rows).collect()
    assert to_multiset(result, "source", "source_size", "target", "copies") == Counter(
        [("B", 10, 20, 2), ("a", 600, 700, 1), ("é", 250, 500, 2), ("語", 0, 0, 0)]
        + [(None, 140, 280, 2)]
    )
    assert corpora.preserves_conflicting_columns(result)


@pytest.mark.parametrize("bits", [10, 3])
def test_sampling_matches_full_sort_by_hash(spark, monkeypatch, bits):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bits)
    sampling_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 4)
    cumulative_sizes = Counter()
    for row in (
        run_mix_sources(spark, generate_skewed_corpus(), 0.8)
        .orderBy(sampling_hash)
        .collect()
    ):
        full_epochs, remainder = divmod(row.target, row.source_size)
        if row["size"]:
            assert row.copies == full_epochs + (
                cumulative_sizes[row.source] + row["size"] / 2 <= remainder
            )
        cumulative_sizes[row.source] += row["size"]


def test_smaller_mix_is_subset_of_larger_mix(spark):
    rows = (
        generate_skewed_corpus()
        + [(None, "no id", "a")] * 2
        + [(7, "long " * 100_000, "b")]
    )
    small_mix, large_mix = (
        to_multiset(
            mixing.repeat_documents(run_mix_sources(spark, rows, budget)).collect(),
            "doc_id",
            "source",
        )
        for budget in (0.05, 0.2)
    )
    assert small_mix < large_mix
    assert large_mix[None, "a"] == 4


def test_excludes_source_with_missing_weight(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c d", "y")], SCHEMA)
    weights = documents(spark, [("x", 1.0)], "source string, weight double")
    result = mixing.mix_sources(docs, weights).collect()
    assert to_multiset(result, "doc_id", "copies") == Counter([(1, 2), (2, 0)])


def test_handles_empty_input_and_empty_text(spark):
    assert run_mix_sources(spark, []).count() == 0
    assert [row.target for row in run_mix_sources(spark, [(1, "", "a")]).collect()] == [
        0
    ]


def test_job_meets_per_source_targets(spark):
    rows = jobs.source_mix(spark, sample_dir("sf0.01")).collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    total_target = sum(source_rows[0].target for source_rows in rows_by_source.values())
    assert total_target == pytest.approx(1.5 * sum(row["size"] for row in rows))
    for source_rows in rows_by_source.values():
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row["size"] for row in source_rows) / 2
    assert all(row.taken <= 2 * row["size"] for row in rows)
