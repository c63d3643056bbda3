from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from lakesteward.llm import jobs, simhash
from lakesteward.sources.dataset import create_literal_df
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.llm.test_clusters import reference_component_labels
from tests.support import sample_dir


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    ]


def reference_simhash_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_labels(
        len(rows), find_near_duplicate_pairs(fingerprints, 4)
    )
    return [
        (row[0], fp, rows[root][0]) for row, fp, root in zip(rows, fingerprints, roots)
    ]


def test_grouping_and_deduplication_match_reference(spark):
    rows = [
        *corpora.generate_corpus_with_duplicates(seed=1),
        (5000, "SHORT"),
        (5001, "É b"),
        (5002, "é b"),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    expected = reference_simhash_dedup(rows)
    result = simhash.group_near_duplicates(docs).collect()
    assert Counter(
        (doc_id, fp % 2**64, root) for doc_id, fp, root in result
    ) == Counter(expected)

    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {root for *_, root in expected}
    )
    assert corpora.preserves_conflicting_columns(deduplicated)


@pytest.mark.parametrize(
    ("distance", "bucket"), [(4, 500_000), (4, 4000), (3, 4000), (1, 100)]
)
def test_hamming_links_match_reference_components(spark, monkeypatch, distance, bucket):
    monkeypatch.setattr(simhash, "VARIANTS_PER_BUCKET", bucket)
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        flipped_bits = rng.sample(range(rng.choice((40, 64))), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    result = simhash.hamming_links(
        create_literal_df(spark, zip(signed), "node long"), distance
    ).collect()
    links = {tuple(sorted(map(signed.index, link))) for link in result}
    expected = find_near_duplicate_pairs(fingerprints, distance)
    assert links <= set(expected)
    assert reference_component_labels(
        len(fingerprints), links
    ) == reference_component_labels(len(fingerprints), expected)


def test_keeps_one_row_when_near_duplicates_share_an_id(spark):
    docs = documents(spark, [(1, "one two"), (1, "ONE  two"), (None, None), (None, "")])
    assert to_multiset(
        simhash.drop_near_duplicates(docs).collect(), "doc_id"
    ) == Counter([(1,), (None,)])


def test_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    rows = [
        tuple(row[:2])
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ]
    result = jobs.simhash_groups(spark, data_dir).collect()
    assert to_multiset(result, "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, f"{fp:016x}", root)
        for doc_id, fp, root in reference_simhash_dedup(rows)
    )
