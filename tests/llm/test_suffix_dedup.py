from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesteward.llm import jobs, repeats
from lakesteward.llm.suffix_dedup import (
    find_repeated_bytes,
    bytes_outside_spans,
    text_outside_spans,
    longest_previous_factors,
    suffix_array,
)
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import sample_dir


def reference_suffix_dedup(rows, length):
    """Return the retained bytes and the number of removed spans for each distinct row."""
    seen, results = set(), {}
    for row in corpora.deduplicate_and_sort_by_id(rows):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removal_mask[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[row] = retained, sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=12, max_size=80), st.integers(1, 12)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    data = bytes(values)
    order, lcp = suffix_array(data, np.arange(len(data) - depth + 1), depth)
    assert longest_previous_factors(order, lcp).tolist() == [
        max(
            (len(commonprefix([data[i:][:depth], data[j:]])) for j in range(i)),
            default=0,
        )
        for i in order
    ]


@pytest.mark.parametrize(("length", "shard"), [(100, 150_000), (100, 600), (9, 3000)])
def test_deduplication_matches_reference(spark, monkeypatch, length, shard):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SHARD", shard)
    rows = corpora.generate_corpus_with_duplicates(seed=length + shard)
    spans_df = find_repeated_bytes(
        corpora.with_conflicting_columns(documents(spark, rows)), length
    )
    result = spans_df.withColumn("kept", bytes_outside_spans()).collect()
    expected = reference_suffix_dedup(rows, length)
    assert Counter(
        (row.doc_id, bytes(row.kept), len(row.spans)) for row in result
    ) == Counter((row[0], *expected[row]) for row in rows)
    assert corpora.preserves_conflicting_columns(result)


def test_drops_partial_utf8_characters_and_keeps_one_copy_for_duplicate_ids(spark):
    rows = [
        (1, "abcdé"),
        (2, "xabcdèy"),
        (3, "12345-"),
        (3, "12345+"),
        (4, "uvw"),
        (5, "xyuvwxy"),
    ]
    spans_df = find_repeated_bytes(documents(spark, rows), 5)
    result = (
        spans_df.select("doc_id", bytes_outside_spans(), text_outside_spans())
        .orderBy("doc_id")
        .collect()
    )
    assert tuple(result[1]) == (2, b"x\xa8y", "xy")
    assert sorted(len(row[2]) for row in result[2:4]) == [1, 6]
    assert result[5][2] == "xyuvwxy"


def test_periodic_document_spanning_many_shards_keeps_one_period(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SHARD", 2000)
    period = corpora.prose(Random(0), 40)
    docs = documents(spark, [(1, period * 500), (2, "z" * 50_000)])
    result = (
        find_repeated_bytes(docs)
        .select(text_outside_spans())
        .orderBy("doc_id")
        .collect()
    )
    assert [text for (text,) in result] == [period, "z"]


def test_empty_input(spark):
    assert find_repeated_bytes(documents(spark, [])).count() == 0


def test_job_matches_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    rows = [
        tuple(row[:2])
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ]
    result = jobs.repeated_bytes(spark, data_dir)
    assert to_multiset(result.collect(), *result.columns) == Counter(
        (
            doc_id,
            size := len(text.encode()),
            size - len(retained),
            num_spans,
            sha256(retained).hexdigest(),
        )
        for (doc_id, text), (retained, num_spans) in reference_suffix_dedup(
            rows, 100
        ).items()
    )
