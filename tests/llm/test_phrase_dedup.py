from collections import Counter

import pytest

from lakesteward.llm import jobs, repeats
from lakesteward.llm.phrase_dedup import remove_repeated_phrases
from lakesteward.llm.sql import REPEATED_PHRASES_SQL
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import assert_same_rows, run_sql, sample_dir


def reference_phrase_dedup(rows, length):
    seen, results = set(), {}
    for row in corpora.deduplicate_and_sort_by_id(rows):
        words = (row[1] or "").encode().split()
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        removed_indices = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(length)
        }
        seen.update(ngrams)
        kept_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[row] = (row[0], len(words), len(removed_indices), kept_text.decode())
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize(("length", "shard"), [(50, 150_000), (50, 200), (3, 1000)])
def test_matches_brute_force(spark, monkeypatch, length, shard):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SHARD", shard)
    rows = corpora.generate_corpus_with_duplicates(seed=length + shard)
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = remove_repeated_phrases(docs, length).collect()
    assert to_multiset(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == reference_phrase_dedup(rows, length)
    assert corpora.preserves_conflicting_columns(result)


def test_removes_only_phrases_seen_in_lower_doc_ids(spark):
    long_word = "g" * 300_000
    rows = [
        (1, "a b c x a b c"),
        (1, "a b c y"),
        (2, "A b c  a\nb\tc d e"),
        (3, "c d e xa b c"),
        (4, f"p {long_word} q"),
        (5, f"p {long_word} q r"),
    ]
    result = remove_repeated_phrases(documents(spark, rows), 3).collect()
    assert to_multiset(result, "doc_id", "kept_text") == Counter(
        [*rows[:2], (2, "A b c d e"), (3, "xa b c"), rows[4], (5, "r")]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_phrases(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        jobs.repeated_phrases(spark, data_dir), run_sql(REPEATED_PHRASES_SQL, data_dir)
    )
