import re
from collections import Counter
from random import Random

import numpy as np

from lakesteward.llm.labels import sample_trusted_documents
from lakesteward.llm.quality import fit_quality, score_quality
from lakesteward.llm.texts import WORD_PATTERN
from lakesteward.sources.dataset import Dataset
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents, prose
from tests.support import sample_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)}
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * repeats > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_trusted_documents(
    spark,
):
    rows = [
        *corpora.generate_corpus_with_duplicates(seed=3),
        (1, "a\n \na\r\n \na\n<#😀 |>\n\n"),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = score_quality(docs, fit_quality(documents(spark, []), docs)).collect()
    assert to_multiset(result, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in result)
    assert corpora.preserves_conflicting_columns(result)


def test_rejects_corrupted_text_at_any_length(spark):
    rng = Random(0)
    clean = [(i, prose(rng, 60 + i)) for i in range(200)]
    # Synthetic, deliberately corrupted text.
    corrupted = [(-i, prose(rng, 60 * i).replace(" ", "@@ ")) for i in range(1, 15)]
    docs = documents(spark, clean + corrupted)
    result = score_quality(
        docs, fit_quality(documents(spark, clean[::2]), docs)
    ).collect()
    assert all(row.kept == (row.doc_id >= 0) and not row.base_failed for row in result)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, fit_quality(empty_df, empty_df)).collect() == []


def test_accuracy_on_held_out_documents(spark):
    docs, labels = Dataset(spark, sample_dir("sf0.1")).tables("documents", "labels")
    model = fit_quality(
        sample_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    scored = (
        score_quality(docs, model)
        .drop("text")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    rows = scored.filter("NOT base_failed").collect()
    false_positive_rate, recall = (
        np.mean([r.kept for r in rows if r.quality == q]) for q in (0, 1)
    )
    assert recall > 0.995
    assert false_positive_rate < 0.02
