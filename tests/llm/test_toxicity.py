from itertools import cycle, islice
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lakesteward.llm import jobs, toxicity
from lakesteward.llm.labels import is_held_out, fit_toxicity_from_labels
from lakesteward.sources.dataset import Dataset
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.support import sample_dir

# Synthetic placeholders for insults.
TOXIC_STEMS = ("grub", "zorp")


def generate_toxic_text(random, words):
    insults = (random.choice(TOXIC_STEMS) + prose(random, 1) for _ in range(3))
    return " ".join([prose(random, words), *insults])


def test_learns_from_positive_and_unlabelled_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_CLASSIFIER", 400)
    rng = Random(0)
    corpus = documents(
        spark,
        [(i, (prose if i % 8 else generate_toxic_text)(rng, 80)) for i in range(1200)],
    )
    model = toxicity.fit_toxicity(corpus.filter("doc_id % 24 = 0"), corpus, prior=1 / 8)

    clean = [None, "", "?!", prose(rng, 100_000), *(prose(rng, 80) for _ in range(30))]
    toxic = ["GRUBx, Zorpy!", *(generate_toxic_text(rng, 80) for _ in range(30))]
    rows = [(None, text) for text in clean] + [(1, text) for text in toxic * 2]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = toxicity.score_toxicity(docs, model).collect()
    assert len(result) == len(rows)
    assert all(
        row.predicted == (row.doc_id or 0) and 0 <= row.score <= 1 for row in result
    )
    assert corpora.preserves_conflicting_columns(result)


def test_long_documents_cause_no_false_negatives_or_false_positives(spark):
    docs, labels = Dataset(spark, sample_dir("sf0.01")).tables("documents", "labels")
    english_rows = (
        docs.join(labels, "doc_id").filter("lang = 'en'").orderBy("doc_id").collect()
    )
    clean_words, toxic_words = (
        [
            word
            for row in english_rows
            if row.toxic == label
            for word in row.text.split()
        ]
        for label in (0, 1)
    )
    # Build synthetic documents by concatenating and repeating the sample documents.
    rows, insults = [], ["idiot", "trash", "loser", "disgusting"]
    for length in (20_000, 200_000):
        clean, toxic = (
            list(islice(cycle(words), length)) for words in (clean_words, toxic_words)
        )
        with_repeated_insult = [
            word if i % 60 else "idiot" for i, word in enumerate(clean)
        ]
        rows += [(0, clean), (1, toxic), (1, with_repeated_insult)]
        rows += [(1, clean[:i] + insults + clean[i:]) for i in (0, length // 2, length)]
    long_docs = documents(spark, [(label, " ".join(words)) for label, words in rows])
    scored = toxicity.score_toxicity(long_docs, fit_toxicity_from_labels(docs, labels))
    confusion_matrix = corpora.to_multiset(
        scored.drop("text").collect(), "doc_id", "predicted"
    )
    assert confusion_matrix == {(0, 0): 2, (1, 1): 10}


def test_detects_less_frequent_words_in_large_toxic_vocabulary(spark):
    rng = Random(0)
    # 1,000 synthetic insults in groups of ten; the last 20 groups occur less often.
    insult_groups = [
        " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(10))
        for _ in range(100)
    ]
    rows = [
        (1, f"{prose(rng, 20)} {words}")
        for words in insult_groups * 12 + insult_groups[:80] * 4
    ]
    rows += [(0, prose(rng, 30)) for _ in range(7 * len(rows))]
    corpus = documents(spark, rows)
    model = toxicity.fit_toxicity(corpus.filter("doc_id = 1"), corpus, prior=1 / 8)
    assert (
        toxicity.score_toxicity(corpus, model).filter("predicted != doc_id").count()
        == 0
    )


def test_scores_fall_back_to_prior_without_examples_or_corpus(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "a b"), (2, None)] * 3)
    for examples, corpus in ((empty_df, docs), (docs, empty_df)):
        model = toxicity.fit_toxicity(examples, corpus, prior=0.1)
        scores = [row.score for row in toxicity.score_toxicity(docs, model).collect()]
        assert scores == pytest.approx([0.1] * 6)
    assert toxicity.score_toxicity(empty_df, model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels = Dataset(spark, sample_dir("sf0.01")).tables("documents", "labels")
    corrupted = labels.withColumn(
        "toxic", when(is_held_out(), 1).otherwise(col("toxic"))
    )
    baseline, retrained = (
        fit_toxicity_from_labels(docs, df) for df in (labels, corrupted)
    )
    np.testing.assert_allclose(baseline.weights, retrained.weights)


def test_accuracy_on_held_out_documents(spark):
    dataset = Dataset(spark, sample_dir("sf0.1"))
    rows = (
        jobs.toxicity_scores(spark, dataset.folder)
        .join(dataset.table("labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    false_positive_rate, recall = (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    )
    assert recall > 0.88
    assert false_positive_rate < 0.005
