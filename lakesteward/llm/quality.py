"""Score document quality by the n-gram likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams of words and symbol runs are hashed into buckets. One multinomial is fitted to
the trusted text and one to the whole corpus, and a document's score is its log-likelihood ratio per
n-gram (the features follow Xie et al., 2023). Filtering uses a fixed threshold, with no sampling.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakesteward.llm.arrays import runs, mix64
from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.llm.tasks import count_buckets, map_texts
from lakesteward.llm.texts import Texts, Tokens

BUCKET_BITS = 18

# Additive smoothing for each bucket's trusted count and the count expected from the corpus. Rare
# n-grams then score as neutral instead of being penalized for absence from a small trusted set.
PSEUDO_COUNT = 20

# In nats per n-gram. Text similar to the trusted set scores around zero or higher.
MIN_LOG_RATIO = -0.15

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORD_CHARACTER_STARTS = bytes(
    value for value in range(256) if value >> 6 != 0b10 and not bytes([value]).isspace()
)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of n-gram probability in trusted text to that in the corpus."""

    log_ratios: np.ndarray

    def mean_log_ratios(self, texts: Texts) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per n-gram, or 0 if it has no n-grams."""
        text_indices, buckets = _ngram_buckets(texts)
        totals = np.bincount(text_indices, self.log_ratios[buckets], len(texts))
        return totals / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)


def fit_quality(trusted: DataFrame, corpus: DataFrame) -> QualityModel:
    """Fit a model on both inputs' ``text`` n-gram counts. Without trusted text, all ratios are 0."""
    trusted_counts, corpus_counts = (
        count_buckets(docs, lambda texts: _ngram_buckets(texts)[1], 1 << BUCKET_BITS)
        for docs in (trusted, corpus)
    )
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return QualityModel(
        np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the base metrics, ``base_failed``, the ``log_ratio`` score and the ``kept`` flag.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a trigram that occurs more than once in the text). A text fails the base rules if it is too
    short or too repetitive. Null and empty texts get zero for every metric and fail. A score equal
    to the threshold passes.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "log_ratio double"]
    )
    rows = wrap_rows(
        docs, measures=map_texts(partial(_compute_metrics, model), schema, "text")
    )
    metrics = col("measures")
    base_failed = (metrics.n_words < MIN_WORDS) | (
        100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
    )
    return unwrap_rows(
        rows,
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & (metrics.log_ratio >= min_log_ratio),
        log_ratio=metrics.log_ratio,
    )


def _ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    tokens = texts.terms_and_symbols()
    text_indices, hashes = map(np.concatenate, zip(tokens.grams(1), tokens.grams(2)))
    return text_indices, (mix64(hashes) >> (64 - BUCKET_BITS)).view(np.int64)


def _compute_metrics(model: QualityModel, texts: Texts) -> pa.StructArray:
    words = texts.words()
    columns = [
        words.counts,
        texts.count(_WORD_CHARACTER_STARTS),
        texts.count(SYMBOLS),
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        model.mean_log_ratios(texts),
    ]
    return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, "log_ratio"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text that belong to a repeated trigram.

    Trigrams are compared as exact integer keys, which are re-indexed when they would overflow.
    """
    word_ids = words.numbers()
    vocab_size = int(word_ids.max(initial=0)) + 1
    trigram_keys, trigram_starts = words.windows(3)
    for offset in range(3):
        if (int(trigram_keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            trigram_keys = np.unique(trigram_keys, return_inverse=True)[1]
        trigram_keys = trigram_keys * vocab_size + word_ids[trigram_starts + offset]
    order = np.argsort(trigram_keys)
    _, run_lengths = runs(trigram_keys[order])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        trigram_starts[order[np.repeat(run_lengths > 1, run_lengths)], None]
        + np.arange(3)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.texts))
