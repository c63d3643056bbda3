"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No negative labels are needed. Given the fraction of toxic documents (the class prior), the risk on
clean documents is the risk on all documents minus the prior times the risk on toxic ones. A
flexible model can overfit and drive that estimate below zero, so the non-negative risk estimator is
used (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in its selected features (``cues``): hashed words and word prefixes that are
far more frequent in the positive examples than in the corpus. The corpus is partitioned into
blocks, one classifier is trained per block against the positives, and the weights are averaged, so
every unlabelled document contributes to training.

Each text is fully covered by overlapping windows. Both training and scoring use the highest-scoring
window (max pooling), so a toxic passage is not diluted by the length of its document.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from lakesteward.llm.arrays import (
    expand_group_indices,
    minimize,
    is_run_start,
    mix64,
    sigmoid,
)
from lakesteward.llm.rows import bounded_sample, wrap_rows, unwrap_rows
from lakesteward.llm.tasks import (
    count_buckets,
    map_groups,
    map_texts,
    materialize_and_clean_shuffle,
)
from lakesteward.llm.texts import Texts, Tokens
from lakesteward.sources.scratch import delete_materialized

MAX_EXAMPLES = 20_000
DOCUMENTS_PER_CLASSIFIER = 25_000

# Window size in words; consecutive windows overlap by at least half. Longer windows dilute short
# toxic passages; shorter ones let a few chance matches cause false positives on long clean texts.
WINDOW_TERMS = 300

# Prefix lengths in bytes. Prefixes generalize to inflections not seen in the examples.
STEM_BYTES = (3, 4, 5, 6, 7, 8)

# Minimum log-likelihood ratio in favour of the positives to select a feature; rarely met by chance.
LEAST_EVIDENCE = 9.0

# Cost of a false negative (missed toxic document) relative to a false positive.
MISS_COST = 3.0

_BUCKET_BITS = 22
_PROFILE_TYPE = "struct<windows: array<array<int>>, scale: double>"


@dataclass(frozen=True)
class SelectedFeatures:
    """A subset of hashed features, indexed by their position in ``buckets``."""

    buckets: np.ndarray

    def __reduce__(self):
        return SelectedFeatures, (self.buckets,)

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_ids = np.full(1 << _BUCKET_BITS, -1, np.int32)
        feature_ids[self.buckets] = np.arange(len(self.buckets))
        return feature_ids

    def found_in(self, texts: Texts) -> np.ndarray:
        """Return the ids of matching features, once per distinct word in each text."""
        feature_ids = self._numbers[_extract_feature_buckets(texts)]
        return feature_ids[feature_ids >= 0]

    def profiles(self, texts: Texts) -> pa.StructArray:
        """Return the feature occurrences in each text's ``windows``, and their ``scale`` factor.

        The scale decreases with the square root of the window length, so a match has more weight
        in a short text. It is constant for all texts that fill at least one window.
        """
        terms = texts.lower().terms()
        word_ids, features_by_word = self._vocabulary(terms)
        hits = np.flatnonzero((features_by_word >= 0).any(axis=1)[word_ids])
        window_counts, starts, ends = _compute_window_bounds(terms)
        first_hits = np.searchsorted(hits, starts)
        window_indices, positions = expand_group_indices(
            np.searchsorted(hits, ends) - first_hits
        )
        feature_ids = features_by_word[
            word_ids[hits[first_hits[window_indices] + positions]]
        ]
        feature_windows = np.repeat(window_indices, (feature_ids >= 0).sum(axis=1))
        offsets = np.searchsorted(feature_windows, np.arange(len(starts) + 1))
        by_window = pa.ListArray.from_arrays(offsets, feature_ids[feature_ids >= 0])
        by_text = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(window_counts)), by_window
        )
        scales = np.sqrt(400 / (np.minimum(terms.counts, WINDOW_TERMS) + 100))
        return pa.StructArray.from_arrays([by_text, scales], ["windows", "scale"])

    def _vocabulary(self, terms: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's word id and one row of feature ids per word, padded with -1."""
        word_ids = terms.numbers()
        indices = np.zeros(word_ids.max(initial=-1) + 1, np.int64)
        indices[word_ids] = np.arange(len(word_ids))
        vocab = Tokens(
            terms.texts,
            terms.starts[indices],
            terms.ends[indices],
            np.r_[0, len(indices)],
        )
        buckets, length_mask = _hash_word_features(vocab)
        return word_ids, np.where(length_mask, self._numbers[buckets], -1)


class FeatureMatrix:
    """A sparse feature matrix with one row per profile window. The last weight is the bias."""

    def __init__(self, profiles: pa.StructArray | pa.ChunkedArray):
        windows, scales = profiles.flatten()
        window_features = pc.list_flatten(windows)
        self.size = len(profiles)
        self._owners = pc.list_parent_indices(windows).to_numpy()
        self._firsts = np.flatnonzero(is_run_start(self._owners))
        self._rows = pc.list_parent_indices(window_features).to_numpy()
        self._columns = pc.list_flatten(window_features).to_numpy()
        self._scales = scales.to_numpy()

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Return each document's score from 0 to 1, taken as the maximum over its windows."""
        return self._highest(weights)[0]

    def mean_chance(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss against all-clean labels) and its gradient.

        Windows tied for a document's maximum, as all are initially, share its gradient equally.
        """
        scores, is_max = self._highest(weights)
        logit_grads = scores * (1 - scores) / self.size
        tie_counts = np.bincount(self._owners, is_max, self.size)
        window_grads = (logit_grads * self._scales / tie_counts)[self._owners] * is_max
        gradient = np.bincount(
            self._columns, window_grads[self._rows], len(weights) - 1
        )
        return scores.mean(), np.append(gradient, logit_grads.sum())

    def _highest(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's score and a mask of its highest-scoring windows."""
        sums = np.bincount(self._rows, weights[self._columns], len(self._owners))
        max_sums = np.maximum.reduceat(sums, self._firsts)
        return (
            sigmoid(self._scales * max_sums + weights[-1]),
            sums == max_sums[self._owners],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per selected feature, followed by the bias."""

    cues: SelectedFeatures
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the toxicity score of each text. Null and empty texts get the minimum score."""
        return map_texts(self._chances, "double", text)

    def _chances(self, texts: Texts) -> np.ndarray:
        return FeatureMatrix(self.cues.profiles(texts)).chances(self.weights)


def fit_toxicity(
    examples: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of toxic examples and of a corpus with toxic fraction ``prior``.

    Feature selection uses both datasets in full. Training uses every unlabelled row and a sample of
    at most ``max_examples`` examples. If either input is empty or no feature is selected, all
    scores equal the prior.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    examples = materialize_and_clean_shuffle(examples.select("text"))
    corpus_size = unlabelled.count()
    features = _select_toxic_features(examples, unlabelled, corpus_size, prior)
    weights = _initial_weights(0, prior)
    if len(features.buckets):
        profile = map_texts(features.profiles, _PROFILE_TYPE, "text").alias("profile")
        positives = bounded_sample(
            examples.select(profile, xxhash64("text")), max_examples
        )
        train = partial(
            _train_block, FeatureMatrix(positives.toArrow()["profile"]), prior, features
        )
        profiles = materialize_and_clean_shuffle(
            unlabelled.select(profile, monotonically_increasing_id().alias("row"))
        )
        block = pmod(xxhash64("row"), lit(ceil(corpus_size / DOCUMENTS_PER_CLASSIFIER)))
        block_profiles = profiles.select("profile", block.alias("block"))
        block_weights = map_groups(
            block_profiles, ["block"], train, "cue int, weight double"
        )
        weights = (
            block_weights.groupBy("cue")
            .avg("weight")
            .toArrow()
            .sort_by("cue")[1]
            .to_numpy()
        )
        delete_materialized(profiles)
    delete_materialized(examples)
    return ToxicityModel(features, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``), based only on the text."""
    predicted = (col("score") >= threshold).cast("int")
    return unwrap_rows(
        wrap_rows(docs, score=model.score()), score=col("score"), predicted=predicted
    )


def train_classifier(
    positives: FeatureMatrix, unlabelled: FeatureMatrix, prior: float, cues: int
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk under the sigmoid loss.

    Feature weights are constrained to be non-negative, so other words cannot offset toxic ones.
    """
    is_feature = np.append(np.ones(cues, bool), False)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        toxic_risk, toxic_grad = positives.mean_chance(weights)
        corpus_risk, corpus_grad = unlabelled.mean_chance(weights)
        clean_risk = corpus_risk - prior * toxic_risk
        clean_grad = corpus_grad - prior * toxic_grad
        decay = prior / positives.size * weights * is_feature
        if clean_risk < 0:
            return decay - clean_grad
        return decay + clean_grad - MISS_COST * prior * toxic_grad

    lower_bounds = np.where(is_feature, 0, -np.inf)
    return minimize(
        compute_gradient,
        _initial_weights(cues, prior),
        steps=300,
        rate=0.2,
        lowest=lower_bounds,
    )


def _initial_weights(cues: int, prior: float) -> np.ndarray:
    return np.append(np.zeros(cues), np.log(prior / (1 - prior)))


def _train_block(
    positives: FeatureMatrix, prior: float, cues: SelectedFeatures, block: pa.Table
) -> tuple:
    weights = train_classifier(
        positives, FeatureMatrix(block["profile"]), prior, len(cues.buckets)
    )
    return np.arange(len(weights)), weights


def _compute_window_bounds(terms: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's window count (at least one) and each window's start and end term index.

    A text's last window is shifted back to end with the text, so it is as long as the others.
    """
    stride = WINDOW_TERMS // 2
    lengths = np.minimum(terms.counts, WINDOW_TERMS)
    last_starts = terms.counts - lengths
    window_counts = 1 + (last_starts + stride - 1) // stride
    text_indices, positions = expand_group_indices(window_counts)
    starts = terms.bounds[text_indices] + np.minimum(
        positions * stride, last_starts[text_indices]
    )
    return window_counts, starts, starts + lengths[text_indices]


def _hash_word_features(words: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for each word and its prefixes, and a mask of those within its length."""
    hashes = np.column_stack(
        [mix64(words.hashes), *map(words.prefix_hashes, STEM_BYTES)]
    )
    length_mask = (words.ends - words.starts)[:, None] >= (1, *STEM_BYTES)
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64), length_mask


def _extract_feature_buckets(texts: Texts) -> np.ndarray:
    """Return the hash buckets of each text's distinct words and their prefixes."""
    buckets, length_mask = _hash_word_features(texts.lower().terms().first_uses())
    return buckets[length_mask]


def _select_toxic_features(
    examples: DataFrame, corpus: DataFrame, corpus_size: int, prior: float
) -> SelectedFeatures:
    """Select all features that occur mostly in toxic documents, bounded by the bucket count."""
    example_counts = count_buckets(
        examples, _extract_feature_buckets, 1 << _BUCKET_BITS
    )
    candidates = SelectedFeatures(np.flatnonzero(example_counts > 2))
    if not (corpus_size and len(candidates.buckets)):
        return SelectedFeatures(candidates.buckets[:0])
    corpus_counts = count_buckets(corpus, candidates.found_in, len(candidates.buckets))
    observed = example_counts[candidates.buckets]
    expected = np.maximum(corpus_counts, 1) * (examples.count() / corpus_size)
    llr = observed * np.log(observed / expected) - observed + expected
    is_predictive = (observed / expected > max(1, 0.5 / prior)) & (
        llr >= LEAST_EVIDENCE
    )
    return SelectedFeatures(candidates.buckets[is_predictive])
