"""Detect near-duplicate documents with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint therefore emits all variants in its ball, identical variants
are shuffled together, and the colliding fingerprints are verified and linked.

A variant's bit prefix, or *cell*, is its shuffle key. A fingerprint's variants in the same cell are
shuffled as one row and expanded afterwards: 301 rows for the 2,081 variants of radius two. In cells
skewed by near-duplicates, each variant is shuffled separately, keyed by all its bits.
"""

from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from lakesteward.llm.arrays import distinct, expand_group_indices, runs
from lakesteward.llm.clusters import with_cluster_min
from lakesteward.llm.rows import DOCUMENT_KEY, wrap_rows, document_key, unwrap_rows
from lakesteward.llm.tasks import map_groups, map_texts, materialize_and_clean_shuffle
from lakesteward.llm.texts import Texts
from lakesteward.sources.dataset import create_literal_df

SEED = 42
VARIANTS_PER_BUCKET = 500_000

# A Hamming ball of radius three has 43,745 points; radius four has fifteen times as many.
LARGEST_DISTANCE = 6

_BITS_BELOW_CELL = 40
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Each connected
    component is identified by its smallest id, or null if it has none. Null, empty and blank texts
    have fingerprint zero and are linked like any other.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    return fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance), "node"
    ).select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        col("cluster_first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per cluster: the smallest id, breaking ties by smallest text hash."""
    clusters = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    canonical_keys = clusters.filter(col("first") == col("cluster_first")).select(
        "first.*"
    )
    canonical_docs = wrap_rows(docs, **document_key()).join(
        canonical_keys, DOCUMENT_KEY, "left_semi"
    )
    return unwrap_rows(canonical_docs.dropDuplicates(DOCUMENT_KEY))


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is a sequence of consecutive words, ASCII-lowercased and joined by spaces. A text with
    fewer than ``shingle_words`` words is a single shingle.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def hamming_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect the distinct fingerprints in ``node`` within ``max_distance``.

    Fingerprints that collide on a variant are each paired with the one nearest to it rather than
    with one another. This gives the same connected components, including for odd distances.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {LARGEST_DISTANCE} bits")
    masks = _hamming_ball_masks(ceil(max_distance / 2))
    num_variants = nodes.count() * len(masks)
    num_buckets = max(1, ceil(num_variants / VARIANTS_PER_BUCKET))
    bucketed = _route_variants(nodes, masks, num_variants).select(
        pmod(xxhash64("route"), lit(num_buckets)).alias("bucket"), "node", "masks"
    )
    find_pairs = partial(_find_colliding_pairs, masks, max_distance)
    return map_groups(bucketed, ["bucket"], find_pairs, "left long, right long")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    key_columns = [column.alias(name) for name, column in document_key().items()]
    node = fingerprint("text", shingle_words).alias("node")
    return materialize_and_clean_shuffle(
        docs.select(struct(*key_columns, "doc_id").alias("document"), node)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize_and_clean_shuffle(
        fingerprints.groupBy("node").agg(F.min("document").alias("first"))
    )
    return with_cluster_min(nodes, hamming_links(nodes.select("node"), max_distance))


def _compute_fingerprints(shingle_words: int, texts: Texts) -> np.ndarray:
    normalized = Texts.of(
        pa.array([b" ".join(text.split()) for text in texts.lower()], pa.binary())
    )
    words = normalized.words()
    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    text_ids, offsets = expand_group_indices(shingle_counts)
    first_words = words.bounds[text_ids] + offsets
    ranges = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + widths[text_ids] - 1].tolist(),
    )
    data = normalized.data
    digest = xxhash.xxh64_digest
    digests = b"".join([digest(data[start:end], SEED) for start, end in ranges])

    majority_bits = []
    for byte in np.frombuffer(digests, np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            256 * text_ids + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits.append(2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None])
    return np.packbits(np.hstack(majority_bits)).view(">i8").astype(np.int64)


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` bits set, sorted so that each cell is contiguous."""
    bit_flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    masks = sorted(sum(1 << bit for bit in bits) for bits in bit_flips)
    return np.array(masks, np.uint64).view(np.int64)


def _route_variants(
    nodes: DataFrame, masks: np.ndarray, num_variants: int
) -> DataFrame:
    """Return ``node``, a ``masks`` range (16-bit start, then length) and shuffle key ``route``."""
    starts, lengths = runs(masks >> _BITS_BELOW_CELL)
    prefix_masks = arrays_zip(
        lit(masks[starts] >> _BITS_BELOW_CELL).alias("move"),
        lit(starts << 16 | lengths).alias("masks"),
    )
    source_cell = shiftright("node", _BITS_BELOW_CELL).alias("home")
    target_cell = col("home").bitwiseXOR(col("move")).alias("cell")

    # Source cells too small to be counted here add at most the threshold to any cell in total.
    skew_threshold = max(
        VARIANTS_PER_BUCKET, 4 * num_variants >> (64 - _BITS_BELOW_CELL)
    )
    skewed_cells = materialize_and_clean_shuffle(
        nodes.groupBy(source_cell)
        .count()
        .filter(col("count") * len(masks) > skew_threshold)
        .select("*", inline(prefix_masks))
        .groupBy(target_cell)
        .agg(F.sum(col("count") * col("masks").bitwiseAND(0xFFFF)).alias("load"))
        .filter(col("load") > skew_threshold)
    )
    variant_groups = nodes.select("node", source_cell, inline(prefix_masks)).select(
        "node", "masks", target_cell
    )
    keyed_by_cell = variant_groups.join(
        skewed_cells, "cell", "left_anti"
    ).withColumnRenamed("cell", "route")

    mask_rows = zip(
        np.repeat(starts << 16 | lengths, lengths), masks, range(len(masks))
    )
    mask_lookup = create_literal_df(
        nodes.sparkSession, mask_rows, "masks long, mask long, place long"
    )
    keyed_by_variant = (
        variant_groups.join(skewed_cells, "cell", "left_semi")
        .join(broadcast(mask_lookup), "masks")
        .select(
            "node",
            (shiftleft("place", 16) + 1).alias("masks"),
            col("node").bitwiseXOR(col("mask")).alias("route"),
        )
    )
    return keyed_by_cell.unionByName(keyed_by_variant)


def _find_colliding_pairs(
    masks: np.ndarray, max_distance: int, bucket: pa.Table
) -> list[np.ndarray]:
    mask_ranges = bucket["masks"].to_numpy()
    rows, offsets = expand_group_indices(mask_ranges & 0xFFFF)
    sources = bucket["node"].to_numpy()[rows]
    variants = sources ^ masks[(mask_ranges >> 16)[rows] + offsets]

    order = np.argsort(variants)
    _, run_lengths = runs(variants[order])
    matches = order[np.repeat(run_lengths > 1, run_lengths)]
    matches = matches[
        np.lexsort(
            (
                sources[matches],
                _hamming_distances(sources[matches], variants[matches]),
                variants[matches],
            )
        )
    ]
    nodes, node_indices = np.unique(sources[matches], return_inverse=True)
    run_starts, run_lengths = runs(variants[matches])
    pairs = distinct(
        np.repeat(node_indices[run_starts], run_lengths) << 32 | node_indices
    )

    left = nodes[pairs >> 32]
    right = nodes[pairs & 0xFFFFFFFF]
    is_valid = (left != right) & (_hamming_distances(left, right) <= max_distance)
    return [np.minimum(left, right)[is_valid], np.maximum(left, right)[is_valid]]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
