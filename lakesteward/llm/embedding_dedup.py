"""Near-duplicate vector detection by tiled int8 products, matching full precision exactly.

A unit vector is ``u = s q + r``, with int8 codes ``q``, a scale ``s`` and a residual of norm ``e``.
By Cauchy-Schwarz, ``u . u'`` is at most ``s s' (q . q') + e + e' + e e'``. Tiles of codes are
multiplied, and only pairs whose upper bound reaches the threshold are recomputed at full precision.

Identical vectors are deduplicated first. Each label's distinct vectors are split into tiles, and
each tile pair is processed independently, so a large label is distributed across the cluster. No
link is missed, but the cost is quadratic in the number of distinct vectors per label. Only
quantised vectors are shuffled for the tile products; full vectors are fetched only for candidate
links. Each tile pair emits link counts and a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lakesteward.llm.clusters import find_local_roots, with_cluster_min
from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.llm.tasks import (
    map_groups,
    map_partitions,
    materialize_and_clean_shuffle,
)

VECTORS_PER_TILE = 1024

_ROWS_PER_PRODUCT = 128

# Dot products of int8 codes are exact in float32 as long as the sums stay below 2**24.
_EXACT_DIMENSIONS = 2**24 // 127**2

# Safety margin well above the worst-case rounding error in the scaled products and their bounds.
_ROUNDING_SLACK = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised to int8 codes, with a scale and residual norm per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise each vector to 255 symmetric levels, scaled by its maximum absolute component."""
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the true cosine similarity of each pair of vectors."""
    exact_dtype = np.float32 if left.codes.shape[1] <= _EXACT_DIMENSIONS else np.float64
    bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    bounds *= np.outer(
        left.scales.astype(exact_dtype), right.scales.astype(exact_dtype)
    )
    bounds += np.outer(
        1 + left.errors.astype(exact_dtype), 1 + right.errors.astype(exact_dtype)
    )
    return bounds + (_ROUNDING_SLACK - 1)


def group_similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Cluster vectors by linking pairs whose cosine similarity is at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Adds ``n_links`` (the number of other
    rows directly linked), ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether that is the row's own id).

    Only vectors with the same label and dimension are compared. A row gets no links if its label
    is null, or its vector is null, empty, all zeros or has a null or non-finite element. Duplicate
    rows link to each other. A row with a null id is linked as usual, but is kept only if every id
    in its component is null.
    """
    values = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(values, lambda value: F.abs(value) < float("inf"))
        & exists(values, lambda value: value != 0)
    )
    point = struct(col("label").alias("label"), values.alias("values"))
    wrapped_df = wrap_rows(
        vectors, id=col("vec_id").cast("long"), point=when(is_valid, point)
    )
    nodes_df = materialize_and_clean_shuffle(
        wrapped_df.filter(col("point").isNotNull())
        .groupBy("point")
        .agg(F.min("id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates_df = map_partitions(
        _build_tile_pairs(nodes_df),
        partial(_screen_tiles, threshold),
        "left_tile long, right_tile long, is_left boolean, node long",
    )
    candidate_vectors_df = candidates_df.join(
        nodes_df.select("node", "copies", "point.values"), "node"
    )
    verify_fn = partial(_verify_links, threshold)
    tile_pair_keys = ["left_tile", "right_tile"]
    verified_df = materialize_and_clean_shuffle(
        map_groups(
            candidate_vectors_df,
            tile_pair_keys,
            verify_fn,
            "node long, links long, root long",
        )
    )
    links_df = (
        verified_df.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("left", "right")
    )
    degrees_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    clusters_df = with_cluster_min(nodes_df.join(degrees_df, "node", "left"), links_df)

    component_id = coalesce("cluster_first", "id")
    return unwrap_rows(
        wrapped_df.join(clusters_df, "point", "left"),
        n_links=coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1,
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def _build_tile_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each tile (``left``) with itself and every later tile (``right``) in its label group."""
    group_keys = ["label", "dimensions"]
    points_df = nodes.select(
        "node", "copies", "point.*", size("point.values").alias("dimensions")
    )
    tile_counts_df = points_df.groupBy(group_keys).agg(
        ceil(count("*") / VECTORS_PER_TILE).alias("n")
    )
    grouped_points_df = points_df.join(
        materialize_and_clean_shuffle(
            tile_counts_df.withColumn("group", monotonically_increasing_id())
        ),
        group_keys,
    )
    tiles_df = materialize_and_clean_shuffle(
        map_groups(
            grouped_points_df.drop("label").withColumn(
                "tile", pmod(xxhash64("node"), "n")
            ),
            ["group", "tile"],
            _pack_tile,
            "group long, tile long, n long, dimensions int, left binary",
        )
    )
    right_df = tiles_df.select("group", "tile", col("left").alias("right"))
    left_df = tiles_df.withColumn("tile", explode(sequence("tile", col("n") - 1)))
    return left_df.join(right_df, ["group", "tile"]).select(
        "dimensions", "left", "right"
    )


def _tile_dtype(dimensions: int) -> np.dtype:
    scalar_fields = [("node", "<i8"), ("scales", "<f8"), ("errors", "<f8")]
    return np.dtype([*scalar_fields, ("codes", "i1", (dimensions,))])


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    values = rows["values"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _pack_tile(rows: pa.Table) -> list:
    rows = rows.sort_by("node")
    tile = np.empty(len(rows), _tile_dtype(rows["dimensions"][0].as_py()))
    tile["node"] = rows["node"]
    tile["codes"], tile["scales"], tile["errors"] = quantise(_normalize_vectors(rows))
    return [
        *(rows[name][:1] for name in ("group", "tile", "n", "dimensions")),
        [tile.tobytes()],
    ]


def _screen_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the candidate nodes of each tile pair. A tile is identified by its first node id."""
    for batch in batches:
        for dimensions, *tile_pair in zip(*batch.columns):
            dtype = _tile_dtype(dimensions.as_py())
            tiles = [np.frombuffer(tile.as_buffer(), dtype) for tile in tile_pair]
            left, right = (
                QuantisedVectors(*(tile[name] for name in QuantisedVectors._fields))
                for tile in tiles
            )
            tile_ids = [tile["node"][0] for tile in tiles]
            left_mask, right_mask = (np.zeros(len(tile), bool) for tile in tiles)
            for offset, is_candidate in _find_candidate_links(left, right, threshold):
                if tile_ids[0] == tile_ids[1]:
                    is_candidate = np.triu(is_candidate, offset + 1)
                left_mask[offset : offset + len(is_candidate)] = is_candidate.any(
                    axis=1
                )
                right_mask |= is_candidate.any(axis=0)
            nodes = np.concatenate(
                [tiles[0]["node"][left_mask], tiles[1]["node"][right_mask]]
            )
            is_left = np.arange(len(nodes)) < left_mask.sum()
            yield [
                *(np.full(len(nodes), tile_id) for tile_id in tile_ids),
                is_left,
                nodes,
            ]


def _verify_links(threshold: float, suspects: pa.Table) -> tuple:
    """Verify a tile pair's candidates at full precision and return nodes, link counts and roots."""
    ids, copies, is_left = (
        suspects[name].to_numpy() for name in ("node", "copies", "is_left")
    )
    unit_vectors = _normalize_vectors(suspects)
    nodes, local_ids = np.unique(ids, return_inverse=True)
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for offset, link_mask in _find_candidate_links(
        quantise(unit_vectors[left]), quantise(unit_vectors[right]), threshold
    ):
        chunk_rows = left[offset : offset + len(link_mask)]
        if suspects["left_tile"][0] == suspects["right_tile"][0]:
            link_mask &= ids[chunk_rows, None] < ids[right]
        for row in np.flatnonzero(link_mask.any(axis=1)):
            candidates = np.flatnonzero(link_mask[row])
            link_mask[row, candidates] = (
                unit_vectors[right[candidates]] @ unit_vectors[chunk_rows[row]]
                >= threshold
            )
        src, dst = (
            side[indices]
            for side, indices in zip((chunk_rows, right), np.nonzero(link_mask))
        )
        np.add.at(link_counts, local_ids[src], copies[dst])
        np.add.at(link_counts, local_ids[dst], copies[src])
        roots = find_local_roots(
            len(nodes), roots[local_ids[src]], roots[local_ids[dst]]
        )[roots]
    return nodes, link_counts, nodes[roots]


def _find_candidate_links(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``left`` chunk's offset and a mask of pairs whose bound meets the threshold."""
    for offset in range(0, len(left.codes), _ROWS_PER_PRODUCT):
        chunk = QuantisedVectors(
            *(field[offset : offset + _ROWS_PER_PRODUCT] for field in left)
        )
        yield offset, cosine_upper_bounds(chunk, right) >= threshold
