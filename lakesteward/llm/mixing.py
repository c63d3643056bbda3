"""Mix sources to target weights using hash-threshold sampling, without sorting any source.

Each document gets a deterministic sampling hash (the ``lot`` column). A source's target is met by
full passes over the source, plus the documents whose hashes fall below a threshold. Histograms of
document size by hash prefix locate the bucket containing the threshold, and only that bucket is
refined using the next bits, until a single hash remains. Because the hashes are deterministic, the
mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.llm.texts import WORD_PATTERN
from lakesteward.operators.combine import union_all
from lakesteward.operators.ranking import rank_rows
from lakesteward.sources.scratch import delete_materialized, materialize

BUCKET_BITS = 10

_LOT_BITS = 60


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = rank_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("rank") - 1) % len(weight_cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float = 1.5, max_passes: float = 2
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget`` times the corpus word count.

    The budget is allocated by ``weights`` (one ``weight`` per ``source``). Each source is capped at
    ``max_passes`` times its size, and any excess is redistributed to the others. Adds ``size``,
    ``source_size``, ``target`` and ``copies``. Documents are never split, so a source misses its
    target by at most half the document at the threshold; duplicate rows count as one document here.

    A null source is treated like any other, and sources without a weight get no copies. Null or
    empty texts have size 0 and are sampled like any other document.
    """
    rows = wrap_rows(
        docs,
        origin=struct(col("source").alias("source")),
        size=word_count(),
        lot=shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _LOT_BITS),
    )
    doc_hashes = materialize(rows.drop("row"))
    targets = materialize(
        _compute_source_targets(doc_hashes, weights, budget, max_passes)
    )
    sampling_plan = materialize(
        targets.join(
            _compute_sampling_thresholds(doc_hashes, targets), "origin", "left"
        )
    )
    delete_materialized(doc_hashes, targets)
    is_sampled = coalesce(col("lot") < col("threshold"), lit(False))
    return unwrap_rows(
        rows.join(sampling_plan, "origin"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=col("passes") + is_sampled.cast("long"),
    )


def repeat_documents(mixed_docs: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row from ``mix_sources`` ``copies`` times."""
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unwrap_rows(wrap_rows(mixed_docs, copy=exploded_copies))


def _compute_source_targets(
    doc_hashes: DataFrame, weights: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Compute each source's ``target``, its full ``passes`` and the remainder (``wanted``)."""
    size = col("source_size")
    weight = coalesce("weight", lit(0.0))
    sources = materialize(
        doc_hashes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.select(struct("source").alias("origin"), "weight"), "origin", "left"
        )
    )
    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    cap = size * float(max_passes)
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * float(budget)
            - F.sum(when(is_capped, size).otherwise(0)) * max_passes,
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = remaining_budget / uncapped_weight
        prev_capped_count = capped_count
    passes = coalesce(floor(try_divide("target", size)), lit(0))
    return (
        sources.withColumn("target", least(weight * words_per_weight, cap))
        .withColumn("passes", passes)
        .withColumn("wanted", col("target") - passes * size)
    )


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold per source whose sample is closest to the remaining word count."""
    remaining_words = col("wanted")
    pending = targets.filter(remaining_words > 0).select(
        "origin", "wanted", lit(0).alias("prefix")
    )
    bucket_window = Window.partitionBy("origin").orderBy("bucket")
    is_resolved = col("lowest") == col("highest")
    thresholds = []
    for prefix_bits in count(0, BUCKET_BITS):
        prefix = shiftright("lot", _LOT_BITS - prefix_bits)
        bucket = shiftright("lot", max(0, _LOT_BITS - prefix_bits - BUCKET_BITS))
        boundary_buckets = materialize(
            doc_hashes.withColumn("prefix", prefix)
            .join(pending, ["origin", "prefix"])
            .groupBy("origin", "wanted", bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("lot").alias("lowest"),
                F.max("lot").alias("highest"),
            )
            .withColumn(
                "wanted",
                remaining_words - (F.sum("size").over(bucket_window) - col("size")),
            )
            .filter((remaining_words > 0) & (remaining_words <= col("size")))
        )
        threshold = col("lowest") + (2 * remaining_words >= col("size")).cast("long")
        thresholds.append(
            boundary_buckets.filter(is_resolved).select(
                "origin", threshold.alias("threshold")
            )
        )
        pending = boundary_buckets.filter(~is_resolved).select(
            "origin", "wanted", col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            return union_all(thresholds)
