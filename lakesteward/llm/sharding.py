"""Range-partition records into balanced shards using sampled splitters and only Spark built-ins.

The key space starts as one range. Each iteration takes a size-weighted sample of keys from every
oversized range, adds its quantiles as splitters, and recomputes exact sizes for all ranges. Shards
consist of adjacent ranges. A range is oversized if it is too large for one task, or if it overflows
the shard that it starts in, so that neither of its ends is a good shard boundary.

Ranges are split by key first, by id only if they hold a single key, and by row only if they hold a
single key and id. This distributes hot keys while keeping other groups intact.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, count
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.scratch import materialize

# Approximate number of samples collected per new range, regardless of input size.
SAMPLES_PER_RANGE = 16
LEAST_PARTS = 16
RANGES_PER_SHARD = 8

_SORT_KEY = ("key", "id", "serial")
_LOWEST = -(2**63)


@dataclass(frozen=True)
class _Range:
    number: int
    rows: int
    size: int
    size_before: int
    # Number of sort key fields needed to distinguish the first row from the last; 0 for one row.
    depth: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.002,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each record's ``shard`` and consecutive ``slot`` in it, ordered by the key as a string.

    Each boundary is within ``tolerance`` times the shard size of its ideal position, or else at the
    nearer end of the record spanning that position. A null key sorts as an empty string, and a size
    that is null or below one counts as one. Duplicate rows get separate slots. With fewer records
    than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key = struct(
        coalesce(make_valid_utf8(key.cast("string")), lit("")).alias("key"),
        xxhash64(id_column).alias("id"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(
        wrap_rows(df, at=sort_key, size=greatest(size.cast("long"), lit(1)))
    )
    splitters, ranges = _compute_balanced_ranges(rows, shards, tolerance)

    total_size = sum(key_range.size for key_range in ranges)
    row_counts = defaultdict(int)
    assignments = []
    for key_range in ranges:
        shard = (
            (2 * key_range.size_before + key_range.size) * shards // (2 * total_size)
        )
        assignments.append((key_range.number, shard, row_counts[shard]))
        row_counts[shard] += key_range.rows
    layout_df = create_literal_df(
        rows.sparkSession, assignments, "range int, shard int, first_slot long"
    )
    offset_in_range = row_number().over(Window.partitionBy("range").orderBy("at")) - 1
    return unwrap_rows(
        _with_range(rows, splitters).join(broadcast(layout_df), "range", "left"),
        shard=col("shard"),
        slot=col("first_slot") + offset_in_range,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard=N`` Parquet partitions to a new directory, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_balanced_ranges(
    rows: DataFrame, shards: int, tolerance: float
) -> tuple[list, list[_Range]]:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = []
    for iteration in count():
        ranges = _measure_ranges(rows, splitters)
        total_size = sum(key_range.size for key_range in ranges)
        task_size = total_size / max(RANGES_PER_SHARD * shards, 4 * num_partitions)
        split_counts = {
            key_range: max(LEAST_PARTS, ceil(2 * key_range.size / task_size))
            for key_range in ranges
            if key_range.depth
            and (
                key_range.size > task_size
                or _needs_split(key_range, total_size / shards, tolerance)
            )
        }
        if not split_counts:
            return splitters, ranges
        splitters = sorted(
            {*splitters, *_sample_splitters(rows, splitters, split_counts, iteration)}
        )


def _needs_split(key_range: _Range, shard_size: float, tolerance: float) -> bool:
    """Return whether an ideal shard boundary lies inside the range, too far from both ends."""
    start = key_range.size_before / shard_size
    end = (key_range.size_before + key_range.size) / shard_size
    return ceil(start + tolerance) < end - tolerance


def _measure_ranges(rows: DataFrame, splitters: list[tuple]) -> list[_Range]:
    aggregations = F.count("*"), F.sum("size"), F.min("at"), F.max("at")
    ranges, cumulative_size = [], 0
    for range_id, row_count, size, min_key, max_key in sorted(
        _with_range(rows, splitters).groupBy("range").agg(*aggregations).collect()
    ):
        depth = next(
            (i + 1 for i in range(len(_SORT_KEY)) if min_key[i] != max_key[i]), 0
        )
        ranges.append(_Range(range_id, row_count, size, cumulative_size, depth))
        cumulative_size += size
    return ranges


def _sample_splitters(
    rows: DataFrame, splitters: list[tuple], split_counts: dict[_Range, int], seed: int
) -> list[tuple]:
    """Return splitters that divide each oversized range into the given number of balanced parts.

    Records are sampled with probability proportional to size and weighted by the greater of their
    size and the sampling interval, ``stride``. A hot key that fills a part gets its own range.
    """
    sampling_params = [
        (
            key_range.number,
            key_range.depth,
            key_range.size / (num_parts * SAMPLES_PER_RANGE),
        )
        for key_range, num_parts in split_counts.items()
    ]
    params_df = create_literal_df(
        rows.sparkSession, sampling_params, "range int, depth int, stride double"
    )
    split_id, split_serial = (
        when(col("depth") > i, col("at")[_SORT_KEY[i]]).otherwise(_LOWEST)
        for i in (1, 2)
    )
    normalized_hash = (
        xxhash64(lit(seed), "at.key", "at.id", split_serial) / 2.0**64 + 0.5
    )
    sampled_df = (
        _with_range(rows, splitters)
        .join(broadcast(params_df), "range")
        .filter(normalized_hash * col("stride") <= col("size"))
        .groupBy("range", "at.key", split_id, split_serial)
        .agg(F.sum(greatest("size", "stride")))
    )
    samples = defaultdict(list)
    for range_id, *sort_key, weight in sorted(sampled_df.collect()):
        samples[range_id].append((tuple(sort_key), weight))

    new_splitters = []
    for key_range, num_parts in split_counts.items():
        if key_range.number in samples:
            keys, weights = zip(*samples[key_range.number])
            cum_weights = list(accumulate(weights))
            part_size = cum_weights[-1] / num_parts
            new_splitters += [
                keys[bisect_left(cum_weights, i * part_size)]
                for i in range(1, num_parts)
            ]
            hot_keys = (
                key for key, weight in zip(keys, weights) if weight >= part_size
            )
            new_splitters += [_next_splitter(key, key_range.depth) for key in hot_keys]
    return new_splitters


def _next_splitter(splitter: tuple, depth: int) -> tuple:
    """Return the smallest splitter above all keys sharing this one's first ``depth`` fields."""
    fields = list(splitter)
    fields[depth - 1] += "\0" if depth == 1 else 1
    return tuple(fields)


def _with_range(rows: DataFrame, splitters: list[tuple]) -> DataFrame:
    """Add ``range``, the number of splitters at or below the row's sort key, by binary search."""
    splitters_json = json.dumps(
        [dict(zip(_SORT_KEY, splitter)) for splitter in splitters]
    )
    splitter_array = from_json(
        lit(splitters_json), "array<struct<key: string, id: long, serial: long>>"
    )
    steps = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(splitter_array, index + step - 1) <= col("at")
        return when(can_advance, index + step).otherwise(index)

    return rows.withColumn("range", aggregate(steps, lit(0), advance))
