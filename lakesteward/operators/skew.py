"""Salted joins for skewed keys.

Adaptive Query Execution (AQE) splits an oversized join partition automatically, but only when both
sides come directly from a shuffle, and it detects skew by input bytes. It misses joins to freshly
aggregated data and joins whose output explodes. Those joins are salted here: for each skewed key,
one side's rows are distributed across several salts and the other side's are replicated per salt.

The salt is a hash of the whole row, so it is deterministic across task retries. Duplicates get the
same salt, so the input should be distinct. Detecting skewed keys requires an extra scan.
"""

from collections.abc import Sequence
from copy import copy
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakesteward.operators.combine import union_all
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.scratch import get_row_count_from_footers, row_count

HEAVY_KEY_ROWS = 20_000
MAX_HEAVY_KEYS = 10_000

# Assumed matches per row when the join fan-out is high but can't be measured yet.
MANY_PARTNERS = 200

# Salts hash to tasks at random. A few per task balance the load; more only add replication.
SALTS_PER_TASK = 4

ROWS_PER_TASK = 150_000


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count giving at most about ``ROWS_PER_TASK`` materialized rows each.

    AQE never adds partitions, and coalesces them based on their compressed size.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, ceil(row_count(rows) / ROWS_PER_TASK))


def find_skewed_keys(key_loads: DataFrame) -> DataFrame | None:
    """Return a broadcast table of keys with ``_load`` above ``HEAVY_KEY_ROWS``, or None if empty.

    Only the top ``MAX_HEAVY_KEYS`` are returned, which bounds the broadcast size. Any remaining key
    accounts for less than 0.01% of the load and needs no skew handling.
    """
    ranked_keys = key_loads.filter(col("_load") > HEAVY_KEY_ROWS).orderBy(desc("_load"))
    if top_keys := ranked_keys.take(MAX_HEAVY_KEYS):
        return broadcast(
            create_literal_df(
                key_loads.sparkSession, top_keys, key_loads.schema.toDDL()
            )
        )
    return None


def estimate_key_loads(
    rows: DataFrame, keys: Sequence[str], fanout: int = 1
) -> DataFrame:
    """Estimate each key's ``_load`` as its row count times the expected join ``fanout``."""
    return rows.groupBy(*keys).agg((count("*") * fanout).alias("_load"))


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key, salting skewed keys.

    A key's load is its output row count, and its larger side is distributed across the salts.
    Salting already shuffles both sides, so a sort-merge join is used instead of a broadcast.
    """
    is_left = col("_is_left")
    left_count = count_if(is_left)
    right_count = count_if(~is_left)
    key_loads = (
        union_all(
            side.select(*keys, lit(flag).alias("_is_left"))
            for side, flag in ((left, True), (right, False))
        )
        .groupBy(*keys)
        .agg(
            (left_count.cast("double") * right_count).alias("_load"),
            (left_count >= right_count).alias("_deal_left"),
        )
    )
    return _salted_join(
        left, right, list(keys), find_skewed_keys(key_loads), in_place=True
    )


class SaltedTable:
    """A DataFrame wrapper that detects skewed keys once and reuses them across salted joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], fanout: int = 1):
        self._rows = rows
        self._keys = list(keys)
        self._heavy = None
        num_rows = get_row_count_from_footers(rows)
        if num_rows is None or num_rows * fanout > HEAVY_KEY_ROWS:
            key_loads = estimate_key_loads(rows, keys, fanout)
            self._heavy = find_skewed_keys(
                key_loads.withColumn("_deal_left", lit(True))
            )

    def extended(self, rows: DataFrame) -> "SaltedTable":
        """Reuse the skewed keys for a version of this table with extra columns or fewer rows."""
        clone = copy(self)
        clone._rows = rows
        return clone

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with a DataFrame that has fewer rows per key."""
        return _salted_join(self._rows, other, self._keys, self._heavy)


def with_group_totals(rows: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Add per-key aggregates to each row, avoiding a window that sends a whole key to one task."""
    return SaltedTable(rows, [key]).join(rows.groupBy(key).agg(*agg_exprs))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    skewed_keys: DataFrame | None,
    in_place: bool = False,
) -> DataFrame:
    if skewed_keys is None:
        return left.join(right, keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    desired_salts = coalesce(
        F.ceil(col("_load") * SALTS_PER_TASK / HEAVY_KEY_ROWS), lit(1)
    )
    num_salts = least(desired_salts, lit(SALTS_PER_TASK * num_partitions))

    def add_salt(side: DataFrame, is_split_side: Column) -> DataFrame:
        row_salt = array(pmod(xxhash64(*side.columns), num_salts))
        all_salts = sequence(lit(0), num_salts - 1)
        salt = explode(when(is_split_side, row_salt).otherwise(all_salts)).alias(
            "_salt"
        )
        # An explicit partition count stops AQE from coalescing small inputs with a large output.
        with_salt = side.join(skewed_keys, keys, "left").select(*side.columns, salt)
        return with_salt.repartition(num_partitions, *keys, "_salt")

    split_left = col("_deal_left")
    left = add_salt(left, split_left)
    right = add_salt(right, ~split_left)
    return left.join(right.hint("merge") if in_place else right, [*keys, "_salt"]).drop(
        "_salt"
    )
