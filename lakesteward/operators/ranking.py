"""Rank rows by a sort order. Each function adds a 1-based ``rank`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from lakesteward.sources.scratch import materialize

Order = Sequence[Column | str]

SINGLE_TASK_ROWS = 100_000


def top_ranked(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows. Each task emits only its local top ``limit``."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group.

    Spark applies the limit within each task before the shuffle, so skewed groups stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return (
        df.withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .select(*keys, col("rank").cast("bigint"), *non_key_cols)
    )


def rank_rows(
    df: DataFrame, order_by: Order, single_task_rows: int = SINGLE_TASK_ROWS
) -> DataFrame:
    """Assign consecutive ranks to all rows and sort by rank. The sort order must have no ties.

    The rows are counted first, and ranked in parallel if the count exceeds ``single_task_rows``.
    """
    materialized = materialize(df)
    row_count = materialized.count()
    if row_count <= single_task_rows:
        ranked = top_ranked(materialized, order_by, row_count)
    else:
        ranked = _rank_by_range(materialized, order_by).orderBy("rank")
    return ranked.select(*df.columns, "rank")


def _rank_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Rank within each range partition, then offset by the sizes of the preceding partitions."""
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = partition_stats.select(
        "_range", (rows_before - col("first") + 1).alias("_shift")
    )
    return partitioned.join(broadcast(offsets), "_range").withColumn(
        "rank", col("_serial") + col("_shift")
    )
