"""Helpers for combining DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def attach_rollups(
    master_df: DataFrame, rollups: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left-join rollups with one row per key to the master table, filling null measures with 0.

    Pre-aggregating each fact table avoids join fan-out.
    """
    measures = [
        name for rollup in rollups for name in rollup.columns if name != join_key
    ]
    joined = reduce(
        lambda acc, rollup: acc.join(rollup, join_key, "left"), rollups, master_df
    )
    return joined.fillna(0, measures)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent actions concurrently so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
