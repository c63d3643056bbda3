"""Subset related tables while preserving referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakesteward.operators.ranking import SINGLE_TASK_ROWS, rank_rows


def subset_parents(
    parents: DataFrame, key: str, size: int, single_task_rows: int = SINGLE_TASK_ROWS
) -> DataFrame:
    """Return the ``size`` rows with the lowest values of a unique key, excluding null keys.

    A limit moves all its rows to one task, so large subsets filter on an upper key bound instead.
    """
    parents = parents.filter(col(key).isNotNull())
    if size <= single_task_rows:
        return parents.orderBy(key).limit(size)
    ranked_keys = rank_rows(parents.select(key), [key], single_task_rows)
    upper_bound = ranked_keys.filter(col("rank") <= size).agg(F.max(key)).first()[0]
    return parents.filter(col(key) <= lit(upper_bound))


def subset_children(
    children: DataFrame, child_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows that reference a row in ``parents``, preserving duplicates."""
    return children.join(
        parents, children[child_key] == parents[parent_key], "left_semi"
    )


def preview(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return up to ``limit`` arbitrary rows. The scan stops once the limit is reached."""
    return df.select(*columns).limit(limit)
