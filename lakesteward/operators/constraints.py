"""Checks for constraints that are declared but not enforced by the storage layer."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from lakesteward.operators.combine import union_all
from lakesteward.sources.dataset import create_literal_df


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of the child column to exist in the parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class ValueRule:
    """A SQL predicate on a table's rows. As in a CHECK constraint, only false is a violation."""

    name: str
    table: str
    condition: str


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single scan."""
    conditions = {name: col(name).isNull() for name in columns}
    return _count_violations(df, conditions, "column_name", "null_count")


def count_rule_violations(df: DataFrame, rules: Sequence[ValueRule]) -> DataFrame:
    """Count the rows that violate each rule in a single scan."""
    conditions = {rule.name: ~expr(rule.condition) for rule in rules}
    return _count_violations(df, conditions, "rule_name", "violation_count")


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``problem``."""
    has_null = reduce(or_, (col(name).isNull() for name in keys))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .withColumn("problem", when(has_null, "null_key").otherwise("repeated"))
    )


def with_distinct_row_count(
    violations: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the distinct row count for each violating key; 1 means its rows are exact duplicates."""
    nested_violations = violations.select(struct(*violations.columns).alias("_found"))
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col("_found")[name]) for name in keys)
    )
    return (
        df.join(nested_violations, join_condition)
        .select(
            *df.columns,
            *(f"_found.{name}" for name in violations.columns if name not in keys),
        )
        .distinct()
        .groupBy(*violations.columns)
        .agg(count("*").alias("distinct_rows"))
    )


def count_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the ``row_count`` of each ``orphan_key`` for each foreign key.

    An orphan key is a non-null child key missing from the parent. Output rows with a null
    ``orphan_key`` count all other child rows, including the ``null_rows`` among them.

    Child and parent keys for all foreign keys are matched in one aggregation instead of joins, so
    heavily skewed keys are partially aggregated before the shuffle. Each table is read once, and
    all key columns must have a common type.
    """
    keys_by_table = defaultdict(list)
    for fk_id, fk in enumerate(foreign_keys):
        for table, column, is_parent in (
            (fk.child_table, fk.child_column, False),
            (fk.parent_table, fk.parent_column, True),
        ):
            fields = {
                "link": lit(fk_id),
                "key": col(column),
                "is_parent": lit(is_parent),
            }
            keys_by_table[table].append(
                struct(*(value.alias(name) for name, value in fields.items()))
            )
    key_dfs = (
        tables[table].select(inline(array(*keys)))
        for table, keys in keys_by_table.items()
    )
    key, is_parent = col("key"), col("is_parent")
    counts = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(count_if(~is_parent).alias("rows"), bool_or(is_parent).alias("is_known"))
        .groupBy("link", when(~col("is_known"), key).alias("orphan_key"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(key.isNull(), col("rows"))).alias("null_rows"),
        )
    )
    fk_lookup = create_literal_df(
        counts.sparkSession,
        [(fk_id, *astuple(fk)[:3]) for fk_id, fk in enumerate(foreign_keys)],
        "link int, child_table string, child_column string, parent_table string",
    )
    # Add zero counts so that a foreign key between empty tables still appears in the result.
    zero_counts = fk_lookup.select(
        "link", lit(0).alias("row_count"), lit(0).alias("null_rows")
    )
    return (
        broadcast(fk_lookup).join(union_all([counts, zero_counts]), "link").drop("link")
    )


def _count_violations(
    df: DataFrame, conditions: dict[str, Column], label_col: str, count_col: str
) -> DataFrame:
    counts = (
        struct(lit(name).alias(label_col), count_if(is_violation).alias(count_col))
        for name, is_violation in conditions.items()
    )
    return (
        df.agg(count("*").alias("row_count"), array(*counts).alias("counts"))
        .select("row_count", inline("counts"))
        .select(
            label_col, "row_count", count_col, (col(count_col) == 0).alias("passed")
        )
    )
