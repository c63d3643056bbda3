"""Data quality reports, each running one type of constraint check across multiple tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lakesteward.operators import constraints
from lakesteward.operators.combine import run_concurrently, union_all
from lakesteward.operators.constraints import ForeignKey, ValueRule
from lakesteward.sources.dataset import TableSource
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

ORPHANS_TABLE = "orphan_keys"

# The primary key report shows an integer ID, plus a line number for two-column composite keys.
KEY_COLUMNS = {"key_id": "bigint", "line_number": "int"}


def build_null_report(
    source: TableSource, required: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the null count for each required column."""
    return union_all(
        constraints.count_nulls(source.table(name), columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in required.items()
    )


def build_value_rule_report(
    source: TableSource, rules: Sequence[ValueRule]
) -> DataFrame:
    """Return the violation count for each rule, scanning each table once."""
    reports = (
        constraints.count_rule_violations(
            source.table(name), [rule for rule in rules if rule.table == name]
        ).withColumn("table_name", lit(name))
        for name in dict.fromkeys(rule.table for rule in rules)
    )
    return union_all(reports).select(
        "rule_name", "table_name", "row_count", "violation_count", "passed"
    )


def build_primary_key_report(
    source: TableSource, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per primary key value that is duplicated or contains a null.

    The first pass shuffles only the key columns. Full rows are then read only from tables with
    violations, and compared only for the violating keys.
    """
    tables = {name: source.table(name) for name in keys}

    def check_table(name: str) -> DataFrame:
        df, primary_key = tables[name], keys[name]
        violations = materialize(constraints.find_key_violations(df, primary_key))
        candidate_rows = df.limit(0) if violations.isEmpty() else df
        key_exprs = [*map(col, primary_key), lit(None)]
        return constraints.with_distinct_row_count(
            violations, candidate_rows, primary_key
        ).select(
            lit(name).alias("table_name"),
            *(
                expr.cast(data_type).alias(column)
                for expr, (column, data_type) in zip(key_exprs, KEY_COLUMNS.items())
            ),
            "row_count",
            "distinct_rows",
            "problem",
        )

    spark = next(iter(tables.values())).sparkSession
    return union_all(run_concurrently(spark, check_table, keys))


def build_foreign_key_report(
    source: TableSource, foreign_keys: Sequence[ForeignKey], workspace: Workspace
) -> DataFrame:
    """Write orphan keys to ``ORPHANS_TABLE`` and return one summary row per foreign key."""
    table_names = {
        name for fk in foreign_keys for name in (fk.child_table, fk.parent_table)
    }
    tables = {name: source.table(name) for name in table_names}
    key_counts = materialize(constraints.count_orphan_keys(tables, foreign_keys))
    is_orphan = col("orphan_key").isNotNull()
    comment = "Foreign key values that their parent table lacks, with their row counts"
    workspace.save(
        ORPHANS_TABLE, key_counts.filter(is_orphan).drop("null_rows"), comment
    )
    return key_counts.groupBy("child_table", "child_column", "parent_table").agg(
        F.sum("row_count").alias("child_rows"),
        F.sum("null_rows").alias("null_rows"),
        F.sum(when(is_orphan, col("row_count")).otherwise(0)).alias("orphan_rows"),
        count("orphan_key").alias("orphan_keys"),
        F.min("orphan_key").alias("min_orphan_key"),
    )
