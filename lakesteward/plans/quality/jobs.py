"""Data quality jobs over a directory of tables. Source data is never modified."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesteward.plans.quality import checks, rules
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.workspace import Workspace


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    required: Mapping[str, Sequence[str]] = rules.REQUIRED_COLUMNS,
) -> DataFrame:
    """Count the nulls in each required column.

    Returns one row per column, whether it passes or fails. Empty strings don't count as null.
    """
    return checks.build_null_report(Dataset(spark, data_dir), required)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key values that are duplicated or contain a null.

    Returns one row per violating key value. ``distinct_rows`` distinguishes exact duplicates, which
    are safe to drop, from conflicting rows.
    """
    return checks.build_primary_key_report(Dataset(spark, data_dir), rules.PRIMARY_KEYS)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Check referential integrity, saving orphan keys and counting them per foreign key.

    Returns one row per foreign key, with or without orphans. Null keys are counted separately and
    aren't treated as orphans.
    """
    workspace = workspace or Workspace.scratch(spark)
    return checks.build_foreign_key_report(
        Dataset(spark, data_dir), rules.FOREIGN_KEYS, workspace
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate the value rules documented in the column descriptions.

    Returns one row per rule, whether it passes or fails. Nulls don't count as violations.
    """
    return checks.build_value_rule_report(Dataset(spark, data_dir), rules.VALUE_RULES)
