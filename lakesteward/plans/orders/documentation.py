"""Publish tables with comments and key constraints, and build a data dictionary from them."""

import json
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lakesteward.operators.combine import run_concurrently
from lakesteward.operators.constraints import ForeignKey, count_nulls
from lakesteward.plans.orders.loading import read_order_tables
from lakesteward.plans.orders.model import (
    COLUMN_COMMENTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    TABLE_COMMENTS,
)
from lakesteward.sources.dataset import TableSource, create_literal_df
from lakesteward.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Parquet tables don't support constraints, so they are stored as JSON in a table property.
CONSTRAINTS_PROPERTY = "lakesteward.constraints"

DICTIONARY_SCHEMA = """
    table_name string, column_name string, table_comment string, column_comment string,
    documented boolean, in_primary_key boolean, parent_table string, not_null boolean"""


def publish_order_tables(source: TableSource, workspace: Workspace) -> None:
    """Write full copies of the seven order tables with comments, then declare their keys."""
    tables = read_order_tables(source)

    def write_table(table_name: str) -> None:
        workspace.save(
            table_name, tables[table_name], TABLE_COMMENTS[table_name], COLUMN_COMMENTS
        )

    def declare_table_keys(table_name: str) -> None:
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child_table == table_name]
        declare_keys(workspace, table_name, PRIMARY_KEYS[table_name], foreign_keys)

    run_concurrently(workspace.spark, write_table, tables)
    run_concurrently(workspace.spark, declare_table_keys, tables)


def declare_keys(
    workspace: Workspace,
    table_name: str,
    primary_key: Sequence[str],
    foreign_keys: Iterable[ForeignKey],
) -> None:
    """Record a table's primary and foreign keys as informational (unenforced) constraints.

    A primary key column is declared NOT NULL only if it contains no nulls. Invalid constraints
    are logged and skipped without affecting the others.
    """
    df = workspace.table(table_name)
    constraints = {"primary_key": [], "not_null": [], "parents": {}}

    if set(primary_key) <= set(df.columns):
        constraints["primary_key"] = list(primary_key)
        for check in count_nulls(df, primary_key).collect():
            if check.passed:
                constraints["not_null"].append(check.column_name)
            else:
                logger.warning(
                    "%s.%s holds nulls and stays nullable",
                    table_name,
                    check.column_name,
                )
    else:
        logger.warning(
            "Skipped the primary key of %s: it lacks one of %s", table_name, primary_key
        )

    for fk in foreign_keys:
        if fk.child_column in df.columns and workspace.has(fk.parent_table):
            constraints["parents"][fk.child_column] = fk.parent_table
        else:
            logger.warning("Skipped %s: its column or its parent table is missing", fk)

    workspace.set_property(table_name, CONSTRAINTS_PROPERTY, json.dumps(constraints))


def build_data_dictionary(
    workspace: Workspace, table_names: Iterable[str]
) -> DataFrame:
    """Return one row per column of the given tables, using only their stored metadata."""
    entries = []
    for table_name in table_names:
        table_comment = workspace.comment(table_name)
        constraints = json.loads(
            workspace.properties(table_name).get(CONSTRAINTS_PROPERTY, "{}")
        )
        entries.extend(
            (
                table_name,
                column.name,
                table_comment,
                column.metadata.get("comment"),
                "comment" in column.metadata,
                column.name in constraints.get("primary_key", ()),
                constraints.get("parents", {}).get(column.name),
                column.name in constraints.get("not_null", ()),
            )
            for column in workspace.table(table_name).schema
        )
    return create_literal_df(workspace.spark, entries, DICTIONARY_SCHEMA)
