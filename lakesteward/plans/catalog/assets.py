"""Tables, columns and tags keyed by fully qualified name, for use in joins by other packages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    inline,
    lit,
    struct,
    when,
)

from lakesteward.functions.names import build_full_name

TABLE_NAME_PARTS = ("table_catalog", "table_schema", "table_name")
COLUMN_KEY = ["table_full_name", "column_name"]

SENSITIVITY = "sensitivity"
CONFIDENTIAL = "confidential"

# Maps each namespace level to its owner column, ordered from outermost to innermost.
OWNER_COLUMNS = {
    "CATALOG": "catalog_owner",
    "SCHEMA": "schema_owner",
    "TABLE": "table_owner",
}


def add_table_full_name(tables: DataFrame) -> DataFrame:
    """Add the fully qualified ``table_full_name`` column to catalog rows."""
    return tables.withColumn("table_full_name", build_full_name(*TABLE_NAME_PARTS))


def normalize_tag_columns(tags: DataFrame) -> DataFrame:
    """Align the table identifier columns of tag rows with the output of ``add_table_full_name``."""
    column_mapping = {"catalog_name": "table_catalog", "schema_name": "table_schema"}
    return add_table_full_name(tags.withColumnsRenamed(column_mapping))


def table_tags(tags: DataFrame) -> DataFrame:
    """Return table-level tags. These are for classification only and never trigger a policy."""
    return normalize_tag_columns(tags).filter(col("column_name").isNull())


def column_tags(tags: DataFrame) -> DataFrame:
    """Return column-level tags."""
    return normalize_tag_columns(tags).filter(col("column_name").isNotNull())


def explode_columns(tables: DataFrame) -> DataFrame:
    """Return one row per catalog column, with its data type and comment.

    The sort-merge join hint prevents broadcast joins. Spark estimates the result's size from the
    compressed table list, but it is about 50 times larger in memory.
    """
    columns = add_table_full_name(tables).select(
        *TABLE_NAME_PARTS, "table_full_name", inline("table_columns")
    )
    return columns.hint("merge")


def scope(level: str, name: Column) -> Column:
    """Build the (``securable_type``, ``securable``) struct that identifies an object in grants."""
    return struct(lit(level).alias("securable_type"), name.alias("securable"))


def explode_scopes(rows: DataFrame) -> DataFrame:
    """Explode each row into its catalog, schema and table scopes.

    Adds ``securable_type`` and ``securable``, so inheritance can be resolved with an equi-join.
    Schema-level input produces only the catalog and schema scopes.
    """
    scopes = (
        scope(level, build_full_name(*TABLE_NAME_PARTS[:depth]))
        for depth, level in enumerate(OWNER_COLUMNS, start=1)
        if TABLE_NAME_PARTS[depth - 1] in rows.columns
    )
    return rows.select("*", inline(array(*scopes)))


def parse_scopes(full_name: str) -> list[tuple[str, str]]:
    """Parse a fully qualified name into one (type, name) pair per level, outermost first."""
    parts = full_name.split(".")
    names = (".".join(parts[:depth]) for depth in range(1, len(parts) + 1))
    return list(zip(OWNER_COLUMNS, names))


def get_scope_owner() -> Column:
    """Return the scope's owner for a catalog row produced by ``explode_scopes``."""
    level = col("securable_type")
    return coalesce(
        *(when(level == key, col(name)) for key, name in OWNER_COLUMNS.items())
    )


def is_confidential() -> Column:
    """Check whether a tag marks its object as confidential. Never null."""
    return (col("tag_name") == SENSITIVITY) & col("tag_value").eqNullSafe(CONFIDENTIAL)


def is_shared() -> Column:
    """Check whether a catalog table belongs to any share. Never null."""
    return coalesce(exists("share_names", lambda name: name.isNotNull()), lit(False))


def filter_by_values(rows: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each ``column=value`` pair, skipping None values."""
    for column, value in filters.items():
        if value is not None:
            rows = rows.filter(col(column) == value)
    return rows
