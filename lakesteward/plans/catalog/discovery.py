"""List and search catalog assets. Optional filters are ignored when set to None."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lakesteward.functions.names import build_full_name
from lakesteward.functions.text import ascii_lower, format_key_value
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import (
    COLUMN_KEY,
    TABLE_NAME_PARTS,
    filter_by_values,
)

SEARCH_COLUMNS = ("table_full_name", "table_type", "table_owner", "certified")

# Built-in schemas that a relational database creates automatically.
SYSTEM_SCHEMAS = ("information_schema", "public", "catalog_history")
SYSTEM_SCHEMA_PREFIX = "pg_"
DEFAULT_DATABASE_SCHEMA = "public"


def select_tables(
    tables: DataFrame,
    catalog: str | None = None,
    schema: str | None = None,
    table_names: Sequence[str] | None = None,
) -> DataFrame:
    """Filter catalog rows by catalog, schema and table names, each of which is optional."""
    filtered = filter_by_values(tables, table_catalog=catalog, table_schema=schema)
    return (
        filtered
        if table_names is None
        else filtered.filter(col("table_name").isin(*table_names))
    )


def list_tables(tables: DataFrame) -> DataFrame:
    """List table names and comments, sorted by name."""
    return tables.select(*TABLE_NAME_PARTS, "comment").orderBy(*TABLE_NAME_PARTS)


def list_table_tags(tags: DataFrame) -> DataFrame:
    """List table-level tags, sorted by table and tag key."""
    table_tags = assets.table_tags(tags).select(
        "table_full_name", "tag_name", "tag_value"
    )
    return table_tags.orderBy("table_full_name", "tag_name")


def build_table_directory(tables: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per table, with its comment, owner and semicolon-delimited tags."""
    is_column_tag = col("column_name").isNotNull()
    tag_text = format_key_value(
        build_full_name("column_name", "tag_name"), col("tag_value")
    )
    tag_struct = struct("column_name", "tag_name", tag_text.alias("text"))

    def concat_tags(condition: Column) -> Column:
        return array_join(
            sort_array(collect_list(when(condition, tag_struct))).text, ";"
        )

    tag_lists = (
        assets.normalize_tag_columns(tags)
        .groupBy(*TABLE_NAME_PARTS)
        .agg(
            concat_tags(~is_column_tag).alias("table_tags"),
            concat_tags(is_column_tag).alias("column_tags"),
        )
    )
    column_count = zeroifnull(array_size("table_columns")).cast("bigint")
    return (
        tables.withColumn("column_count", column_count)
        .join(tag_lists, list(TABLE_NAME_PARTS), "left")
        .fillna("", ["table_tags", "column_tags"])
        .select(
            *TABLE_NAME_PARTS,
            "comment",
            "table_owner",
            "certified",
            "table_tags",
            "column_tags",
            "column_count",
        )
    )


def find_columns(tables: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return catalog columns whose name exactly matches one of ``column_names``."""
    columns = assets.explode_columns(tables).drop("table_full_name")
    return columns.filter(col("column_name").isin(*column_names))


def column_tag_inventory(tags: DataFrame, tables: DataFrame) -> DataFrame:
    """List column tags with table owner and data type, null if the table or column is missing."""
    owners = assets.add_table_full_name(tables).select("table_full_name", "table_owner")
    column_types = assets.explode_columns(tables).select(*COLUMN_KEY, "data_type")
    return (
        assets.column_tags(tags)
        .join(owners.hint("merge"), "table_full_name", "left")
        .join(column_types, COLUMN_KEY, "left")
        .withColumn("confidential", assets.is_confidential())
        .select(
            *COLUMN_KEY,
            "tag_name",
            "tag_value",
            "confidential",
            "table_owner",
            "data_type",
        )
    )


def search_by_tag(
    tables: DataFrame, tags: DataFrame, key: str, value: str | None = None
) -> DataFrame:
    """Return catalog tables with a table-level tag that exactly matches the key and value."""
    matching_tags = filter_by_values(
        assets.table_tags(tags), tag_name=key, tag_value=value
    )
    matching_tables = assets.add_table_full_name(tables).join(
        matching_tags, "table_full_name"
    )
    return matching_tables.select(*SEARCH_COLUMNS, "tag_value")


def search_assets(
    tables: DataFrame,
    text: str,
    table_type: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Return tables whose unqualified name contains the literal text, ignoring ASCII case."""
    return (
        filter_by_values(
            assets.add_table_full_name(tables),
            table_type=table_type,
            table_catalog=catalog,
        )
        .filter(ascii_lower(col("table_name")).contains(ascii_lower(lit(text))))
        .select(*SEARCH_COLUMNS, "comment")
    )


def locate_source_schemas(
    tables: DataFrame, lake_suffix: str, warehouse_table: str
) -> DataFrame:
    """Resolve the candidate lake schema and warehouse schema for each foreign catalog.

    Schemas are considered in name order. The lake schema is the first ending in ``lake_suffix``,
    falling back to the first overall. The warehouse schema is the first non-system schema with
    ``warehouse_table``, falling back to the first non-system schema and then the database default.
    """
    schema = col("table_schema")
    is_user_schema = ~(
        schema.isin(*SYSTEM_SCHEMAS) | schema.startswith(SYSTEM_SCHEMA_PREFIX)
    )
    is_warehouse_table = col("table_name") == warehouse_table

    def get_first_schema(condition: Column) -> Column:
        return F.min(when(condition, schema))

    lake_schema = coalesce(
        get_first_schema(schema.endswith(lake_suffix)), F.min(schema)
    )
    warehouse_schema = coalesce(
        get_first_schema(is_user_schema & is_warehouse_table),
        get_first_schema(is_user_schema),
        lit(DEFAULT_DATABASE_SCHEMA),
    )
    return (
        tables.groupBy("table_catalog")
        .agg(
            bool_or(col("table_type") == "FOREIGN").alias("is_foreign"),
            lake_schema.alias("lake_schema"),
            warehouse_schema.alias("warehouse_schema"),
        )
        .filter("is_foreign")
        .drop("is_foreign")
    )
