"""Read-only reports that identify catalog cleanup candidates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from lakesteward.functions.names import build_full_name, email_to_identifier
from lakesteward.functions.text import has_content
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.combine import union_all
from lakesteward.operators.skew import with_group_totals
from lakesteward.plans.audit.events import OBJECT_PARAM, TABLE_PARAM, is_read, param
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import COLUMN_KEY, OWNER_COLUMNS


def schema_inventory(tables: DataFrame, catalog: str, prefix: str) -> DataFrame:
    """Count objects by type and format in each schema whose name starts with the literal prefix."""
    return (
        tables.filter(
            (col("table_catalog") == catalog) & col("table_schema").startswith(prefix)
        )
        .groupBy("table_schema", "table_type", "data_format")
        .agg(count("*").alias("object_count"))
        .withColumn(
            "schema_total",
            F.sum("object_count").over(Window.partitionBy("table_schema")),
        )
    )


def derive_user_namespaces(members: DataFrame, prefix: str) -> DataFrame:
    """Derive each user's personal schema name and count users per name to detect collisions."""
    schema_name = concat(lit(prefix), email_to_identifier(col("email")))
    users = members.select("email").distinct().withColumn("schema_name", schema_name)
    return with_group_totals(
        users, "schema_name", count("*").alias("user_count")
    ).select(
        "email", "schema_name", "user_count", (col("user_count") > 1).alias("collides")
    )


def compute_documentation_coverage(tables: DataFrame) -> DataFrame:
    """Count the tables and columns with a non-blank description in each schema."""
    has_description = has_content(col("comment"))
    column_comments = col("table_columns.comment")
    column_count = zeroifnull(F.sum(array_size(column_comments)))
    described_count = zeroifnull(
        F.sum(array_size(F.filter(column_comments, has_content)))
    )
    return tables.groupBy("table_catalog", "table_schema").agg(
        count("*").alias("table_count"),
        count_if(has_description).alias("described_tables"),
        column_count.alias("column_count"),
        described_count.alias("described_columns"),
        count_if(col("certified") & ~has_description).alias("certified_undescribed"),
        try_divide(described_count, column_count).alias("column_coverage"),
    )


def find_unused_tables(
    tables: DataFrame, audit: DataFrame, lineage: DataFrame, unused_since: date
) -> DataFrame:
    """Find unshared tables with no reads, queries or downstream lineage since ``unused_since``."""
    requested_tables = array(when(is_read(), param(OBJECT_PARAM)), param(TABLE_PARAM))
    source = col("source_table_full_name")
    downstream_lineage = lineage.filter(
        ~source.eqNullSafe(col("target_table_full_name"))
    )
    usage_dfs = [
        audit.select(explode(requested_tables).alias("table_full_name"), "event_time"),
        downstream_lineage.select(source.alias("table_full_name"), "event_time"),
    ]
    latest_usage = (
        union_all(usage_dfs)
        .filter(col("table_full_name").isNotNull())
        .groupBy("table_full_name")
        .agg(F.max("event_time").alias("last_used"))
    )
    return (
        assets.add_table_full_name(tables)
        .filter(~assets.is_shared())
        .join(latest_usage, "table_full_name", "left")
        .filter(
            col("last_used").isNull()
            | (col("last_used") < timestamp_literal(unused_since))
        )
        .select("table_full_name", "table_owner", "certified", "last_used")
    )


def find_dangling_metadata(
    tables: DataFrame,
    tags: DataFrame,
    policies: DataFrame,
    grants: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Count dangling tag, policy, grant and owner references by problem type and missing name."""
    tables = assets.add_table_full_name(tables)
    tags_on_existing_tables = assets.column_tags(tags).join(
        tables, "table_full_name", "left_semi"
    )
    securable_type = col("securable_type")
    owners = explode(array_distinct(array(*OWNER_COLUMNS.values())))
    references = {
        "tag_table": _select_kind_and_name(
            "object", assets.normalize_tag_columns(tags), "table_full_name"
        ),
        "tag_column": _select_kind_and_name(
            "column", tags_on_existing_tables, build_full_name(*COLUMN_KEY)
        ),
        "policy_scope": _select_kind_and_name("object", policies, "scope_name"),
        "grant_object": _select_kind_and_name(
            "object", grants.filter(securable_type.isin(*OWNER_COLUMNS)), "securable"
        ),
        # Exclude shares: they are granted to external recipients, who are never group members.
        "grant_principal": _select_kind_and_name(
            "principal", grants.filter(securable_type != "SHARE"), "principal"
        ),
        "owner": _select_kind_and_name("principal", tables, owners),
    }
    existing_entities = [
        _select_kind_and_name("object", assets.explode_scopes(tables), "securable"),
        _select_kind_and_name(
            "column", assets.explode_columns(tables), build_full_name(*COLUMN_KEY)
        ),
        _select_kind_and_name(
            "principal", members, explode(array("email", "group_name"))
        ),
    ]
    return (
        union_all(
            df.withColumn("problem", lit(problem)) for problem, df in references.items()
        )
        .groupBy("problem", "kind", "name")
        .agg(count("*").alias("reference_count"))
        .join(
            union_all(existing_entities).distinct().hint("merge"),
            ["kind", "name"],
            "left_anti",
        )
        .select("problem", col("name").alias("missing_name"), "reference_count")
    )


def _select_kind_and_name(
    kind: str, df: DataFrame, name_col: Column | str
) -> DataFrame:
    return df.select(lit(kind), name_col).toDF("kind", "name")
