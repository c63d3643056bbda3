"""Draft missing table and column comments from catalog metadata and lineage.

Each draft includes its ``basis`` and ``evidence`` so that a data steward can judge its reliability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    format_string,
    lit,
    nullif,
    sequence,
    split,
    struct,
    when,
)

from lakesteward.functions.names import build_full_name
from lakesteward.functions.text import has_content, words
from lakesteward.operators.ranking import top_per_group
from lakesteward.operators.traversal import find_nearest_origin
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import COLUMN_KEY
from lakesteward.plans.lineage.flows import (
    get_column_edges,
    build_column_node,
    get_table_edges,
)
from lakesteward.sources.scratch import materialize

MAX_EXAMPLE_COLUMNS = 3


def draft_column_comments(tables: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return one draft comment per undocumented column.

    Prefer the comment of the nearest documented upstream column, if it has the same name
    (``lineage``). Otherwise, use the most common comment among columns matching the name or a
    suffix of it (``namesake``). Failing that, cite the source column (``derivation``), and finally
    fall back to a readable form of the column name (``name``).
    """
    columns = materialize(
        assets.explode_columns(tables).select(
            *COLUMN_KEY,
            "data_type",
            "comment",
            _humanize_name(col("column_name")).alias("phrase")
        )
    )
    documented = columns.filter(has_content(col("comment")))
    undocumented = columns.filter(~has_content(col("comment")))
    type_suffix = concat(lit("("), col("data_type"), lit(")"))
    name_draft = _build_draft_struct(
        concat_ws(" ", "phrase", type_suffix), "name", col("column_name")
    )
    return (
        undocumented.join(_draft_from_lineage(documented, lineage), COLUMN_KEY, "left")
        .join(_draft_from_similar_names(documented, undocumented), "phrase", "left")
        .withColumn(
            "draft", coalesce("inherited", "namesake", "derivation", name_draft)
        )
        .select(*COLUMN_KEY, "draft.*")
    )


def draft_table_comments(tables: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return one draft comment per undocumented table, based on its name, columns and sources."""
    named_tables = assets.add_table_full_name(tables)
    has_comment = has_content(col("comment"))
    source_comments = named_tables.filter(has_comment).select(
        col("table_full_name").alias("source"), "comment"
    )
    documented_first = struct(
        col("comment").isNull().alias("blank"), "source", "comment"
    )
    sources = (
        get_table_edges(lineage)
        .join(source_comments, "source", "left")
        .groupBy(col("target").alias("table_full_name"))
        .agg(F.count("*").alias("source_count"), F.min(documented_first).alias("main"))
    )
    column_names = col("table_columns.column_name")
    sentences = (
        format_string(
            "%s of %s in %s.",
            when(col("table_type") == "VIEW", "View").otherwise("Table"),
            _humanize_name(col("table_name")),
            build_full_name("table_catalog", "table_schema"),
        ),
        when(
            array_size(column_names) > 0,
            format_string(
                "Holds %s%s.",
                array_join(F.slice(column_names, 1, MAX_EXAMPLE_COLUMNS), ", "),
                _format_more_suffix(array_size(column_names) - MAX_EXAMPLE_COLUMNS),
            ),
        ),
        concat(
            lit("Built from "),
            col("main.source"),
            coalesce(concat(lit(" ("), col("main.comment"), lit(")")), lit("")),
            _format_more_suffix(col("source_count") - 1),
            lit("."),
        ),
    )
    text = concat_ws(" ", *sentences)
    draft = when(
        col("main").isNotNull(),
        _build_draft_struct(text, "lineage", col("main.source")),
    ).otherwise(_build_draft_struct(text, "name", col("table_name")))
    return (
        named_tables.filter(~has_comment)
        .join(sources, "table_full_name", "left")
        .select("table_full_name", draft.alias("draft"))
        .select("table_full_name", "draft.*")
    )


def _draft_from_lineage(documented: DataFrame, lineage: DataFrame) -> DataFrame:
    """Build ``derivation`` and nullable ``inherited`` drafts for columns with a documented source."""
    origins = documented.select(build_column_node().alias("origin"), "comment")
    source = build_full_name("origin.table_full_name", "origin.column_name")
    comment = col("comment")
    has_same_name = col("node.column_name") == col("origin.column_name")
    derivation_text = format_string(
        "Derived from %s (%s)", "origin.column_name", comment
    )
    return (
        find_nearest_origin(get_column_edges(lineage), origins.select("origin"))
        .join(origins, "origin")
        .select(
            "node.*",
            when(has_same_name, _build_draft_struct(comment, "lineage", source)).alias(
                "inherited"
            ),
            _build_draft_struct(derivation_text, "derivation", source).alias(
                "derivation"
            ),
        )
    )


def _draft_from_similar_names(
    documented: DataFrame, undocumented: DataFrame
) -> DataFrame:
    """Give each undocumented ``phrase`` the most common comment of its longest documented suffix."""
    comment_counts = documented.groupBy(
        col("phrase").alias("ending"), "comment"
    ).count()
    top_comments = top_per_group(
        comment_counts, ["ending"], [desc("count"), "comment"], 1
    ).drop("rank")
    tokens = split("phrase", " ")
    offset = col("skipped")
    suffixes = (
        undocumented.select("phrase")
        .distinct()
        .withColumn("skipped", explode(sequence(lit(0), array_size(tokens) - 1)))
        .withColumn(
            "ending", array_join(F.slice(tokens, offset + 1, array_size(tokens)), " ")
        )
    )
    qualifier = format_string("(%s)", array_join(F.slice(tokens, 1, offset), " "))
    draft = _build_draft_struct(
        concat_ws(" ", "comment", when(offset > 0, qualifier)),
        "namesake",
        format_string("%d × %s", "count", "ending"),
    )
    longest_matches = top_per_group(
        suffixes.join(top_comments, "ending"), ["phrase"], ["skipped"], 1
    )
    # Materialize so that Spark can broadcast the result or split a join skewed by a common name.
    return materialize(longest_matches.select("phrase", draft.alias("namesake")))


def _humanize_name(name: Column) -> Column:
    """Join a name's non-numeric tokens with spaces, or return the name if it has none."""
    non_numeric_tokens = F.filter(words(name), lambda token: ~token.rlike("^[0-9]+$"))
    return coalesce(nullif(array_join(non_numeric_tokens, " "), lit("")), name)


def _format_more_suffix(count: Column) -> Column:
    return when(count > 0, format_string(" and %d more", count)).otherwise("")


def _build_draft_struct(text: Column, basis: str, evidence: Column) -> Column:
    return struct(
        text.alias("draft_comment"),
        lit(basis).alias("basis"),
        evidence.alias("evidence"),
    )
