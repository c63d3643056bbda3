"""Propose access groups based on the tables that users read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    log1p,
    when,
)

from lakesteward.functions.names import extract_catalog, extract_schema
from lakesteward.operators.combine import union_all
from lakesteward.operators.ranking import top_per_group
from lakesteward.operators.skew import join_many_to_many, with_group_totals
from lakesteward.plans.access.grants import OBJECT_KEY, get_active_grants
from lakesteward.plans.access.principals import join_held
from lakesteward.plans.audit.events import get_user_reads
from lakesteward.plans.catalog.assets import scope
from lakesteward.sources.scratch import materialize

LABEL_PROPAGATION_ITERATIONS = 3
GROUP = "suggested_group"
GROUP_TABLE_KEY = [GROUP, "table_full_name"]


def build_user_table_edges(audit_log: DataFrame) -> DataFrame:
    """Return one edge per user and table read, with a ``weight`` indicating team affinity.

    Frequent reads increase the weight. Widely read and single-reader tables are down-weighted.
    """
    grouped_reads = get_user_reads(audit_log).groupBy("email", "table_full_name")
    edges = materialize(grouped_reads.agg(count_distinct("event_id").alias("reads")))
    reader_count = col("readers")
    inverse_frequency = when(reader_count > 1, 1 / reader_count).otherwise(1e-9)
    # Decimal sums are exact, so vote totals are deterministic regardless of partitioning.
    weight = (log1p("reads") * inverse_frequency).cast("decimal(18,12)").alias("weight")
    edges_with_counts = with_group_totals(
        edges, "table_full_name", count("*").alias("readers")
    )
    return materialize(edges_with_counts.select("email", "table_full_name", weight))


def detect_reader_communities(
    edges: DataFrame, iterations: int = LABEL_PROPAGATION_ITERATIONS
) -> DataFrame:
    """Assign each user a ``suggested_group`` by label propagation on the user-table graph.

    Each table takes the label with the highest total weight among its readers, and each user does
    the same among their tables. Users are never compared pairwise, so cost is linear in edge count.
    """

    def assign_labels(labeled_edges: DataFrame, node_col: str) -> DataFrame:
        label_weights = labeled_edges.groupBy(node_col, "label").agg(
            F.sum("weight").alias("votes")
        )
        top_labels = top_per_group(
            label_weights, [node_col], [desc("votes"), "label"], 1
        )
        return materialize(top_labels.select(node_col, "label"))

    user_labels = assign_labels(
        edges.withColumn("label", col("table_full_name")), "email"
    )
    for _ in range(iterations):
        table_labels = assign_labels(
            edges.join(user_labels, "email"), "table_full_name"
        )
        user_labels = assign_labels(
            edges.join(table_labels, "table_full_name"), "email"
        )
    return user_labels.select(
        "email", concat(lit("readers of "), col("label")).alias(GROUP)
    )


def build_group_proposals(
    audit_log: DataFrame, members: DataFrame, grant_log: DataFrame, min_share: float
) -> DataFrame:
    """Return the actions that would migrate users from direct grants to group grants.

    ``ADD MEMBER`` adds a user to a group of two or more. ``GRANT SELECT`` grants the group access to
    a table read by at least two members and ``min_share`` of the group, provided it replaces direct
    grants, which ``REVOKE SELECT`` then removes. ``gaining_members`` counts the members who currently
    lack SELECT on that table. ``closest_group`` is the existing group with the highest overlap,
    which may be reusable instead.
    """
    edges = build_user_table_edges(audit_log)
    communities = with_group_totals(
        detect_reader_communities(edges), GROUP, count("*").alias("group_size")
    )
    proposed_members = materialize(communities.filter(col("group_size") > 1))

    reader_share = col("reading_members") / col("group_size")
    candidate_tables = materialize(
        edges.join(proposed_members, "email")
        .groupBy(GROUP, "group_size", "table_full_name")
        .agg(count("*").alias("reading_members"))
        .filter((col("reading_members") > 1) & (reader_share >= min_share))
    )
    select_grants = materialize(get_active_grants(grant_log, ["SELECT"]))
    direct_grants = select_grants.filter(col("securable_type") == "TABLE").select(
        col("principal").alias("email"), col("securable").alias("table_full_name")
    )
    redundant_grants = materialize(
        direct_grants.join(proposed_members.drop("group_size"), "email").join(
            candidate_tables, GROUP_TABLE_KEY
        )
    )
    proposed_grants = redundant_grants.groupBy(candidate_tables.columns).agg(
        count("*").alias("replaced_grants")
    )
    gaining_members = col("group_size") - col("holding_members")
    group_grants = proposed_grants.join(
        _find_members_with_select(
            proposed_grants, proposed_members, members, select_grants
        ),
        GROUP_TABLE_KEY,
    ).withColumn("gaining_members", gaining_members)
    actions = {
        "ADD MEMBER": proposed_members,
        "GRANT SELECT": group_grants,
        "REVOKE SELECT": redundant_grants,
    }
    return (
        union_all(
            df.withColumn("action", lit(action)) for action, df in actions.items()
        )
        .join(
            materialize(_find_most_similar_groups(proposed_members, members)),
            GROUP,
            "left",
        )
        .select(
            GROUP,
            "action",
            "email",
            "table_full_name",
            "group_size",
            "reading_members",
            "replaced_grants",
            "gaining_members",
            "closest_group",
            "overlap",
        )
    )


def _find_members_with_select(
    proposed_grants: DataFrame,
    proposed_members: DataFrame,
    members: DataFrame,
    select_grants: DataFrame,
) -> DataFrame:
    """Count the members who already have direct or inherited SELECT, for each proposed grant."""
    table = col("table_full_name")
    securables = {
        "TABLE": table,
        "SCHEMA": extract_schema(table),
        "CATALOG": extract_catalog(table),
    }
    scopes = array(*(scope(level, name) for level, name in securables.items()))
    member_tables = join_many_to_many(
        proposed_grants.select(GROUP_TABLE_KEY),
        proposed_members.select(GROUP, "email"),
        [GROUP],
    )
    existing_grants = join_held(
        member_tables.select("*", inline(scopes)), members, select_grants, OBJECT_KEY
    )
    return existing_grants.groupBy(GROUP_TABLE_KEY).agg(
        count_distinct("email").alias("holding_members")
    )


def _find_most_similar_groups(
    proposed_members: DataFrame, members: DataFrame
) -> DataFrame:
    """Match each suggested group to the closest existing group by Jaccard similarity of members."""
    members = members.distinct()
    existing_sizes = members.groupBy("group_name").agg(
        count("*").alias("existing_size")
    )
    shared_count = col("common")
    overlaps = (
        proposed_members.join(members, "email")
        .groupBy(GROUP, "group_size", "group_name")
        .agg(count("*").alias("common"))
        .join(existing_sizes, "group_name")
        .select(
            GROUP,
            col("group_name").alias("closest_group"),
            (
                shared_count / (col("group_size") + col("existing_size") - shared_count)
            ).alias("overlap"),
        )
    )
    return top_per_group(overlaps, [GROUP], [desc("overlap"), "closest_group"], 1).drop(
        "rank"
    )
