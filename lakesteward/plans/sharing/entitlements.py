"""Resolve the tables in each share and the recipients entitled to read them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    lit,
)

from lakesteward.operators.skew import join_many_to_many
from lakesteward.plans.access.grants import get_active_grants
from lakesteward.plans.access.policies import POLICY_CONDITION, policy_targets
from lakesteward.plans.catalog import assets
from lakesteward.sources.scratch import materialize


def get_shared_tables(tables: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``share_name`` and ``table_full_name``."""
    shares = explode(array_distinct(array_compact("share_names")))
    return assets.add_table_full_name(tables).select(
        shares.alias("share_name"), "table_full_name"
    )


def get_share_recipients(grant_log: DataFrame) -> DataFrame:
    """Return one row per share and recipient with an active SELECT grant."""
    grants = get_active_grants(
        grant_log.filter(col("securable_type") == "SHARE"), ["SELECT"]
    )
    return grants.select(
        col("securable").alias("share_name"),
        col("principal").alias("recipient"),
        "granted_at",
    )


def build_share_entitlements(tables: DataFrame, grant_log: DataFrame) -> DataFrame:
    """Return one row per share, table and recipient (null if the share has no recipients)."""
    shared_tables = get_shared_tables(tables)
    shares = shared_tables.select("share_name").distinct()
    recipients = materialize(
        shares.join(get_share_recipients(grant_log), "share_name", "left")
    )
    return join_many_to_many(shared_tables, recipients, ["share_name"])


def get_recipient_tables(
    tables: DataFrame,
    grant_log: DataFrame,
    policies: DataFrame,
    tags: DataFrame,
    recipient: str,
) -> DataFrame:
    """Return the tables shared with the recipient, with an ``is_protected`` flag.

    A snapshot can't enforce policies, so any column mask or row filter marks a table as protected,
    regardless of which principals it applies to.
    """
    granted_shares = get_share_recipients(grant_log).filter(
        col("recipient") == recipient
    )
    shared_tables = get_shared_tables(tables).join(
        granted_shares, "share_name", "left_semi"
    )
    return _with_protection_flag(
        shared_tables.select("table_full_name").distinct(), policies, tags
    )


def get_confidential_entitlements(
    tables: DataFrame, grant_log: DataFrame, policies: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the recipients of shared tables that have confidential columns.

    Tables not protected by a policy are exported in full.
    """
    confidential_counts = (
        assets.column_tags(tags)
        .filter(assets.is_confidential())
        .groupBy("table_full_name")
        .agg(count("*").alias("confidential_columns"))
    )
    shared_tables = get_shared_tables(tables).join(
        _with_protection_flag(confidential_counts, policies, tags), "table_full_name"
    )
    return join_many_to_many(
        get_share_recipients(grant_log), materialize(shared_tables), ["share_name"]
    )


def _with_protection_flag(
    df: DataFrame, policies: DataFrame, tags: DataFrame
) -> DataFrame:
    protected_tables = (
        policy_targets(tags)
        .join(
            policies.select(*POLICY_CONDITION).distinct(), POLICY_CONDITION, "left_semi"
        )
        .select("table_full_name", lit(True).alias("is_protected"))
        .distinct()
    )
    return df.join(protected_tables, "table_full_name", "left").fillna(
        False, ["is_protected"]
    )
