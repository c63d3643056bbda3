"""Reports on the order tables with each reader's access policies applied."""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lakesteward.functions.names import quote_identifier
from lakesteward.functions.numbers import as_money
from lakesteward.operators.combine import run_concurrently, union_all
from lakesteward.operators.skew import SaltedTable
from lakesteward.operators.subset import subset_children
from lakesteward.plans.access.clearances import AccessDenied, Clearance
from lakesteward.plans.access.protections import (
    ADMIN_GROUPS,
    POLICY_GROUPS,
    build_groups_literal,
)
from lakesteward.plans.orders.model import Sales
from lakesteward.plans.orders.reports import compute_table_totals
from lakesteward.plans.orders.summary import (
    compute_customer_metrics,
    build_customer_profiles,
)
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def union_reader_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-reader views, adding the reader's ``email`` as the first column."""
    return union_all(
        df.select(lit(email).alias("email"), "*") for email, df in views.items()
    )


def build_governed_views(
    df: DataFrame, clearances: Sequence[Clearance]
) -> dict[str, DataFrame]:
    """Build each reader's view of a table. Denied readers are logged and get an empty view."""
    views = {}
    for clearance in clearances:
        try:
            views[clearance.email] = clearance.read(df)
        except AccessDenied as exc:
            logger.warning("Denied: %s", exc)
            views[clearance.email] = df.limit(0)
    return views


def build_access_report(
    df: DataFrame, column: str, clearances: Sequence[Clearance]
) -> DataFrame:
    """Report each reader's access outcome, active policies and totals over their visible rows."""

    def build_reader_report(clearance: Clearance) -> DataFrame:
        visible_df = clearance.protect(df) if clearance.allowed else df.limit(0)
        return compute_table_totals(visible_df, column).select(
            lit("allowed" if clearance.allowed else "denied").alias("outcome"),
            lit(",".join(clearance.filtered_columns)).alias("filtered_columns"),
            lit(",".join(clearance.masked_columns)).alias("masked_columns"),
            when(lit(clearance.allowed), col("row_count")).alias("row_count"),
            "max_value",
        )

    return union_reader_views(
        {clearance.email: build_reader_report(clearance) for clearance in clearances}
    )


def compute_column_visibility(
    df: DataFrame, clearances: Sequence[Clearance]
) -> DataFrame:
    """Compute access and mask flags, visible row count and non-null count per reader and column.

    Readers with the same view share a single table scan.
    """

    def get_effective_bindings(clearance: Clearance) -> Sequence[tuple]:
        return () if set(clearance.groups) & set(ADMIN_GROUPS) else clearance.bindings

    def compute_view_stats(readers: list[Clearance]) -> DataFrame:
        clearance = readers[0]

        def build_column_stats(column: str) -> Column:
            stats = {
                "masked": lit(
                    bool(get_effective_bindings(clearance))
                    and column in clearance.masked_columns
                ),
                "visible_rows": count("*"),
                "filled_rows": count(quote_identifier(column)),
            }
            allowed = lit(clearance.allowed)
            fields = (when(allowed, stat).alias(name) for name, stat in stats.items())
            return struct(
                lit(column).alias("column_name"), allowed.alias("allowed"), *fields
            )

        visible_df = clearance.read(df) if clearance.allowed else df.limit(0)
        return (
            visible_df.agg(array(*map(build_column_stats, df.columns)).alias("facts"))
            .withColumn("email", explode(lit([reader.email for reader in readers])))
            .select("email", inline("facts"))
        )

    readers_by_view = defaultdict(list)
    for reader in clearances:
        view_key = (
            (*reader.groups, *reader.bindings)
            if reader.allowed and get_effective_bindings(reader)
            else ()
        )
        readers_by_view[reader.allowed, view_key].append(reader)
    return union_all(map(compute_view_stats, readers_by_view.values()))


def apply_balance_mask(
    customer: DataFrame, groups: Sequence[str], mask_function: str
) -> DataFrame:
    """Return customers with the named SQL mask applied to their account balance."""
    balance = call_function(
        mask_function, as_money("c_acctbal"), build_groups_literal(groups)
    )
    return customer.select(
        "c_custkey", "c_name", "c_mktsegment", balance.alias("c_acctbal")
    )


def get_visible_segments(
    customer: DataFrame, members: DataFrame, filter_function: str
) -> DataFrame:
    """Return the segments visible to each user under the named SQL filter, with customer counts.

    Segment access is additive across groups, so the filter is evaluated once per segment and group
    instead of once per customer and user.
    """
    group_segments = (
        customer.groupBy("c_mktsegment")
        .agg(count("*").alias("customers"))
        .withColumn("group_name", explode(build_groups_literal(POLICY_GROUPS)))
        .filter(
            call_function(filter_function, col("c_mktsegment"), array("group_name"))
        )
    )
    memberships = members.filter(col("group_name").isin(*POLICY_GROUPS)).distinct()
    return (
        SaltedTable(memberships, ["group_name"])
        .join(group_segments)
        .select("email", "c_mktsegment", "customers")
        .distinct()
    )


def get_summary_table_name(email: str) -> str:
    """Return a reader's summary table name, with a hash suffix so similar emails don't collide."""
    slug = re.sub("[^a-z0-9]+", "_", email.partition("@")[0].lower())[:40]
    return f"order_summary_{slug}_{sha256(email.encode()).hexdigest()[:12]}"


def store_governed_summaries(
    sales: Sales, clearances: Sequence[Clearance], workspace: Workspace
) -> dict[str, DataFrame]:
    """Save a summary table of the customers visible to each reader, even if it is empty.

    Customer metrics don't depend on the reader, so line items are processed only once, for the
    customers visible to at least one reader.
    """
    profiles = {
        email: build_customer_profiles(visible_df, sales.nation)
        for email, visible_df in build_governed_views(
            sales.customer, clearances
        ).items()
    }
    orders = subset_children(
        sales.orders, "o_custkey", union_all(profiles.values()), "c_custkey"
    )
    metrics = materialize(compute_customer_metrics(orders, sales.lineitem))

    def save_summary(email: str) -> DataFrame:
        summary = profiles[email].join(metrics, "c_custkey")
        return workspace.save(
            get_summary_table_name(email), summary, f"Order summary for {email}"
        )

    return dict(
        zip(profiles, run_concurrently(workspace.spark, save_summary, profiles))
    )
