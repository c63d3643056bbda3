"""Check physical plans for predicate pushdown, column pruning and top-N without a full sort."""

import pytest

from lakesteward import defaults
from lakesteward.plans.access.clearances import Clearance
from lakesteward.registry import JOBS
from lakesteward.sources.dataset import Dataset
from tests.support import (
    make_catalog_entry,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    tag,
)


def filter_plan_lines(plan: str, prefix: str) -> str:
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("critical_readings", "EqualTo(status,critical)"),
        ("recent_user_actions", "GreaterThanOrEqual(event_date,2025-03-29)"),
        (
            "recent_user_actions",
            f"EqualTo(user_identity.email,{defaults.SERVICE_USER})",
        ),
        ("frequent_table_users", "EqualTo(action_name,getTable)"),
        ("segment_order_count", "EqualTo(c_mktsegment,AUTOMOBILE)"),
        ("schema_inventory", "StringStartsWith(table_schema,ws_)"),
        (
            "direct_upstreams",
            f"EqualTo(target_table_full_name,{defaults.ORDER_SUMMARY_TABLE})",
        ),
    ],
)
def test_filter_is_pushed_down_to_scan(spark, name, pushed):
    assert pushed in filter_plan_lines(
        get_physical_plan(JOBS[name](spark, sample_dir())), "PushedFilters"
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("top_customer_names", "l_suppkey"),
        ("customers_by_supplier_count", "l_partkey"),
        ("most_ordered_parts", "l_extendedprice"),
        ("lowest_pass_rate", "notes"),
        ("search_assets", "table_columns"),
    ],
)
def test_unused_column_is_pruned(spark, name, unread):
    assert unread not in filter_plan_lines(
        get_physical_plan(JOBS[name](spark, sample_dir())), "ReadSchema"
    )


@pytest.mark.parametrize("name", ["recent_catalog_actions", "most_ordered_parts"])
def test_top_n_avoids_full_sort(spark, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir()))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_access_policies_are_pushed_down_to_scan(spark):
    customers_df = Dataset(spark, sample_dir()).table("customer")

    def get_plan_for_groups(*groups: str) -> str:
        clearance = Clearance("ann", groups, True, ["c_mktsegment"], ["c_acctbal"])
        return get_physical_plan(clearance.read(customers_df))

    plan = get_plan_for_groups("sales_building")
    assert "EqualTo(c_mktsegment,BUILDING)" in filter_plan_lines(plan, "PushedFilters")
    assert "c_acctbal" not in filter_plan_lines(plan, "ReadSchema")
    assert "Scan parquet" not in get_plan_for_groups()


def test_tag_inventory_does_not_broadcast_catalog(spark, tables):
    data_dir = tables(
        catalog_tables=[make_catalog_entry("a.b.c", "id", "unused")],
        asset_tags=[
            tag("a.b.c", column, "domain", "sales") for column in ("id", "gone")
        ],
    )
    inventory_df = JOBS["column_tag_inventory"](spark, data_dir)
    assert "Broadcast" not in get_physical_plan(inventory_df)
    assert collect_sorted_rows(inventory_df, "column_name", "data_type") == [
        ("gone", None),
        ("id", "int"),
    ]
