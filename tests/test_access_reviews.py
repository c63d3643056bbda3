"""Test access jobs against hand-computed results. All users are fictional."""

from datetime import date
from unittest.mock import Mock

import pytest

from lakesteward import defaults
from lakesteward.operators import skew
from lakesteward.plans.access import (
    cohorts,
    exposure,
    jobs,
    policies,
    policy_sets,
    privileges,
    sql,
)
from lakesteward.plans.catalog import jobs as catalog
from tests.support import (
    assert_same_rows,
    make_audit_event,
    make_catalog_entry,
    grant_log,
    march,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    tag,
)

SALES_HUB_SCHEMA = "main.sales_hub"
CUSTOMER = f"{SALES_HUB_SCHEMA}.customer"
SUPPLIER = f"{SALES_HUB_SCHEMA}.supplier"


@pytest.fixture
def data_dir(tables) -> str:
    """Grant SELECT on customer to staff, and on supplier (owned by Ed) to buyers and Ann."""
    return tables(
        group_members=[
            (user, "staff") for user in ("ann", "ann", "bo", "cy", "di", "ed")
        ]
        + [
            ("ann", "sales_building"),
            ("bo", "admins"),
            ("cy", "buyers"),
            ("fay", "buyers"),
        ],
        catalog_tables=[
            make_catalog_entry(CUSTOMER, "c_acctbal", "c_mktsegment"),
            make_catalog_entry(SUPPLIER, "s_acctbal", table_owner="ed"),
        ],
        grant_log=2
        * grant_log(
            ("GRANT", "staff", "USE CATALOG", "CATALOG", "main"),
            ("GRANT", "staff", "USE SCHEMA", "SCHEMA", SALES_HUB_SCHEMA),
            ("GRANT", "staff", "SELECT", "TABLE", CUSTOMER),
            ("GRANT", "di", "SELECT", "CATALOG", "main"),
            ("GRANT", "buyers", "SELECT", "SCHEMA", SALES_HUB_SCHEMA),
            ("GRANT", "cy", "SELECT", "TABLE", CUSTOMER),
            ("GRANT", "ann", "SELECT", "TABLE", SUPPLIER),
            ("REVOKE ALL", "di", None, "CATALOG", "main"),
            ("GRANT", "gone", "SELECT", "TABLE", f"{SALES_HUB_SCHEMA}.dropped"),
            ("GRANT", "staff", "ASSIGN", "TAG", "domain"),
        ),
        asset_tags=[
            tag(CUSTOMER, "c_acctbal", "sensitivity", "confidential"),
            tag(CUSTOMER, "c_mktsegment", "domain", "sales"),
            tag(CUSTOMER, "dropped", "sensitivity", "confidential"),
            tag(SUPPLIER, "s_acctbal", "sensitivity", "confidential"),
            tag(SUPPLIER, None, "sensitivity", "internal"),
            tag(SUPPLIER, None, "domain", None),
        ],
        access_policies=[
            (
                1,
                "hide",
                "main",
                "MASK",
                "sensitivity",
                "confidential",
                ["staff"],
                ["di"],
            ),
            (
                2,
                "own",
                SALES_HUB_SCHEMA,
                "FILTER",
                "domain",
                "sales",
                ["ann", "cy"],
                None,
            ),
            (3, "idle", SUPPLIER, "MASK", "sensitivity", "internal", ["staff"], []),
        ],
        customer=[(1, "A", 0, 5.0, "BUILDING")] * 2 + [(2, None, 0, 9.0, None)],
        supplier=[(1, "S", 0, 7.0)],
        audit_log=[make_audit_event(1, march(9), "cy", full_name_arg=SUPPLIER)] * 2,
    )


def test_grants_on_tables(spark, data_dir):
    assert collect_sorted_rows(jobs.grants_on_tables(spark, data_dir)) == [
        (CUSTOMER, "buyers", "SCHEMA", SALES_HUB_SCHEMA, True),
        (CUSTOMER, "cy", "TABLE", CUSTOMER, False),
        (CUSTOMER, "staff", "TABLE", CUSTOMER, False),
        (SUPPLIER, "ann", "TABLE", SUPPLIER, False),
        (SUPPLIER, "buyers", "SCHEMA", SALES_HUB_SCHEMA, True),
    ]


def test_redundant_grants_report_broadest_covering_grant(spark, data_dir):
    result_df = jobs.redundant_grants(spark, data_dir)
    assert collect_sorted_rows(result_df) == [
        ("cy", "TABLE", CUSTOMER, "buyers", SALES_HUB_SCHEMA)
    ]


def test_table_access_changes(spark, data_dir):
    assert collect_sorted_rows(
        jobs.table_access_changes(spark, data_dir, date(2025, 3, 5))
    ) == [
        ("ann", SUPPLIER, "gained"),
        ("cy", SUPPLIER, "gained"),
        ("di", SUPPLIER, "lost"),
    ]
    since_schema_grant_df = jobs.table_access_changes(spark, data_dir, date(2025, 3, 2))
    assert ("ed", SUPPLIER, "gained") in collect_sorted_rows(since_schema_grant_df)


def test_policy_coverage(spark, data_dir):
    assert collect_sorted_rows(jobs.policy_coverage(spark, data_dir)) == [
        (1, "hide", "MASK", "main", CUSTOMER, "c_acctbal"),
        (1, "hide", "MASK", "main", SUPPLIER, "s_acctbal"),
        (2, "own", "FILTER", SALES_HUB_SCHEMA, CUSTOMER, "c_mktsegment"),
        (3, "idle", "MASK", SUPPLIER, None, None),
    ]


def test_coverage_does_not_broadcast_columns_or_policies(spark, data_dir, monkeypatch):
    materialize_spy = Mock(wraps=policies.materialize)
    monkeypatch.setattr(policies, "materialize", materialize_spy)
    coverage_df = jobs.policy_coverage(spark, data_dir)
    assert "Broadcast" not in get_physical_plan(
        materialize_spy.call_args.args[0]
    ) + get_physical_plan(coverage_df)


def test_confidential_exposure(spark, data_dir):
    assert collect_sorted_rows(jobs.confidential_exposure(spark, data_dir)) == [
        (CUSTOMER, "c_acctbal", 5, 1, 1),
        (SUPPLIER, "s_acctbal", 3, 0, 0),
    ]


def test_exposure_does_not_broadcast_columns_or_tables(spark, data_dir, monkeypatch):
    materialize_spy = Mock(wraps=exposure.materialize)
    monkeypatch.setattr(exposure, "materialize", materialize_spy)
    jobs.confidential_exposure(spark, data_dir)
    columns_df, tables_df = (
        call.args[0] for call in materialize_spy.call_args_list[:2]
    )
    assert "Broadcast" not in get_physical_plan(columns_df) + get_physical_plan(
        tables_df
    )


def test_group_removal_impact(spark, data_dir):
    assert collect_sorted_rows(jobs.group_removal_impact(spark, data_dir)) == [
        ("ann", "sales_building", 2, 0, 0),
        ("ann", "staff", 2, 2, 0),
        ("bo", "admins", 1, 0, 0),
        ("bo", "staff", 1, 1, 0),
        ("cy", "buyers", 2, 1, 1),
        ("cy", "staff", 2, 2, 1),
        ("di", "staff", 1, 1, 0),
        ("ed", "staff", 2, 2, 0),
        ("fay", "buyers", 0, 0, 0),
    ]


def test_group_removal_looks_up_privileges_per_schema_with_bounded_partitions(
    spark, tables, monkeypatch
):
    data_dir = tables(
        group_members=[("ann", "staff")],
        catalog_tables=[
            make_catalog_entry(f"{SALES_HUB_SCHEMA}.t{i}") for i in range(40)
        ],
        grant_log=grant_log(
            *(
                ("GRANT", "staff", privilege, "CATALOG", "main")
                for privilege in privileges.READ_PRIVILEGES
            )
        ),
    )
    join_spy = Mock(wraps=privileges.join_held)
    monkeypatch.setattr(privileges, "join_held", join_spy)
    assert collect_sorted_rows(jobs.group_removal_impact(spark, data_dir)) == [
        ("ann", "staff", 40, 40, 0)
    ]
    assert max(call.args[0].count() for call in join_spy.call_args_list) == 2
    num_partitions = spark.sparkContext.defaultParallelism + 3
    assert (
        skew.estimate_partition_count(spark.range(num_partitions * skew.ROWS_PER_TASK))
        == num_partitions
    )


@pytest.mark.parametrize("name", ["confidential_exposure", "group_removal_impact"])
def test_reviews_match_sql_with_low_largest_groups_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(cohorts, "LARGEST_GROUPS", 2)
    expected = run_sql(getattr(sql, f"{name.upper()}_SQL"), awkward_dir)
    assert_same_rows(getattr(jobs, name)(spark, awkward_dir), expected)


def test_access_control_rollout(spark, data_dir):
    stages = ("granted", "tagged", "masked", "filtered", "dropped", "revoked")
    rows = collect_sorted_rows(jobs.access_control_rollout(spark, data_dir, "staff"))
    access_by_user_stage = {row[:2]: row[2:] for row in rows}
    unrestricted = (True, 3, 9.0)
    denied = (False, None, None)
    masked = (True, 3, None)
    filtered = (True, 2, None)
    assert len(rows) == 6 * len(stages)
    assert [access_by_user_stage["ann", stage] for stage in stages] == [
        unrestricted,
        unrestricted,
        masked,
        filtered,
        unrestricted,
        denied,
    ]
    assert [access_by_user_stage["bo", stage] for stage in stages] == [
        unrestricted
    ] * 5 + [denied]
    assert [access_by_user_stage["fay", stage] for stage in stages] == [denied] * 6


def test_governed_table_read_enforces_grants_and_policies(spark, data_dir):
    result_df = jobs.governed_table_read(spark, data_dir, SUPPLIER, ["ann", "bo"])
    assert collect_sorted_rows(result_df) == [("ann", 1, "S", 0, None)]


def test_governed_schema_read(spark, data_dir):
    readers = ["ann", "bo", "cy", "di", "nobody"]
    result_df = jobs.governed_schema_read(
        spark, data_dir, SALES_HUB_SCHEMA, ["customer", "supplier"], readers
    )
    rows = collect_sorted_rows(result_df.drop("table_name"))
    assert len(rows) == len(readers) * 9
    assert [row for row in rows if row[1] in ("c_acctbal", "c_name", "s_acctbal")] == [
        ("ann", "c_acctbal", True, True, 2, 0),
        ("ann", "c_name", True, False, 2, 2),
        ("ann", "s_acctbal", True, True, 1, 0),
        ("bo", "c_acctbal", True, False, 3, 3),
        ("bo", "c_name", True, False, 3, 2),
        ("bo", "s_acctbal", False, None, None, None),
        ("cy", "c_acctbal", True, True, 0, 0),
        ("cy", "c_name", True, False, 0, 0),
        ("cy", "s_acctbal", True, True, 1, 0),
        ("di", "c_acctbal", True, False, 3, 3),
        ("di", "c_name", True, False, 3, 2),
        ("di", "s_acctbal", False, None, None, None),
        ("nobody", "c_acctbal", False, None, None, None),
        ("nobody", "c_name", False, None, None, None),
        ("nobody", "s_acctbal", False, None, None, None),
    ]


def test_each_policy_applies_its_configured_function(spark, tables, workspace):
    readers = (defaults.ANALYST, defaults.SERVICE_USER, defaults.STEWARD)
    data_dir = tables(
        group_members=[(reader, defaults.ALL_USERS_GROUP) for reader in readers]
        + [(readers[2], "admins")],
        quality_inspections=[
            (1, 1, "𠮷田", march(1), "pass", 0, "fine"),
            (2, 1, None, march(1), "pass ", 3, None),
        ],
    )

    def read_with_policies(**options) -> list[tuple]:
        result_df = jobs.apply_policy_functions(
            spark, data_dir, workspace=workspace, **options
        )
        return collect_sorted_rows(
            result_df, "email", "inspector_name", "defect_count", "notes"
        )

    assert read_with_policies() == [
        (readers[0], "𠮷***", None, None),
        (readers[1], "𠮷***", None, None),
        (readers[1], None, None, None),
        (readers[2], "𠮷田", 0, "fine"),
        (readers[2], None, 3, None),
    ]
    custom_mask_rows = read_with_policies(
        masks={**policy_sets.INSPECTION_MASKS, "to_null": "'-1'"}
    )
    assert custom_mask_rows[0] == (readers[0], "𠮷***", -1, "-1")
    assert workspace.table("access_policies").count() == 3
    masked_df = spark.sql(f"SELECT {workspace.qualified('initial_only')}('', array())")
    assert collect_sorted_rows(masked_df) == [("***",)]


def test_governed_tag_lifecycle(spark, tables, data_dir):
    request = {"full_name_arg": CUSTOMER, "operation": "SET", "tag_name": "sensitivity"}
    event = make_audit_event(
        1, march(1), "ann", "requestTagChange", tag_value="secret", **request
    )
    assert collect_sorted_rows(
        catalog.governed_tag_lifecycle(spark, tables(audit_log=[event] * 2))
    ) == [
        ("altered", "domain", True, 2, 1, 0, 1, 1),
        ("altered", "layer", True, 0, 0, 0, 0, 0),
        ("altered", "sensitivity", True, 4, 1, 0, 1, 0),
        ("defined", "domain", True, 2, 1, 0, 1, 1),
        ("defined", "layer", True, 0, 0, 0, 0, 0),
        ("defined", "sensitivity", True, 4, 0, 1, 2, 0),
        ("dropped", "domain", False, 2, 0, 0, 0, 0),
        ("dropped", "layer", True, 0, 0, 0, 0, 0),
        ("dropped", "sensitivity", True, 4, 1, 0, 1, 0),
    ]


def test_tag_usage_accepts_custom_governed_tags(spark, data_dir):
    usage_df = catalog.tag_usage(spark, data_dir, {"sensitivity": ["internal"]})
    assert collect_sorted_rows(usage_df) == [("sensitivity", 1, 3, 4, 3)]


def test_dangling_metadata(spark, data_dir):
    assert collect_sorted_rows(catalog.dangling_metadata(spark, data_dir)) == [
        ("grant_object", f"{SALES_HUB_SCHEMA}.dropped", 1),
        ("grant_principal", "gone", 1),
        ("owner", "nobody", 2),
        ("tag_column", f"{CUSTOMER}.dropped", 1),
    ]
